"""Shared streaming infrastructure: reading a Parquet file source and replaying a table through it."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from aerotally.operators.joins import lookup
from aerotally.operators.lineage import scratch, stage
from aerotally.session import configured, is_local, get_parallelism, with_default_conf
from aerotally.sources.files import Folder
from aerotally.sources.tables import SCHEMAS

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State is never evicted, so store it on disk.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # RocksDB would otherwise preallocate 4 MiB per partition of each operator, regardless of state size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
STATE_PARTITIONS_KEY = "spark.aerotally.statePartitions"
MIN_CLUSTER_STATE_PARTITIONS = 1024
# For a feed of known size, partitions = sqrt(records / this value), so 4x the records doubles the partition count.
RECORDS_PER_STATE_PARTITION = 10_000
# Leaves headroom for a feed that starts small.
MIN_KNOWN_FEED_STATE_PARTITIONS = 32
# The record ID column of each source. Records with the same ID are duplicates.
RECORD_ID_COLUMNS = {"api_responses": "response_id", "airport_revisions": "revision_id"}


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``folder``.

    Jobs do not use watermarks, because releases can arrive months late and must still be processed. Each batch
    passes :meth:`store` the new values of changed rows rather than deltas, so retries after a crash are idempotent.
    """

    source: ClassVar[str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Transform the source stream into a stream of changed rows."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch of changed rows to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the output tables."""

    def start(
        self,
        input_dir: str,
        every: str | None = None,
        max_bytes: int | None = None,
        expected_records: int | None = None,
    ) -> StreamingQuery:
        """Start streaming the Parquet files under ``input_dir``, resuming from the checkpoint if one exists.

        ``every`` is the trigger interval, such as ``"5 minutes"``; without it, the query stops once it has caught up.
        ``max_bytes`` limits the input per micro-batch, and ``expected_records`` sizes the state on the first start.
        """
        reader = self.spark.readStream.schema(SCHEMAS[self.source]).option(
            "recursiveFileLookup", True
        )
        if max_bytes:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        writer = (
            self.changes(reader.parquet(input_dir))
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_release)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A query copies the session configuration when it starts.
        partition_conf = {
            "spark.sql.shuffle.partitions": str(
                choose_state_partitions(self.spark, expected_records)
            )
        }
        with with_default_conf(self.spark, STATE_STORE_CONF), configured(
            self.spark, partition_conf
        ):
            return writer.start()

    def replay(self, records: DataFrame, deliveries: int = 3) -> DataFrame:
        """Backfill from a recorded table, delivered in ``fetched_at`` order, and return the result.

        The query starts and stops once per delivery, like a scheduled job. Progress is derived from the record
        IDs already in the input directory, so a replay can be interrupted at any point or rerun on a table that
        has grown: only the missing records are delivered.
        """
        input_dir = f"{self.folder}/inbox"
        id_col = RECORD_ID_COLUMNS[self.source]
        record_count = records.count()
        with scratch(self.spark):
            if Folder(self.spark, input_dir).names():
                delivered_ids_df = (
                    self.spark.read.schema(records.schema)
                    .parquet(input_dir)
                    .select(id_col)
                    .distinct()
                )
                records = stage(lookup(records, delivered_ids_df, id_col, "left_anti"))
            percentiles = [i / deliveries for i in range(1, deliveries + 1)]
            cutoffs = (
                records.agg(
                    percentile_approx("fetched_at", percentiles).cast("array<string>")
                ).first()[0]
                or []
            )
            after_cutoffs = [
                col("fetched_at") > lit(cutoff).cast("timestamp_ntz")
                for cutoff in cutoffs[:-1]
            ]
            for after_start, after_end in pairwise(
                [lit(True), *after_cutoffs, lit(False)]
            ):
                records.where(after_start & ~after_end).write.mode("append").parquet(
                    input_dir
                )
                self.start(input_dir, expected_records=record_count).awaitTermination()
        return self.result()

    def _store_and_release(self, batch: DataFrame, batch_no: int) -> None:
        with scratch(self.spark):
            self.store(batch, batch_no)


def choose_state_partitions(spark: SparkSession, records: int | None = None) -> int:
    """Choose the number of state store partitions, which cannot change after a stream's first start.

    On a cluster, the default does not rely on the current executor count alone, since few may have started yet.
    Every stateful task reports a metric for every partition, so driver traffic per batch is quadratic in the
    partition count. When the number of ``records`` is known, the partition count therefore grows with its square root.
    """
    if is_local(spark):
        default = min(
            spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
    elif records is None:
        default = max(get_parallelism(spark), MIN_CLUSTER_STATE_PARTITIONS)
    else:
        default = max(
            math.isqrt(records // RECORDS_PER_STATE_PARTITION),
            MIN_KNOWN_FEED_STATE_PARTITIONS,
        )
    return int(spark.conf.get(STATE_PARTITIONS_KEY, str(default)))
