"""Versioned Parquet tables with atomic partition overwrites and upserts."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from aerotally.operators.joins import select_first_per_key
from aerotally.operators.lineage import measure
from aerotally.operators.reshape import union_all
from aerotally.sources.files import Folder, write_table

MANIFEST = "_MANIFEST"
BATCHES_PER_COMPACTION = 16
COMPACTED = -1


class VersionedTable:
    """A Parquet table stored as ``version=<n>/<partition column>=<integer>``, read at each partition's latest version.

    Overwriting a partition in place loses data if the job fails between the delete and the rename. Instead, each
    write puts the affected partitions in a new version and then commits a manifest of all current partitions, so
    commits are atomic and readers need only that one file to locate the data. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, partition_by: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self._root = Folder(spark, path)
        self._last_version: int | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._manifest() is not None

    def partitions(self) -> list[int]:
        """Return the current partition values in ascending order."""
        return sorted(self._current())

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        partition_versions = self._current()
        selected = (
            partition_versions.keys()
            if partitions is None
            else partition_versions.keys() & set(partitions)
        )
        paths = [
            self._folder(partition_versions[partition], partition)
            for partition in sorted(selected)
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        return df.select(self.schema.names)

    def replace_partitions(
        self, df: DataFrame, emptied: Iterable[int] = (), rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and drop any other partitions listed in ``emptied``.

        ``rebalance`` causes a shuffle and can be disabled if the rows are already clustered by partition.
        """
        with self._new_version(emptied) as path:
            write_table(
                df.select(self.schema.names), path, [self.partition_by], rebalance
            )

    def put_partition(self, partition: int, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, without a shuffle."""
        self.put_partitions({partition: df})

    def put_partitions(
        self, partition_dfs: Mapping[int, DataFrame], emptied: Iterable[int] = ()
    ) -> None:
        """Overwrite several partitions and drop others in a single commit, without a shuffle or a sort."""
        with self._new_version(emptied) as path:
            for partition, df in partition_dfs.items():
                df.drop(self.partition_by).write.parquet(
                    f"{path}/{self.partition_by}={partition}"
                )

    def upsert(self, updates_df: DataFrame, key: Sequence[str]) -> list[int]:
        """Upsert ``updates_df`` on ``key`` and return the affected partitions.

        The partition value of an existing key must not change.
        """
        updates = measure(updates_df, partitions=collect_set(self.partition_by))
        affected_partitions = sorted(updates.metrics["partitions"])
        if affected_partitions:
            unchanged_df = self.read(affected_partitions).join(
                updates.frame, list(key), "left_anti"
            )
            self.replace_partitions(union_all([unchanged_df, updates.frame]))
        return affected_partitions

    def superseded(self) -> list[str]:
        """List superseded partition directories that a retention policy may remove. Nothing is deleted here."""
        partition_versions = self._current()
        return [
            self._folder(version, partition)
            for version in sorted(
                _parse_partition_values(self._root.names(), "version")
            )
            if self._root.has(f"version={version}/{MANIFEST}")
            for partition in self._written(version)
            if partition_versions.get(partition) != version
        ]

    @contextmanager
    def _new_version(self, emptied: Iterable[int] = ()) -> Iterator[str]:
        partition_versions = self._current()
        version = self._newest_version() + 1
        path = f"{self.path}/version={version}"
        yield path
        retained = {
            partition: partition_versions[partition]
            for partition in partition_versions.keys() - set(emptied)
        }
        manifest = retained | dict.fromkeys(self._written(version), version)
        Folder(self.spark, path).add_note(
            MANIFEST, json.dumps(sorted(manifest.items()))
        )

    def _folder(self, version: int, partition: int) -> str:
        return f"{self.path}/version={version}/{self.partition_by}={partition}"

    def _written(self, version: int) -> list[int]:
        return _parse_partition_values(
            Folder(self.spark, f"{self.path}/version={version}").names(),
            self.partition_by,
        )

    def _newest_version(self) -> int:
        """Return the latest version, committed or not, or -1. Lists versions once, then probes for newer ones."""
        if self._last_version is None:
            self._last_version = max(
                _parse_partition_values(self._root.names(), "version"), default=-1
            )
        while self._root.has(f"version={self._last_version + 1}"):
            self._last_version += 1
        return self._last_version

    def _manifest(self) -> str | None:
        manifest_paths = (
            f"version={version}/{MANIFEST}"
            for version in range(self._newest_version(), -1, -1)
        )
        return next(filter(self._root.has, manifest_paths), None)

    def _current(self) -> dict[int, int]:
        """Map each partition to its current version."""
        manifest_path = self._manifest()
        return dict(json.loads(self._root.note(manifest_path))) if manifest_path else {}


class ChangeLog:
    """A keyed, merge-on-read table updated in numbered batches, each of which writes only its own rows.

    Batches are appended, and reads select the latest row per key. The log is compacted periodically.
    ``standing`` filters the latest rows down to the active ones; the rest are dropped at the next compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        standing: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.batches = VersionedTable(
            spark, path, f"{schema}, batch_no int", "batch_no"
        )
        self.columns = self.batches.schema.names[:-1]
        self.key = key
        self.standing = standing

    def append(self, batch_no: int, updates_df: DataFrame) -> None:
        """Append a batch of new or updated rows. Retrying the latest batch is idempotent."""
        self.batches.put_partition(batch_no, updates_df.select(self.columns))
        if len(self.batches.partitions()) > BATCHES_PER_COMPACTION:
            self.compact()

    def compact(self) -> None:
        self.batches.replace_partitions(
            self.read().withColumn("batch_no", lit(COMPACTED)),
            self.batches.partitions(),
        )

    def read(self) -> DataFrame:
        return self.standing(
            select_first_per_key(self.batches.read(), self.key, ["batch_no"], last=True)
        ).select(self.columns)


def _parse_partition_values(names: Iterable[str], column: str) -> list[int]:
    return [
        int(name.removeprefix(f"{column}="))
        for name in names
        if name.startswith(f"{column}=")
    ]
