"""Streaming jobs over responses from the statistics API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    struct,
    when,
    window,
)

from aerotally.functions.amounts import or_zero
from aerotally.operators.joins import select_first_per_key, lookup
from aerotally.operators.lineage import measure, stage
from aerotally.session import resolve_output_dir
from aerotally.sources.bodies import is_ok_with_content_type, is_status_ok
from aerotally.sources.cube_csv import (
    parse_csv_bodies,
    filter_quarantined,
    filter_valid_records,
    filter_valid_bodies,
)
from aerotally.sources.tables import read_table
from aerotally.sources.versioned import ChangeLog, VersionedTable
from aerotally.streaming.runner import StreamJob

LATEST_DOWNLOAD_SCHEMA = "url string, fetched_at timestamp_ntz, response_id bigint"
OBSERVATIONS_SCHEMA = """
    url string, response_id bigint, origin_code string, stopover_code string, stopover_es string,
    stopover_en string, movement_code string, service_code string, measure_code string, time_period string,
    obs_value bigint, batch_no int"""
QUARANTINE_SCHEMA = "url string, response_id bigint, record_no int, reason string, record string, batch_no int"
HOURLY_STATS_SCHEMA = "dataset string, window_start timestamp_ntz, requests bigint, failures bigint, timeouts bigint, ok_bytes bigint"
CLEANUP_INTERVAL_BATCHES = 16


class LatestObservationsStream(StreamJob):
    """Maintains the observations from each URL's latest valid CSV download, and a ``quarantine`` of invalid data.

    Records are partitioned by ingestion batch, and the small ``newest`` table points to the current download for
    each URL. Updating that pointer replaces all of the URL's records atomically, so the cost of a batch is
    proportional to its own data. Superseded records are purged from the files periodically.
    """

    source = "api_responses"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.newest = ChangeLog(
            spark, f"{folder}/newest", LATEST_DOWNLOAD_SCHEMA, ["url"]
        )
        self.records = VersionedTable(
            spark, f"{folder}/records", OBSERVATIONS_SCHEMA, "batch_no"
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, "batch_no"
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_ok_with_content_type("text/csv"))

    def store(self, batch: DataFrame, batch_no: int) -> None:
        order_cols = ["fetched_at", "response_id"]
        parsed_df = stage(parse_csv_bodies(batch, ["url", *order_cols])).withColumn(
            "batch_no", lit(batch_no)
        )
        self.quarantine.put_partition(
            batch_no, filter_quarantined(parsed_df).drop("fetched_at")
        )

        candidates_df = select_first_per_key(
            filter_valid_bodies(parsed_df).select("url", *order_cols),
            ["url"],
            order_cols,
            last=True,
        )
        joined_df = candidates_df.join(
            self.newest.read().select("url", struct(*order_cols).alias("held")),
            "url",
            "left",
        )
        updates = measure(
            joined_df.where(isnull("held") | (struct(*order_cols) > col("held"))).drop(
                "held"
            )
        )
        if updates.rows:
            records_df = lookup(
                filter_valid_records(parsed_df),
                updates.select("response_id"),
                "response_id",
                "left_semi",
            )
            self.records.put_partition(batch_no, records_df.drop("fetched_at"))
            # Commit the pointers last, so a batch retried before this commit selects the same updates.
            self.newest.append(batch_no, updates.frame)
        if (batch_no + 1) % CLEANUP_INTERVAL_BATCHES == 0:
            self.clear_replaced()

    def observations(self) -> DataFrame:
        """Return the valid records from each URL's latest download."""
        return lookup(
            self.records.read(),
            self.newest.read().select("response_id"),
            "response_id",
            "left_semi",
        )

    def clear_replaced(self) -> None:
        """Purge superseded records by rewriting each affected batch partition directly from its files."""
        active_ids = measure(
            self.newest.read().select("response_id", lit(True).alias("stands"))
        )
        stored_ids_df = self.records.read().select("response_id", "batch_no").distinct()
        by_batch = lookup(stored_ids_df, active_ids, "response_id", "left").groupBy(
            "batch_no"
        )
        counts_df = by_batch.agg(
            count("stands").alias("kept"), count("*").alias("filed")
        )
        if stale_batches := counts_df.where("kept < filed").collect():
            retained_dfs = {
                batch_no: lookup(
                    self.records.read([batch_no]),
                    active_ids,
                    "response_id",
                    "left_semi",
                    stored=True,
                )
                for batch_no, active_count, _ in stale_batches
                if active_count
            }
            self.records.put_partitions(
                retained_dfs, emptied=[row.batch_no for row in stale_batches]
            )

    def result(self) -> DataFrame:
        by_response = self.records.read().groupBy("response_id")
        valid_stats_df = by_response.agg(
            count("*").alias("sound"), F.sum("obs_value").alias("value_sum")
        )
        invalid_stats_df = (
            self.quarantine.read()
            .groupBy("response_id")
            .agg(count("*").alias("unsound"))
        )
        summary_df = (
            self.newest.read()
            .join(valid_stats_df, "response_id", "left")
            .join(invalid_stats_df, "response_id", "left")
        )
        return summary_df.select(
            "url",
            "response_id",
            or_zero("sound").alias("sound_records"),
            or_zero("unsound").alias("unsound_records"),
            "value_sum",
        )


class FetchHealthStream(StreamJob):
    """Maintains the ``hours`` table: requests, failures, timeouts and bytes per dataset and hourly window."""

    source = "api_responses"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = ChangeLog(
            spark, f"{folder}/hours", HOURLY_STATS_SCHEMA, ["dataset", "window_start"]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        hourly_df = stream.groupBy("dataset", window("fetched_at", "1 hour")).agg(
            count("*").alias("requests"),
            count_if(~is_status_ok()).alias("failures"),
            count_if(isnull("http_status")).alias("timeouts"),
            or_zero(F.sum(when(is_status_ok(), length("body")))).alias("ok_bytes"),
        )
        return hourly_df.withColumn("window_start", col("window.start")).drop("window")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.hours.append(batch_no, batch)

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse CSV downloads as they arrive, keeping only the latest observations for each URL.

    Replays the recorded responses and returns each URL's current response with its record counts and value sum.
    """
    job = LatestObservationsStream(spark, resolve_output_dir(spark, out_dir))
    job.replay(read_table(spark, data_dir, job.source))
    job.clear_replaced()
    return job.result()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor downloads as they happen: requests, failures and bytes per dataset and hour.

    Replays the recorded responses and returns the hourly table. Late rows are counted in their event-time window.
    """
    job = FetchHealthStream(spark, resolve_output_dir(spark, out_dir))
    return job.replay(read_table(spark, data_dir, job.source))
