"""Streaming jobs over the release feed, whose records can be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from aerotally.functions.geo import is_valid_coordinate
from aerotally.functions.members import (
    MEASURES,
    MOVEMENTS,
    SERVICES,
    member_code,
    member_id,
)
from aerotally.functions.periods import month_start, period_number, period_from_number
from aerotally.functions.places import airport_ident, is_airport
from aerotally.operators.distinct import deduplicate_rows
from aerotally.plans.observations import (
    AIRPORT_CELL_KEY,
    BASE_YEAR_KEY,
    deduplicate_revisions,
    filter_route_rows,
    filter_valid_rows,
    exclude_columns,
)
from aerotally.quality.totals import SERVICE_COLUMNS, reconcile_service_totals
from aerotally.session import resolve_output_dir
from aerotally.sources.tables import read_table
from aerotally.sources.versioned import COMPACTED, ChangeLog
from aerotally.streaming.runner import StreamJob
from aerotally.warehouse.releases import read_initial_snapshot

TOTALS_SCHEMA = """
    base_code string, measure_code string, month_no int, release_no int, amount bigint, routes bigint,
    traffic_year int"""
CHECKS_SCHEMA = """
    release_no int, base_code string, stopover_code string, movement_code string, measure_code string,
    time_period string, commercial_actual bigint, parts_sum bigint, difference bigint, is_valid boolean"""
MENTIONS_SCHEMA = """
    airport_code string, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, first_release int,
    records bigint"""
MEMBER_CODES = {
    "movement_code": MOVEMENTS,
    "service_code": SERVICES,
    "measure_code": MEASURES,
}


class CurrentTrafficStream(StreamJob):
    """Maintains the ``totals`` table: each base airport's monthly totals from the latest release for that year."""

    source = "airport_revisions"
    key = ("base_code", "measure_code", "month_no", "release_no", "traffic_year")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = ChangeLog(
            spark, f"{folder}/totals", TOTALS_SCHEMA, self.key, _filter_latest_release
        )

    def seed(self, snapshot_df: DataFrame) -> None:
        """Seed the totals from the initial snapshot, unless the table already exists."""
        if not self.totals.batches.exists():
            aggregates = F.sum("obs_value").alias("amount"), count_distinct(
                "stopover_code"
            ).alias("routes")
            self.totals.append(
                COMPACTED,
                filter_route_rows(snapshot_df).groupBy(*self.key).agg(*aggregates),
            )

    def changes(self, stream: DataFrame) -> DataFrame:
        # Streaming aggregations do not support count distinct. Explode each record into an amount row and a
        # stopover row, so that a single deduplication drops both redelivered amounts and stopovers already counted.
        amount_struct = struct(
            "revision_id", "obs_value", lit(None).cast("string").alias("stopover_code")
        )
        null_bigint = lit(None).cast("bigint")
        stopover_struct = struct(
            null_bigint.alias("revision_id"),
            null_bigint.alias("obs_value"),
            "stopover_code",
        )
        deduplicated_df = deduplicate_rows(
            filter_route_rows(stream).select(
                *self.key, inline(array(amount_struct, stopover_struct))
            )
        )
        return deduplicated_df.groupBy(*self.key).agg(
            F.sum("obs_value").alias("amount"), count("stopover_code").alias("routes")
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.totals.append(batch_no, batch)

    def result(self) -> DataFrame:
        month_start_col = month_start(col("month_no")).alias("month_start")
        return self.totals.read().select(
            "base_code",
            "measure_code",
            month_start_col,
            "release_no",
            "amount",
            "routes",
        )


class ServiceViolationsStream(StreamJob):
    """Maintains the ``open_violations`` table of failed service total reconciliations within each release."""

    source = "airport_revisions"
    cell = ("release_no", *AIRPORT_CELL_KEY)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key = exclude_columns(self.cell, "service_code")
        self.violations = ChangeLog(
            spark,
            f"{folder}/open_violations",
            CHECKS_SCHEMA,
            key,
            _filter_failed_checks,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        # Encode members and periods as integers to reduce the size of both shuffles and the state store.
        id_columns = {
            name: member_id(col(name), members)
            for name, members in MEMBER_CODES.items()
        }
        encoded_df = filter_valid_rows(stream).withColumns(
            {**id_columns, "time_period": period_number()}
        )
        deduplicated_df = _decode_member_ids(
            deduplicate_revisions(encoded_df, *self.cell, "obs_value"), "service_code"
        )
        checks_df = reconcile_service_totals(deduplicated_df, self.cell).drop(
            *SERVICE_COLUMNS
        )
        with_period_df = checks_df.withColumn(
            "time_period", period_from_number(col("time_period"))
        )
        return _decode_member_ids(with_period_df, "movement_code", "measure_code")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.violations.append(batch_no, batch)

    def result(self) -> DataFrame:
        return self.violations.read().drop("is_valid")


class UnknownAirportsStream(StreamJob):
    """Maintains a queue of stopover airports that have neither a gazetteer entry nor a valid override.

    The ``mentions`` table tracks every airport, and the queue is its anti-join with the reference tables at read
    time. An airport leaves the queue once it has an entry, and returns with its full history if that is removed.
    """

    source = "airport_revisions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gazetteer: DataFrame,
        overrides: DataFrame,
    ):
        super().__init__(spark, folder)
        self.mentions = ChangeLog(
            spark, f"{folder}/mentions", MENTIONS_SCHEMA, ["airport_code"]
        )
        self.idents = gazetteer.select("ident").distinct()
        self.overridden = (
            overrides.where(is_valid_coordinate()).select("airport_code").distinct()
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        mentions_df = stream.withColumnRenamed("stopover_code", "airport_code").where(
            is_airport("airport_code")
        )
        by_airport = deduplicate_revisions(
            mentions_df, "airport_code", "release_no", "fetched_at"
        ).groupBy("airport_code")
        return by_airport.agg(
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min("release_no").alias("first_release"),
            count("*").alias("records"),
        )

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.mentions.append(batch_no, batch)

    def result(self) -> DataFrame:
        airports_df = self.mentions.read().withColumn(
            "ident", airport_ident("airport_code")
        )
        unmatched_df = airports_df.join(self.idents, "ident", "left_anti").drop("ident")
        return unmatched_df.join(self.overridden, "airport_code", "left_anti")


def _decode_member_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the member IDs in the given columns back to codes."""
    return df.withColumns(
        {name: member_code(col(name), MEMBER_CODES[name]) for name in columns}
    )


def _filter_failed_checks(checks: DataFrame) -> DataFrame:
    return checks.where(~col("is_valid"))


def _filter_latest_release(totals: DataFrame) -> DataFrame:
    """Keep the latest release per base airport and year. The window is small: at most 48 rows per release."""
    latest_release = F.max("release_no").over(Window.partitionBy(*BASE_YEAR_KEY))
    return totals.withColumn("highest", latest_release).where("release_no = highest")


def stream_current_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each base airport's monthly totals from late, partial and duplicate release deliveries.

    Seeds from the initial snapshot, replays the recorded feed and returns the current totals.
    """
    job = CurrentTrafficStream(spark, resolve_output_dir(spark, out_dir))
    job.seed(read_initial_snapshot(spark, data_dir))
    return job.replay(read_table(spark, data_dir, job.source))


def stream_service_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile service totals in incoming releases, clearing a violation when the missing values arrive.

    Replays the recorded feed and returns the violations that are still open.
    """
    job = ServiceViolationsStream(spark, resolve_output_dir(spark, out_dir))
    return job.replay(read_table(spark, data_dir, job.source))


def stream_unknown_airports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Queue airports for manual entry as soon as a release references one that cannot be geolocated.

    Replays the recorded feed and returns the queue.
    """
    reference_dfs = [
        read_table(spark, data_dir, name) for name in ("gazetteer", "airport_overrides")
    ]
    job = UnknownAirportsStream(
        spark, resolve_output_dir(spark, out_dir), *reference_dfs
    )
    return job.replay(read_table(spark, data_dir, job.source))
