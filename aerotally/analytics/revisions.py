"""Point-in-time traffic queries and revision sizes between releases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, lit, try_divide

from aerotally.functions.amounts import or_zero
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import checkpoint
from aerotally.operators.reshape import union_all
from aerotally.plans.observations import (
    BASE_YEAR_KEY,
    ROUTE_KEY,
    deduplicate_revisions,
    filter_route_rows,
)
from aerotally.sources.tables import read_table
from aerotally.warehouse.releases import read_initial_snapshot, get_latest_releases

ROUTE_MONTH_KEY = (*ROUTE_KEY, "measure_code", "traffic_year", "month_no")


def _union_revised_route_rows(
    snapshot_df: DataFrame, revisions_df: DataFrame
) -> DataFrame:
    columns = [*ROUTE_MONTH_KEY, "release_no", "obs_value"]
    return (
        filter_route_rows(snapshot_df)
        .select(columns)
        .union(deduplicate_revisions(filter_route_rows(revisions_df), *columns))
    )


def route_traffic_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2025, 12, 1)
) -> DataFrame:
    """Return each route's yearly traffic as of the start of ``day``, to reproduce a report from that day.

    A report can only use data already downloaded, so a record must have been both published and fetched before
    that day. Each base and year comes from the latest release among those records, even if it was incomplete.
    """
    cutoff = lit(day).cast("timestamp_ntz")
    is_available = (col("published_at") < cutoff) & (col("fetched_at") < cutoff)
    revisions_df = read_table(spark, data_dir, "airport_revisions").where(is_available)
    obs_df = _union_revised_route_rows(
        read_initial_snapshot(spark, data_dir), revisions_df
    )
    yearly_df = obs_df.groupBy(
        *ROUTE_KEY, "measure_code", "traffic_year", "release_no"
    ).agg(F.sum("obs_value").alias("amount"))
    latest_releases_df = get_latest_releases(
        filter_route_rows(revisions_df)
    ).withColumnRenamed("release_no", "newest")
    as_of_df = lookup(yearly_df, latest_releases_df, BASE_YEAR_KEY, "left").where(
        "newest IS NULL OR release_no = newest"
    )
    return as_of_df.select(yearly_df.columns)


def measure_revision_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each release revised the monthly route values, as an indicator of how reliable new values are.

    A release restates whole years for a base, so it is compared with the previous release for that base and year.
    A value is restated if both releases have it; otherwise it is added or withdrawn, and counts as a change from or to 0.
    ``net_change`` reveals bias in initial values, and ``relative_change`` is the sum of the absolute changes divided by
    the sum of the previous values.
    """
    obs_df = _union_revised_route_rows(
        read_initial_snapshot(spark, data_dir),
        read_table(spark, data_dir, "airport_revisions"),
    )
    monthly_df = checkpoint(
        obs_df.groupBy(*ROUTE_MONTH_KEY, "release_no").agg(
            F.sum("obs_value").alias("after")
        )
    )
    release_key = [*BASE_YEAR_KEY, "release_no"]
    next_release = lead("release_no").over(
        Window.partitionBy(*BASE_YEAR_KEY).orderBy("release_no")
    )
    release_pairs_df = (
        monthly_df.select(release_key)
        .distinct()
        .withColumn("successor", next_release)
        .dropna()
    )
    previous_df = lookup(monthly_df, release_pairs_df, release_key).select(
        *ROUTE_MONTH_KEY, "successor", "after"
    )
    union_df = union_all(
        [monthly_df, previous_df.toDF(*ROUTE_MONTH_KEY, "release_no", "before")]
    ).where(col("release_no") > 0)
    diff_df = union_df.groupBy(*ROUTE_MONTH_KEY, "release_no").agg(
        *[F.sum(name).alias(name) for name in ("before", "after")]
    )
    before, after = col("before"), col("after")
    change = or_zero(after) - or_zero(before)
    return diff_df.groupBy("release_no", "measure_code").agg(
        count(after - before).alias("figures_restated"),
        count_if(after != before).alias("figures_changed"),
        count_if(before.isNull()).alias("figures_added"),
        count_if(after.isNull()).alias("figures_withdrawn"),
        F.sum(change).alias("net_change"),
        try_divide(F.sum(F.abs(change)), F.sum(before)).alias("relative_change"),
    )
