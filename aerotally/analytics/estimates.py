"""Approximate aggregations based on fixed-size sketches, for queries that do not need exact results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from aerotally.functions.members import TOTAL_MOVEMENT
from aerotally.functions.places import airport_country
from aerotally.operators.reshape import slice_cube
from aerotally.operators.sketches import find_heavy_hitters
from aerotally.plans.observations import (
    ROUTE_KEY,
    filter_airport_pairs,
    filter_monthly_rows,
    filter_route_rows,
)
from aerotally.session import resolve_output_dir
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
LOG2_REGISTERS = 14
# The maximum relative rank error of a quantile is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct route and stopover counts per service and year, and across all years (null year).

    Writes ``route_sketches``, HyperLogLog sketches that can be merged for any range of years without rescanning.
    """
    cube_df = read_table(spark, data_dir, "airport_obs")
    flights_df = slice_cube(
        cube_df, {"measure_code": "OPERATIONS", "movement_code": TOTAL_MOVEMENT}
    ).where("obs_value > 0")
    by_service_year = filter_airport_pairs(filter_monthly_rows(flights_df)).groupBy(
        "service_code", "traffic_year"
    )
    sketches_df = by_service_year.agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64(*ROUTE_KEY), LOG2_REGISTERS).alias("routes"),
        hll_sketch_agg(xxhash64("stopover_code"), LOG2_REGISTERS).alias("stopovers"),
    )
    stored_df = write_table(
        sketches_df, f"{resolve_output_dir(spark, out_dir)}/route_sketches"
    )
    grouped = stored_df.groupingSets(
        [["service_code", "traffic_year"], ["service_code"]],
        "service_code",
        "traffic_year",
    )
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        *[
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in ("routes", "stopovers")
        ],
    )


def approx_route_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of monthly route traffic per measure and year, for map scales."""
    obs_df = filter_route_rows(read_table(spark, data_dir, "airport_obs"))
    monthly_df = obs_df.groupBy(
        *ROUTE_KEY, "measure_code", "traffic_year", "month_no"
    ).agg(F.sum("obs_value").alias("amount"))
    percentiles = percentile_approx(
        "amount", list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    return monthly_df.groupBy("measure_code", "traffic_year").agg(
        count("*").alias("route_months"),
        *[percentiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def approx_heavy_markets(
    spark: SparkSession, data_dir: str, share: float = 0.002, error: float = 0.0001
) -> DataFrame:
    """Find the (base, country) pairs that carry at least ``share`` of all passengers, using bounded memory.

    ``passengers`` underestimates the true count by at most ``error`` times the total passenger count.
    """
    obs_df = filter_route_rows(read_table(spark, data_dir, "airport_obs"), "PASSENGERS")
    markets_df = obs_df.withColumns(
        {
            "country_code": airport_country("stopover_code"),
            "passengers": col("obs_value"),
        }
    )
    return find_heavy_hitters(
        markets_df, ["base_code", "country_code"], "passengers", share, error
    )
