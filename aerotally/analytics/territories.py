"""Market shares and seasonality for each island and island group."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, posexplode, try_divide

from aerotally.functions.members import TOTAL_SERVICE
from aerotally.operators.reshape import pivot_sums, slice_cube
from aerotally.plans.observations import filter_monthly_totals, filter_monthly_rows
from aerotally.sources.tables import read_table

# Published stopover codes used to derive five disjoint markets. DE and GB are subsets of FOREIGN.
MARKET_STOPOVERS = {
    "home_islands": "ES70",
    "mainland": "ES_XES70",
    "DE": "DE",
    "GB": "GB",
    "foreign": "FOREIGN",
}


def territory_market_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each territory's yearly arriving passengers into five disjoint markets.

    ``other_foreign`` is the foreign total minus DE and GB, and is negative where the source data is inconsistent.
    """
    filters = {
        "measure_code": "PASSENGERS",
        "movement_code": "ARRIVAL",
        "service_code": TOTAL_SERVICE,
    }
    arrivals_df = filter_monthly_rows(
        slice_cube(read_table(spark, data_dir, "territory_obs"), filters)
    )
    grain = ["territory_code", "traffic_year"]
    conditions = {
        market: col("stopover_code") == code
        for market, code in MARKET_STOPOVERS.items()
    }
    derived_cols = {
        "other_foreign": col("foreign") - col("DE") - col("GB"),
        "total": col("home_islands") + col("mainland") + col("foreign"),
    }
    wide_df = (
        pivot_sums(arrivals_df, grain, conditions)
        .fillna(0, list(conditions))
        .withColumns(derived_cols)
        .drop("foreign")
    )
    markets_df = wide_df.unpivot([*grain, "total"], None, "market", "passengers")
    return markets_df.select(
        *grain,
        "market",
        "passengers",
        try_divide("passengers", "total").alias("market_share"),
    )


def seasonal_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index of each calendar month, per territory, market and measure.

    The index is the ratio of the month to its year's monthly mean, averaged over all complete years with traffic.
    """
    series_key = ["territory_code", "stopover_code", "measure_code"]
    month_filters = {
        f"month_{month}": col("month_no") % 12 == month for month in range(12)
    }
    wide_df = pivot_sums(
        filter_monthly_totals(read_table(spark, data_dir, "territory_obs")),
        [*series_key, "traffic_year"],
        month_filters,
    )
    # A missing month makes the total null, so the filter drops incomplete years.
    complete_years_df = wide_df.withColumn(
        "total", reduce(add, map(col, month_filters))
    ).where(col("total") > 0)
    seasonal_indexes = array(
        *[avg(col(month) * 12 / col("total")) for month in month_filters]
    )
    profiles_df = complete_years_df.groupBy(*series_key).agg(
        count("*").alias("years_used"), seasonal_indexes.alias("indexes")
    )
    exploded_df = profiles_df.select(
        *series_key,
        "years_used",
        posexplode("indexes").alias("month", "seasonal_index"),
    )
    return exploded_df.select(
        *series_key,
        (col("month") + 1).alias("month_of_year"),
        "years_used",
        "seasonal_index",
    )
