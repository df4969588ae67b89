"""Monthly time series of route traffic.

Rows are aggregated per route and month before any window function. Periods span at most 200 years, so a window
partition has at most 2,400 rows regardless of the route's row count in the cube. Window frames are ranges of months,
so missing months do not shift them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    get,
    lag,
    lead,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    try_divide,
    when,
)

from aerotally.functions.periods import month_start, year_from_month_number
from aerotally.plans.observations import (
    ROUTE_KEY,
    filter_route_rows,
    aggregate_route_totals,
)
from aerotally.sources.tables import read_table

NEIGHBOUR_MONTHS = 3
MIN_NEIGHBOURS = 4


def _month_start_column() -> Column:
    return month_start(col("month_no")).alias("month_start")


def year_on_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's monthly values with the same calendar month of the previous year, where available."""
    obs_df = filter_route_rows(read_table(spark, data_dir, "airport_obs"))
    monthly_df = obs_df.groupBy(*ROUTE_KEY, "measure_code", "month_no").agg(
        F.sum("obs_value").alias("amount")
    )
    prev_year_window = (
        Window.partitionBy(*ROUTE_KEY, "measure_code")
        .orderBy("month_no")
        .rangeBetween(-12, -12)
    )
    comparison_df = monthly_df.select(
        *ROUTE_KEY,
        "measure_code",
        _month_start_column(),
        "amount",
        F.max("amount").over(prev_year_window).alias("previous_amount"),
    )
    difference = col("amount") - col("previous_amount")
    return comparison_df.withColumns(
        {"difference": difference, "growth": try_divide(difference, "previous_amount")}
    )


def rolling_annual_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly passenger series per route, with rolling 12-month and year-to-date totals.

    Missing months are filled with 0. ``rolling_12`` is null until the route has 12 months of history.
    """
    monthly_df = aggregate_route_totals(
        read_table(spark, data_dir, "airport_obs"), "PASSENGERS", "month_no"
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("month_no")
    month = col("month_no")
    observed_month = col("seen")
    intervals_df = monthly_df.select(
        *ROUTE_KEY,
        "passengers",
        month.alias("seen"),
        coalesce(lead(month).over(route_window) - 1, month).alias("until"),
    )
    filled_df = intervals_df.withColumn(
        "month_no", explode(sequence(observed_month, col("until")))
    ).withColumns(
        {
            "observed": month == observed_month,
            "passengers": when(month == observed_month, col("passengers")).otherwise(0),
        }
    )
    rolling_sum = F.sum("passengers").over(route_window.rowsBetween(-11, 0))
    ytd_window = Window.partitionBy(*ROUTE_KEY, year_from_month_number(month)).orderBy(
        "month_no"
    )
    return filled_df.select(
        *ROUTE_KEY,
        _month_start_column(),
        "observed",
        "passengers",
        when(row_number().over(route_window) >= 12, rolling_sum).alias("rolling_12"),
        F.sum("passengers").over(ytd_window).alias("year_to_date"),
    )


def route_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each route opened, paused and closed, as runs of consecutive months with flights."""
    monthly_df = aggregate_route_totals(
        read_table(spark, data_dir, "airport_obs"), "OPERATIONS", "month_no"
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    # Gaps and islands: month minus row number is constant within a run and increases by the gap length between runs.
    spell_id = col("month_no") - row_number().over(route_window.orderBy("month_no"))
    active_df = monthly_df.where(col("operations") > 0).withColumn("spell", spell_id)
    spells_df = active_df.groupBy(*ROUTE_KEY, "spell").agg(
        month_start(F.min("month_no")).alias("first_month"),
        month_start(F.max("month_no")).alias("last_month"),
        F.count("*").cast("int").alias("months_flown"),
        F.sum("operations").alias("operations"),
    )
    return spells_df.withColumn(
        "gap_before", col("spell") - lag("spell").over(route_window.orderBy("spell"))
    ).drop("spell")


def compare_dataset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months each dataset covers per route, to identify cargo-only routes and data gaps."""
    measure = col("measure_code")
    by_route_month = filter_route_rows(
        read_table(spark, data_dir, "airport_obs")
    ).groupBy(*ROUTE_KEY, "month_no")
    coverage_df = by_route_month.agg(
        bool_or(measure == "PASSENGERS").alias("passengers"),
        bool_or(measure.isin("GOODS", "MAIL")).alias("cargo"),
        bool_or(measure == "OPERATIONS").alias("operations"),
    )
    first_month = F.min("month_no")
    last_month = F.max("month_no")
    return coverage_df.groupBy(*ROUTE_KEY).agg(
        month_start(first_month).alias("first_month"),
        month_start(last_month).alias("last_month"),
        count_if("passengers").alias("passenger_months"),
        count_if("cargo").alias("cargo_months"),
        count_if("operations").alias("operation_months"),
        count_if(~col("operations")).alias("months_without_operations"),
        (last_month - first_month + 1 - F.count("*")).alias("empty_months"),
    )


def detect_traffic_anomalies(
    spark: SparkSession, data_dir: str, factor: float = 2.0
) -> DataFrame:
    """Flag months whose passenger count is more than ``factor`` times above or below the neighbouring months' median.

    The neighbours are the three months on either side, at least four of which must have data.
    """
    monthly_df = aggregate_route_totals(
        read_table(spark, data_dir, "airport_obs"), "PASSENGERS", "month_no"
    )
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("month_no")
    frames = (
        route_window.rangeBetween(-NEIGHBOUR_MONTHS, -1),
        route_window.rangeBetween(1, NEIGHBOUR_MONTHS),
    )
    neighbours = sort_array(
        concat(*[collect_list("passengers").over(frame) for frame in frames])
    )
    count = size("nearby")
    median = (
        get("nearby", shiftright(count - 1, 1)) + get("nearby", shiftright(count, 1))
    ) / 2
    baseline_df = (
        monthly_df.withColumn("nearby", neighbours)
        .where(count >= MIN_NEIGHBOURS)
        .withColumn("typical", median)
    )
    passengers = col("passengers")
    baseline = col("typical")
    anomaly = when(passengers > baseline * factor, "spike").when(
        passengers * factor < baseline, "drop"
    )
    flagged_df = baseline_df.select(
        *ROUTE_KEY,
        _month_start_column(),
        passengers,
        baseline,
        anomaly.alias("anomaly"),
    )
    return flagged_df.where(col("anomaly").isNotNull())
