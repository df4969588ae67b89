"""Decomposition of year-on-year traffic growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    least,
    lit,
    when,
)

from aerotally.functions.amounts import or_zero, sum_where
from aerotally.functions.periods import month_bit
from aerotally.operators.joins import lookup
from aerotally.plans.observations import BASE_YEAR_KEY, ROUTE_KEY, filter_route_rows
from aerotally.sources.tables import read_table


def explain_traffic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each base's yearly passenger change into opened routes, closed routes, and flight and load effects.

    Only months that the base reports in both years are compared, so a partial year does not appear as a decline.
    Continuing routes that lack flight counts in either year are ``unexplained``. The five components sum to the change.
    """
    cube_df = read_table(spark, data_dir, "airport_obs")

    def explode_comparison_years(df: DataFrame) -> DataFrame:
        """Emit each row twice: for its own year (``age`` 0) and as the next year's baseline (``age`` 1)."""
        exploded_df = df.withColumn("age", explode(lit([0, 1])))
        return exploded_df.withColumn("traffic_year", col("traffic_year") + col("age"))

    masks_df = (
        filter_route_rows(cube_df, "PASSENGERS")
        .groupBy(*BASE_YEAR_KEY)
        .agg(bit_or(month_bit()).alias("reported"))
    )
    shared_mask = when(count("*") == 2, bit_and("reported")).alias("shared")
    overlap_df = (
        explode_comparison_years(masks_df)
        .groupBy(*BASE_YEAR_KEY)
        .agg(shared_mask)
        .where(col("shared") != 0)
    )

    obs_df = explode_comparison_years(
        filter_route_rows(
            cube_df.where(col("measure_code").isin("PASSENGERS", "OPERATIONS"))
        )
    )
    comparable_df = lookup(obs_df, overlap_df, BASE_YEAR_KEY).where(
        col("shared").bitwiseAND(month_bit()) != 0
    )
    metric_specs = {
        "carried": ("PASSENGERS", 1),
        "carries": ("PASSENGERS", 0),
        "flew": ("OPERATIONS", 1),
        "flies": ("OPERATIONS", 0),
    }
    agg_exprs = [
        or_zero(
            sum_where((col("measure_code") == measure) & (col("age") == year_offset))
        ).alias(name)
        for name, (measure, year_offset) in metric_specs.items()
    ]
    routes_df = comparable_df.groupBy(*ROUTE_KEY, "traffic_year", "shared").agg(
        *agg_exprs
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    prev_pax, curr_pax, prev_flights, curr_flights = map(col, metric_specs)
    is_continuing = least(prev_pax, curr_pax) > 0
    has_flights = least(prev_flights, curr_flights) > 0
    return routes_df.groupBy(
        *BASE_YEAR_KEY, bit_count("shared").cast("bigint").alias("months")
    ).agg(
        F.sum(prev_pax).alias("previous_passengers"),
        F.sum(curr_pax).alias("passengers"),
        sum_if(prev_pax == 0, curr_pax).alias("opened"),
        sum_if(curr_pax == 0, -prev_pax).alias("closed"),
        sum_if(
            is_continuing & has_flights,
            (curr_flights - prev_flights) * (prev_pax / prev_flights),
        ).alias("flights_effect"),
        sum_if(
            is_continuing & has_flights,
            curr_pax - curr_flights.cast("double") * prev_pax / prev_flights,
        ).alias("load_effect"),
        sum_if(is_continuing & ~has_flights, curr_pax - prev_pax).alias("unexplained"),
    )
