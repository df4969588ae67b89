"""Filters that select the cube rows that are safe to aggregate.

A cube stores totals alongside detail rows in every dimension, so each dimension must be restricted to one
level to avoid double counting. These filters define that logic once for all jobs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from aerotally.functions.amounts import sum_where
from aerotally.functions.members import (
    MAX_MEASURE_VALUE,
    MEASURES,
    MOVEMENTS,
    SERVICES,
    TOTAL_MOVEMENT,
    TOTAL_SERVICE,
)
from aerotally.functions.periods import (
    is_valid_period,
    month_number,
    is_monthly_period,
    period_year,
)
from aerotally.functions.places import is_airport
from aerotally.operators.distinct import deduplicate_rows
from aerotally.operators.reshape import slice_cube, union_all
from aerotally.sources.tables import CUBE_TABLES, read_table

# Together with the origin column, these columns identify a cell. Rows with the same cell key are additive.
COMMON_CELL_KEY = (
    "stopover_code",
    "movement_code",
    "service_code",
    "measure_code",
    "time_period",
)
AIRPORT_CELL_KEY = ("base_code", *COMMON_CELL_KEY)
TERRITORY_CELL_KEY = ("territory_code", *COMMON_CELL_KEY)
COMBINED_CELL_KEY = ("table_name", "origin_code", *COMMON_CELL_KEY)
ROUTE_KEY = ("base_code", "stopover_code")
BASE_YEAR_KEY = ("base_code", "traffic_year")
MEASURE_COLUMNS = tuple(code.lower() for code in MEASURES)


def exclude_columns(columns: tuple[str, ...], *excluded: str) -> tuple[str, ...]:
    """Return ``columns`` without the ``excluded`` names."""
    return tuple(name for name in columns if name not in excluded)


def get_origin_column(cube_df: DataFrame) -> str:
    """Return the name of the column that holds the reporting place."""
    return next(
        name
        for name in ("base_code", "territory_code", "origin_code")
        if name in cube_df.columns
    )


def read_combined_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the codes and values of both cubes, with ``table_name`` identifying the source."""
    cube_dfs = {name: read_table(spark, data_dir, name) for name in CUBE_TABLES}
    return union_all(
        cube_df.select(
            lit(name).alias("table_name"),
            "dataset",
            col(get_origin_column(cube_df)).alias("origin_code"),
            *COMMON_CELL_KEY,
            "obs_value",
        )
        for name, cube_df in cube_dfs.items()
    )


def _build_validation_rules(cube_df: DataFrame) -> dict[str, Column]:
    """Return the conditions a valid row must meet, keyed by failure reason in reporting order."""
    return {
        "null_place": col(get_origin_column(cube_df)).isNotNull()
        & col("stopover_code").isNotNull(),
        "bad_movement": col("movement_code").isin(*MOVEMENTS),
        "bad_service": col("service_code").isin(*SERVICES),
        "bad_measure": col("measure_code").isin(*MEASURES),
        "bad_period": is_valid_period(),
        "out_of_range": col("obs_value").isNull()
        | col("obs_value").between(0, MAX_MEASURE_VALUE),
    }


def fault(cube_df: DataFrame) -> Column:
    """Return the name of the first validation rule that a row fails, or null for a valid row."""
    return coalesce(
        *[
            when(condition, None).otherwise(reason)
            for reason, condition in _build_validation_rules(cube_df).items()
        ]
    )


def filter_valid_rows(cube_df: DataFrame) -> DataFrame:
    """Keep rows with non-null places, known dimension members, a well-formed period and a null or in-range value."""
    return cube_df.where(reduce(and_, _build_validation_rules(cube_df).values()))


def filter_invalid_rows(cube_df: DataFrame) -> DataFrame:
    """Keep rows that fail validation, adding the failure ``reason``."""
    return cube_df.withColumn("reason", fault(cube_df)).where(col("reason").isNotNull())


def filter_monthly_rows(cube_df: DataFrame) -> DataFrame:
    """Keep valid monthly rows, adding ``traffic_year`` and ``month_no``."""
    monthly_df = filter_valid_rows(cube_df.where(is_monthly_period()))
    return monthly_df.withColumns(
        {"traffic_year": period_year(), "month_no": month_number()}
    )


def filter_monthly_totals(cube_df: DataFrame) -> DataFrame:
    """Keep the monthly totals across both directions and all commercial services."""
    return filter_monthly_rows(
        slice_cube(
            cube_df, {"movement_code": TOTAL_MOVEMENT, "service_code": TOTAL_SERVICE}
        )
    )


def filter_non_null_values(df: DataFrame) -> DataFrame:
    """Drop rows whose ``obs_value`` is null, meaning missing or suppressed."""
    return df.where(col("obs_value").isNotNull())


def filter_airport_pairs(df: DataFrame) -> DataFrame:
    """Keep rows where both endpoints are airports rather than areas or remainder buckets."""
    return df.where(is_airport("stopover_code") & is_airport("base_code"))


def filter_route_rows(cube_df: DataFrame, measure: str | None = None) -> DataFrame:
    """Keep non-null monthly totals between two airports. These count each base's traffic exactly once."""
    if measure:
        cube_df = slice_cube(cube_df, {"measure_code": measure})
    return filter_airport_pairs(filter_monthly_totals(filter_non_null_values(cube_df)))


def aggregate_route_totals(
    cube_df: DataFrame, measure: str, *period_cols: str
) -> DataFrame:
    """Sum one measure by route and ``period_cols`` into a column named after the measure."""
    return (
        filter_route_rows(cube_df, measure)
        .groupBy(*ROUTE_KEY, *period_cols)
        .agg(F.sum("obs_value").alias(measure.lower()))
    )


def build_measure_aggregates() -> list[Column]:
    """Build the sums that pivot measures into :data:`MEASURE_COLUMNS`. A measure with no values is null."""
    return [
        sum_where(col("measure_code") == code).alias(name)
        for code, name in zip(MEASURES, MEASURE_COLUMNS)
    ]


def deduplicate_revisions(revisions_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns once per revision. Redelivered records are assumed to be exact duplicates."""
    return deduplicate_rows(revisions_df.select("revision_id", *columns)).drop(
        "revision_id"
    )
