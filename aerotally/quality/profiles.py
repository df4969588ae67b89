"""Data profiling for the downloaded cubes. All rows are included, even duplicate and invalid ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, when

from aerotally.functions.periods import period_bounds, period_grain
from aerotally.functions.places import airport_ident, is_airport, place_level
from aerotally.operators.profile import constant_columns, profile_columns, value_counts
from aerotally.operators.reshape import get_string_columns, union_all
from aerotally.plans.observations import read_combined_cubes
from aerotally.sources.tables import CUBE_TABLES, read_table


def _profile_each_cube(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile_fn(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in CUBE_TABLES
    )


def profile_cube_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's row count and the type, populated count and exact distinct count of every column."""
    return _profile_each_cube(
        spark, data_dir, lambda df: profile_columns(df, by=["dataset"])
    )


def list_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every string column except ``time_period``, to reveal unexpected dimension members."""
    return _profile_each_cube(
        spark,
        data_dir,
        lambda df: value_counts(df, get_string_columns(df, without=["time_period"])),
    )


def find_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that are constant within a dataset and can be dropped from it."""
    return _profile_each_cube(
        spark, data_dir, lambda df: constant_columns(df, by=["dataset"])
    )


def classify_stopover_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each stopover code by hierarchy level, separating airports from countries, regions and remainders."""
    code_counts_df = (
        read_table(spark, data_dir, "airport_obs")
        .groupBy("stopover_code")
        .agg(count("*").alias("row_count"))
    )
    return code_counts_df.select(
        "stopover_code",
        place_level("stopover_code").alias("place_level"),
        when(is_airport("stopover_code"), airport_ident("stopover_code")).alias(
            "ident"
        ),
        "row_count",
    )


def parse_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each period label in both cubes into a grain, start date and end date, to reveal malformed labels."""
    label_counts_df = (
        read_combined_cubes(spark, data_dir)
        .groupBy("time_period")
        .agg(count("*").alias("row_count"))
    )
    start, end = period_bounds()
    return label_counts_df.select(
        "time_period",
        period_grain().alias("grain"),
        start.alias("period_start"),
        end.alias("period_end"),
        "row_count",
    )
