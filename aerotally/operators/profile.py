"""Exact column profiles, each computed in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, get, lit

from aerotally.functions.amounts import or_zero, sum_where
from aerotally.operators.reshape import column


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` per group, ``column_name`` and ``member_value`` (as a string), including nulls."""
    string_cols = [
        column(name).cast("string").alias(str(index))
        for index, name in enumerate(columns)
    ]
    unpivoted_df = df.select(*by, *string_cols).unpivot(
        list(by), None, "_place", "member_value"
    )
    counts = unpivoted_df.groupBy(
        *by, col("_place").cast("int").alias("_place"), "member_value"
    ).count()
    return counts.select(
        *by,
        get(lit(list(columns)), col("_place")).alias("column_name"),
        "member_value",
        col("count").alias("row_count"),
    )


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each column's index, data type, row count, non-null count and distinct count (null as one value)."""
    column_index = (array_position(lit(df.columns), col("column_name")) - 1).cast("int")
    grouped_counts = value_counts(df, df.columns, by).groupBy(*by, "column_name")
    return grouped_counts.agg(
        column_index.alias("column_index"),
        get(lit([dtype for _, dtype in df.dtypes]), column_index).alias("data_type"),
        F.sum("row_count").alias("row_count"),
        or_zero(sum_where(col("member_value").isNotNull(), "row_count")).alias(
            "non_null_count"
        ),
        count("*").alias("distinct_count"),
    )


def constant_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the columns with at most one distinct non-null value in a group, with that value and the null count."""
    counts = value_counts(df, [name for name in df.columns if name not in by], by)
    return (
        counts.groupBy(*by, "column_name")
        .agg(
            count("member_value").alias("_values"),
            F.max("member_value").alias("constant_value"),
            or_zero(sum_where(col("member_value").isNull(), "row_count")).alias(
                "null_count"
            ),
        )
        .where(col("_values") <= 1)
        .drop("_values")
    )
