"""Helpers for selecting, renaming and pivoting cube columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from aerotally.functions.amounts import sum_where


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of the given columns is missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise KeyError(f"Missing columns {missing}; found {df.columns}")


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns by name. Unlike ``DataFrame.drop``, this raises an error for unknown columns."""
    require_columns(df, names)
    return df.drop(*names)


def drop_columns_by_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Drop every column whose name ends in ``suffix``, such as one language's labels or all codes."""
    return df.drop(*[name for name in df.columns if name.endswith(suffix)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that two names can be swapped. Unknown names are ignored."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def get_string_columns(df: DataFrame, without: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns, excluding those in ``without``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in without
    ]


def add_missing_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add a typed null column for each entry in ``column_types`` that is missing from ``df``."""
    missing_cols = [
        lit(None).cast(data_type).alias(name)
        for name, data_type in column_types.items()
        if name not in df.columns
    ]
    return df.select("*", *missing_cols)


def slice_cube(df: DataFrame, members: Mapping[str, object]) -> DataFrame:
    """Filter to rows where each given column equals the given member. The predicate is pushed down to the scan."""
    return df.where(
        reduce(
            and_,
            [column(name) == member for name, member in members.items()],
            lit(True),
        )
    )


def create_single_row_df(
    spark: SparkSession, values: Mapping[str, object]
) -> DataFrame:
    """Create a single-row DataFrame for storing precomputed values. Integers are cast to bigint."""
    literals = [
        lit(value).cast("bigint") if type(value) is int else lit(value)
        for value in values.values()
    ]
    return spark.range(1, numPartitions=1).select(*literals).toDF(*values)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pivot_sums(
    df: DataFrame,
    keys: Sequence[Column | str],
    conditions: Mapping[str, Column],
    value_col: str = "obs_value",
) -> DataFrame:
    """Return one row per key with one sum per named condition, or null if no matching row has a value.

    This needs one shuffle where ``pivot`` needs two, preserves null keys, and produces the same schema
    regardless of which members occur in the data.
    """
    return df.groupBy(*keys).agg(
        *[
            sum_where(condition, value_col).alias(name)
            for name, condition in conditions.items()
        ]
    )
