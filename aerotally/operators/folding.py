"""Pivot a series to one row per year, with columns for the annual value and the twelve monthly values.

A cell's dimension codes are much larger than its value. Pivoting shuffles them once per year instead of once per
month, and the aggregation buffers remain fixed-width, so each task can pre-aggregate its rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    substr,
    when,
)

from aerotally.functions.amounts import sum_where
from aerotally.functions.periods import MONTH_PREFIXES, parse_month_prefix

# Month 0 holds the annual value.
MONTHS = range(len(MONTH_PREFIXES) + 1)


def month_columns(name: str, build_expr: Callable[[int], Column]) -> list[Column]:
    """Build the pivoted columns for ``name``, one per month."""
    return [build_expr(month).alias(f"_{name}_{month}") for month in MONTHS]


def month_column(name: str, month: int) -> Column:
    """Return the pivoted column for ``name`` in the given month."""
    return col(f"_{name}_{month}")


def monthly_sums(value_col: str) -> list[Column]:
    """Return the sum aggregates that pivot ``value_col`` on ``_month``."""
    return month_columns(
        value_col, lambda month: sum_where(col("_month") == month, value_col)
    )


def pivot_months(
    df: DataFrame, series_keys: Sequence[str], period_col: str = "time_period"
) -> DataFrame:
    """Sum and pivot ``obs_value`` to one row per series and ``_year``. Non-monthly labels are treated as years."""
    year = when(col("_month") > 0, substr(period_col, lit(len("MM/") + 1))).otherwise(
        col(period_col)
    )
    parsed_df = df.withColumn("_month", parse_month_prefix(period_col)).withColumn(
        "_year", year
    )
    month_bitmask = bit_or(call_function("shiftleft", lit(1), col("_month"))).alias(
        "_present"
    )
    return parsed_df.groupBy(*series_keys, "_year").agg(
        month_bitmask, *monthly_sums("obs_value")
    )


def month_has_rows(month: Column | int) -> Column:
    """Return whether the input to :func:`pivot_months` had a row for this month, even one with a null value."""
    return bit_get("_present", lit(month)) == 1


def unpivot_months(pivoted_df: DataFrame, *names: str) -> DataFrame:
    """Unpivot to one row per ``_month``, replacing each name's pivoted columns with a single column."""
    month_structs = [
        struct(
            lit(month).alias("_month"),
            *[month_column(n, month).alias(n) for n in names],
        )
        for month in MONTHS
    ]
    pivoted_cols = [f"_{name}_{month}" for name in names for month in MONTHS]
    return pivoted_df.select("*", inline(array(*month_structs))).drop(*pivoted_cols)


def period_label() -> Column:
    """Rebuild the period label that :func:`pivot_months` parsed into ``_month`` and ``_year``."""
    return concat(get(lit(["", *MONTH_PREFIXES]), col("_month")), "_year")


def unpivot_cells(pivoted_df: DataFrame) -> DataFrame:
    """Unpivot :func:`pivot_months` output to one row per input cell, with ``time_period`` and summed ``obs_value``."""
    cells = unpivot_months(pivoted_df, "obs_value").where(month_has_rows(col("_month")))
    return cells.withColumn("time_period", period_label()).drop(
        "_year", "_month", "_present"
    )
