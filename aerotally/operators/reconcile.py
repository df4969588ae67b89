"""Reconciliation of published totals against the sums of their components."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from aerotally.functions.amounts import DEFAULT_TOLERANCE, Tolerance, or_zero
from aerotally.operators.folding import (
    pivot_months,
    month_has_rows,
    month_column,
    month_columns,
    period_label,
    unpivot_months,
)
from aerotally.operators.joins import can_broadcast, lookup
from aerotally.operators.lineage import MaterializedFrame, measure
from aerotally.operators.reshape import pivot_sums


def add_reconciliation_result(
    df: DataFrame,
    total_col: str,
    parts_sum: Column,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Add ``difference`` (published total minus component sum) and an ``is_valid`` flag for the tolerance check."""
    total = col(total_col)
    return df.withColumns(
        {
            "difference": total - parts_sum,
            "is_valid": tolerance.accepts(total, parts_sum),
        }
    )


def violations(report_df: DataFrame) -> DataFrame:
    """Return the rows of a reconciliation report that failed validation."""
    return report_df.where(~col("is_valid")).drop("is_valid")


def reconcile_members(
    df: DataFrame,
    grain: Sequence[str],
    dimension: str,
    total_member: str,
    part_members: Mapping[str, str],
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare a dimension's ``total_member`` with the sum of its ``part_members`` at the given grain.

    ``part_members`` maps output column names to members. Missing values count as 0 and null grouping keys are
    preserved. Uses a single aggregation and supports streaming DataFrames.
    """
    members = {"published": total_member, **part_members}
    pivoted_df = pivot_sums(
        df, grain, {name: col(dimension) == member for name, member in members.items()}
    )
    summed_df = pivoted_df.withColumns(
        {
            "published": or_zero("published"),
            "parts_sum": reduce(add, map(or_zero, part_members)),
        }
    )
    return add_reconciliation_result(
        summed_df, "published", col("parts_sum"), tolerance
    )


def reconcile_hierarchy(
    df: DataFrame,
    cell_key: Sequence[str],
    dimension: str,
    edges_df: DataFrame,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Compare each parent cell along ``dimension`` with the sum of its direct children.

    ``edges_df`` contains distinct (child, parent) rows. Each cell is mapped to its own check and its parents'
    checks, which avoids a self-join of the cube and lets high-fanout parents be aggregated in parallel. Cells
    with a ``time_period`` are packed into one row per year for the shuffle.
    """
    child, parent = map(col, edges_df.columns)
    child_roles_df = edges_df.select(
        child.alias(dimension), parent.alias("_check"), lit(False).alias("_is_total")
    )
    roles_df = child_roles_df.union(
        edges_df.select(parent).distinct().select(parent, parent, lit(True))
    )
    pack_by_year = "time_period" in cell_key and dimension != "time_period"
    period_col = "time_period" if pack_by_year else "_period"
    series_key = [name for name in cell_key if name != period_col]
    yearly_df = pivot_months(
        df if pack_by_year else df.withColumn(period_col, lit("")),
        series_key,
        period_col,
    )
    is_total = col("_is_total")
    sums_df = (
        lookup(
            yearly_df, _filter_roles_for_broadcast(roles_df, df, dimension), dimension
        )
        .withColumn(dimension, col("_check"))
        .groupBy(*series_key, "_year")
        .agg(
            *month_columns(
                "published",
                lambda month: F.sum(when(is_total, month_column("obs_value", month))),
            ),
            *month_columns(
                "children_sum",
                lambda month: or_zero(
                    F.sum(when(~is_total, month_column("obs_value", month)))
                ),
            ),
            *month_columns(
                "children", lambda month: count_if(~is_total & month_has_rows(month))
            ),
        )
    )
    value_cols = ["published", "children_sum", "children"]
    checks_df = (
        unpivot_months(sums_df, *value_cols)
        .withColumn(period_col, period_label())
        .select(*cell_key, *value_cols)
    )
    return add_reconciliation_result(
        checks_df.where(col("published").isNotNull()),
        "published",
        col("children_sum"),
        tolerance,
    )


def _filter_roles_for_broadcast(
    roles_df: DataFrame, df: DataFrame, dimension: str
) -> MaterializedFrame:
    """Materialize the roles, filtering them to the members present in ``df`` if they are too large to broadcast."""
    materialized_roles = measure(roles_df)
    if can_broadcast(materialized_roles):
        return materialized_roles
    return measure(
        materialized_roles.frame.join(
            df.select(dimension).distinct(), dimension, "left_semi"
        )
    )
