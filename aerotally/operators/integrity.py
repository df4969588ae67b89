"""Checks for primary and foreign key constraints, which plain Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, lit, struct, to_json

from aerotally.operators.reshape import union_all

MAX_ERROR_EXAMPLES = 5


class IntegrityError(Exception):
    """Raised when a table violates one of its declared constraints."""


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
        .where(col("row_count") > 1)
    )


def find_orphan_keys(df: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``column_name`` and ``value`` of each foreign key that is null or not in its referenced table.

    ``references`` maps each foreign key column to a single-column DataFrame of valid keys.
    """
    foreign_keys = df.select(
        *[col(name).cast("bigint") for name in references]
    ).unpivot([], None, "column_name", "value")
    valid_keys = union_all(
        parent_df.select(
            lit(name).alias("column_name"),
            col(parent_df.columns[0]).cast("bigint").alias("value"),
        )
        for name, parent_df in references.items()
    )
    return foreign_keys.distinct().join(
        valid_keys, ["column_name", "value"], "left_anti"
    )


def check_keys(
    table_name: str,
    df: DataFrame,
    key_cols: Sequence[str],
    references: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise :class:`IntegrityError` if ``key_cols`` is not unique or a foreign key is not in its referenced table."""
    violations = {"duplicate key": find_duplicate_keys(df, key_cols)}
    if references:
        violations["dangling key"] = find_orphan_keys(df, references)
    messages = union_all(
        violation_df.select(
            concat(lit(f"{violation_type} "), to_json(struct("*"))).alias("problem")
        )
        for violation_type, violation_df in violations.items()
    )
    examples = messages.orderBy("problem").take(MAX_ERROR_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{table_name}: " + "; ".join(row.problem for row in examples)
        )
