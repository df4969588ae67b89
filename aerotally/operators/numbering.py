"""Consecutive row numbers and running totals that avoid single-partition windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from aerotally.operators.joins import lookup
from aerotally.operators.lineage import measure


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive bigint row numbers from ``start``, sorted by ``order_by``, which must be unique.

    Rows are range-partitioned and numbered within each partition. Only one summary row per partition is
    collected to the driver, to compute the partition offsets.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_slot": monotonically_increasing_id(),
    }
    indexed = measure(
        df.orderBy(*order_by).withColumns(position_cols), last_range=F.max("_range")
    )
    partition_stats = [(0, 0, indexed.rows)]
    if indexed.metrics["last_range"]:
        partition_stats = sorted(
            indexed.frame.groupBy("_range").agg(F.min("_slot"), count("*")).collect()
        )
    offsets = [0] * (partition_stats[-1][0] + 1)
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = start - first_id
        start += row_count
    offset = get(lit(offsets).cast("array<bigint>"), col("_range"))
    return indexed.frame.select(*df.columns, (col("_slot") + offset).alias(output_col))


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Column,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, sorted by ``order_by`` and including the current row.

    ``block`` splits a key's rows into contiguous ranges and must be non-decreasing in ``order_by``. Windows run
    within each block and over the block totals, never over all rows of a key.
    """

    def cumulative_sum(window: Window) -> Column:
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    with_block = df.withColumn("_block", block)
    offsets = (
        with_block.groupBy(*keys, "_block")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            *keys,
            "_block",
            (
                cumulative_sum(Window.partitionBy(*keys).orderBy("_block"))
                - col(value_col)
            ).alias("_offset"),
        )
    )
    partial_sums = with_block.withColumn(
        output_col,
        cumulative_sum(Window.partitionBy(*keys, "_block").orderBy(order_by)),
    )
    return lookup(partial_sums, offsets, [*keys, "_block"]).select(
        *df.columns, (col(output_col) + col("_offset")).alias(output_col)
    )
