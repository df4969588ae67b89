"""Skew-tolerant equi-joins.

Adaptive query execution does not split a skewed partition if a later step reuses its partitioning or one side was
just aggregated on the join key, and it cannot detect a key with few input rows but a very large fan-out. These
joins salt hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from aerotally.operators.lineage import MaterializedFrame, measure, stage
from aerotally.session import BROADCAST_BYTES, ROWS_PER_TASK, get_parallelism

# Only the hottest keys are salted, which caps the broadcast key list at a few hundred kilobytes. Any other key
# accounts for less than 1/10,000 of the work and is joined unsalted.
MAX_SALTED_KEYS = 10_000


def can_broadcast(table: MaterializedFrame) -> bool:
    """Return whether a materialized table is within the broadcast size threshold."""
    return table.size_bytes <= BROADCAST_BYTES.get(table.frame.sparkSession)


def lookup(
    facts: DataFrame,
    lookup_table: DataFrame | MaterializedFrame,
    on: str | Sequence[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Join ``facts`` to a lookup table that has one or a few rows per join key.

    The table is materialized, then broadcast if it is small and otherwise joined with :func:`salted_join`. ``how``
    is inner, left, left_semi or left_anti. Set ``stored`` to skip staging if ``facts`` is cheap to read twice.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if isinstance(lookup_table, DataFrame):
        lookup_table = measure(lookup_table)
    if can_broadcast(lookup_table):
        return facts.join(broadcast(lookup_table.frame), keys, how)
    return salted_join(facts, lookup_table.frame, keys, how, stored)


def salted_join(
    facts: DataFrame,
    lookup_table: DataFrame,
    keys: list[str],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Stage ``facts`` unless ``stored``, find its hot keys, then shuffle-join with each salted across several tasks."""
    facts = facts if stored else stage(facts)
    return _grid_join(
        facts, lookup_table.hint("merge"), keys, how, _find_hot_keys(facts, keys)
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per join key.

    A hot key's cross product is split into square tiles that are distributed across tasks. Both sides are read
    twice, so they should be materialized or cheap to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    tile_size = math.isqrt(ROWS_PER_TASK.get(left.sparkSession))
    counts = _count_rows_per_key(left, keys, "_left").join(
        _count_rows_per_key(right, keys, "_right"), "_key"
    )
    key_stats = counts.select(
        "_key",
        (col("_left").cast("double") * col("_right")).alias("_work"),
        ceil(col("_left") / tile_size).alias("_across"),
        ceil(col("_right") / tile_size).alias("_down"),
    )
    return _grid_join(left, right, keys, "inner", _select_skewed_keys(key_stats))


def salted_repartition(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, salting hot keys across several partitions. ``df`` is read twice."""
    salted_df = _add_salt(
        df,
        list(keys),
        _find_hot_keys(df, list(keys)).frame,
        one_of="_across",
        all_of="_down",
    )
    return salted_df.drop("_across", "_down")


def select_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    last: bool = False,
) -> DataFrame:
    """Return the first (or last) row per key in ascending ``order_by`` order, using map-side partial aggregation."""
    agg_func = max_by if last else min_by
    value_cols = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_best")
    )
    return selected_df.select(*keys, "_best.*").select(*df.columns)


def _count_rows_per_key(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Count rows per key. Keys are hashed, which makes them fixed-width and lets null be a hot key too."""
    return df.groupBy(xxhash64(*keys).alias("_key")).agg(count("*").alias(count_col))


def _find_hot_keys(df: DataFrame, keys: list[str]) -> MaterializedFrame:
    num_buckets = ceil(col("_work") / ROWS_PER_TASK.get(df.sparkSession))
    return _select_skewed_keys(
        _count_rows_per_key(df, keys, "_work").withColumns(
            {"_across": num_buckets, "_down": lit(1)}
        )
    )


def _select_skewed_keys(key_stats: DataFrame) -> MaterializedFrame:
    """Return the keys whose workload exceeds ``ROWS_PER_TASK``, each with the dimensions of its salt grid."""
    parallelism = lit(get_parallelism(key_stats.sparkSession))
    return measure(
        key_stats.where(col("_work") > ROWS_PER_TASK.get(key_stats.sparkSession))
        .orderBy(desc("_work"), "_key")
        .limit(MAX_SALTED_KEYS)
        .select(
            "_key",
            *[
                least(axis, parallelism).cast("int").alias(axis)
                for axis in ("_across", "_down")
            ],
        )
    )


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: MaterializedFrame,
) -> DataFrame:
    """Join hot keys on a 2D salt grid, replicating left rows along one grid column and right rows along one grid row."""
    if not hot_keys.rows:
        return left.join(right, keys, how)
    salted_left = _add_salt(
        left, keys, hot_keys.frame, one_of="_across", all_of="_down"
    )
    salted_right = _add_salt(
        right, keys, hot_keys.frame, one_of="_down", all_of="_across"
    )
    return salted_left.join(
        salted_right.hint("merge"), [*keys, "_across", "_down"], how
    ).drop("_across", "_down")


def _add_salt(
    df: DataFrame, keys: list[str], hot_keys: DataFrame, one_of: str, all_of: str
) -> DataFrame:
    """Salt each row on the ``one_of`` axis, replicate it along the ``all_of`` axis and repartition.

    The salt does not depend on row order, so task retries are safe.
    """
    salt = xxhash64(*df.columns, spark_partition_id())
    with_grid_size = df.withColumns({"_key": xxhash64(*keys), "_salt": salt}).join(
        broadcast(hot_keys), "_key", "left"
    )
    return with_grid_size.select(
        *df.columns,
        pmod("_salt", coalesce(one_of, lit(1))).cast("int").alias(one_of),
        explode(sequence(lit(0), coalesce(all_of, lit(1)) - 1)).alias(all_of),
    ).repartition(get_parallelism(df.sparkSession), *keys, "_across", "_down")
