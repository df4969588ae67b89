"""Heavy hitters from mergeable Misra-Gries summaries (Agarwal et al., "Mergeable Summaries", PODS 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from aerotally.operators.lineage import measure


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], weight_col: str, share: float, error: float
) -> DataFrame:
    """Return the keys that account for at least ``share`` of the total of ``weight_col``, a non-negative bigint.

    Each task keeps ``1 / error`` counters regardless of key cardinality, and only those are shuffled. Weights
    are never overestimated, and are underestimated by at most ``error`` of the total. Every key above ``share``
    is reported, and none below ``share - error``.
    """
    if not 0 < error < share:
        raise ValueError(
            f"The error ({error}) must lie between 0 and the share ({share})"
        )
    keys = list(keys)
    max_counters = math.ceil(1 / error)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, total_weight = None, 0
        for batch in batches:
            batch_table = pa.table(batch.columns, names=[*keys, weight_col])
            total_weight += pc.sum(batch_table[weight_col]).as_py() or 0
            combined = (
                batch_table
                if summary is None
                else pa.concat_tables([summary, batch_table])
            )
            sums = combined.group_by(keys, use_threads=False).aggregate(
                [(weight_col, "sum")]
            )
            counters = sums[f"{weight_col}_sum"]
            if len(sums) > max_counters:
                counters = pc.subtract(
                    counters, counters.sort("descending")[max_counters]
                )
            summary = (
                sums.select(keys)
                .append_column(weight_col, counters)
                .filter(pc.greater(counters, 0))
            )
        if summary is not None:
            total_row = pa.table({weight_col: [0], "_total": [total_weight]})
            yield from pa.concat_tables(
                [summary, total_row], promote_options="default"
            ).to_batches()

    weighted_df = df.where(col(weight_col) > 0).select(*keys, weight_col)
    fields = [StructField(field.name, field.dataType) for field in weighted_df.schema]
    summaries_df = weighted_df.mapInArrow(
        summarize_partition, StructType([*fields, StructField("_total", LongType())])
    )
    merged = measure(
        summaries_df.groupBy(*keys).agg(
            F.sum(weight_col).alias(weight_col), F.sum("_total").alias("_total")
        ),
        total=F.sum("_total"),
    )
    cutoff = (share - error) * (merged.metrics["total"] or 0)
    return merged.frame.where((col(weight_col) > 0) & (col(weight_col) >= cutoff)).drop(
        "_total"
    )
