"""Deduplication that avoids shuffling every duplicate of a row to one task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows. For a streaming DataFrame, the deduplication state is unbounded.

    Spark deduplicates map-side before the shuffle only in batch queries, so that step is added here for streams.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).distinct()
