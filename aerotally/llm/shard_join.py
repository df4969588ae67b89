"""Joining requests to a sharded model or index that is too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from aerotally.operators.reshape import union_all
from aerotally.session import register_pickle_by_value, get_parallelism

register_pickle_by_value(__name__)

ShardHandler = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def join_shards(
    shards_df: DataFrame,
    requests_df: DataFrame,
    key: str,
    handler: ShardHandler,
    schema: str,
) -> DataFrame:
    """Call ``handler`` for each value of the integer join ``key`` present on both sides.

    Unlike a cogroup, only the key's ``shards_df`` rows must fit in memory; its requests are streamed in batches.
    Keys are assigned to partitions round-robin, which spreads a few large shards more evenly than hash partitioning.
    """
    shard_columns = shards_df.columns
    request_columns = requests_df.columns

    def split_by_key_and_side(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            sides = batch["_asks"].to_numpy()
            boundaries = (
                np.flatnonzero((keys[1:] != keys[:-1]) | (sides[1:] != sides[:-1])) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), batch.num_rows]):
                yield keys[start], sides[start], batch.slice(start, end - start)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_key, shard_table = None, None
        for (group_key, is_request), group in groupby(
            split_by_key_and_side(batches), itemgetter(0, 1)
        ):
            if not is_request:
                shard_key = group_key
                shard_table = pa.Table.from_batches(
                    [batch.select(shard_columns) for *_, batch in group]
                )
            elif group_key == shard_key:
                yield from handler(
                    shard_table, (batch.select(request_columns) for *_, batch in group)
                )

    tagged_df = union_all(
        df.withColumn("_asks", lit(is_request))
        for is_request, df in enumerate((shards_df, requests_df))
    )
    num_partitions = get_parallelism(shards_df.sparkSession)
    partitioned_df = tagged_df.repartitionById(
        num_partitions, pmod(key, lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions(key, "_asks").mapInArrow(
        join_partition, schema
    )
