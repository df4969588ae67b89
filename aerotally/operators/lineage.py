"""Materialize intermediate results in the shared directory, where they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from aerotally.session import new_scratch_path, get_shared_dir

BYTES_PER_FIELD = 16

_staged_paths: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but via a Parquet table that is deleted when the enclosing :func:`scratch` exits.

    A checkpoint inherits its plan's size estimate, which is squared by every iteration of a self-join loop
    until query planning stalls. Reading back from Parquet resets the estimate to the actual size.
    """
    return _stage(df, _staged_paths.get())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables created by :func:`stage` inside the block when the block exits.

    A result that must outlive the block should be written to its own location or passed to the yielded
    function, which stages it in the enclosing scope.
    """
    outer_paths, scope_paths = _staged_paths.get(), []
    token = _staged_paths.set(scope_paths)
    try:
        yield lambda df: _stage(df, outer_paths)
    finally:
        _staged_paths.reset(token)
        for path in map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, scope_paths):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
                path, True
            )


def _stage(df: DataFrame, owner: list[str] | None) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "stage")
    if owner is not None:
        owner.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame and the metrics observed while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    def select(self, *columns: Column | str) -> MaterializedFrame:
        """Rename or drop columns. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> MaterializedFrame:
        """Filter rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))


def measure(
    df: DataFrame,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> MaterializedFrame:
    """Materialize ``df`` and collect its row count, estimated size and any extra ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = {
        "_rows": count("*"),
        "_bytes": F.sum(_estimate_row_bytes(df)),
        **metrics,
    }
    materialized_df = store(
        df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    observed = dict(observation.get)
    return MaterializedFrame(
        materialized_df, observed.pop("_rows"), observed.pop("_bytes") or 0, observed
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size
