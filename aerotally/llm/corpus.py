"""Text corpus table schemas and DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.types import StructType

from aerotally.operators.joins import can_broadcast
from aerotally.operators.lineage import measure
from aerotally.operators.reshape import add_missing_columns
from aerotally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# The ISO 639 code for an undetermined language.
UNDETERMINED_LANGUAGE = "und"

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`SCHEMAS`. Extra columns are preserved and missing ones are added as null."""
    column_types = dict(field.split() for field in SCHEMAS[name].split(","))
    return add_missing_columns(
        spark.read.parquet(table_path(data_dir, name)), column_types
    )


def text_or_empty() -> Column:
    """Return the ``text`` column, with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def language_or_default() -> Column:
    """Return the ``lang`` column, with nulls replaced by :data:`UNDETERMINED_LANGUAGE`."""
    return coalesce(col("lang"), lit(UNDETERMINED_LANGUAGE)).alias("lang")


def is_held_out() -> Column:
    """Return true for documents in the one-third holdout split, whose labels are used for evaluation only."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def map_text_batches(
    texts_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` to rows that contain full document texts.

    Spark's default batch of 10,000 such rows takes tens of megabytes in both the JVM and Python, which the allocators
    then retain. Unless already configured, the Arrow batch size is therefore set to 2 MiB for the rest of the session.
    """
    conf = texts_df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, 2 << 20)
    return texts_df.mapInArrow(func, schema)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest ``key`` hashes, independent of partitioning.

    The table is first filtered to a small multiple of that size, so the final single-task top-N is cheap.
    """
    key_hash = xxhash64(key, lit("sample"))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(max_rows)
    )


def join_documents(
    docs_df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join documents by id to a narrow table, broadcasting it when small enough to avoid shuffling the texts."""
    measured = measure(lookup_df)
    return docs_df.join(
        broadcast(measured.frame) if can_broadcast(measured) else measured.frame,
        on,
        how,
    )


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose ``doc_id`` is not in ``rejected_df``, preserving all columns and their order."""
    filtered_df = join_documents(
        docs_df, rejected_df.select("doc_id").distinct(), "doc_id", "left_anti"
    )
    return filtered_df.to(docs_df.schema)
