"""Helpers for raw download payloads, stored in a binary column named ``body``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    length,
    lit,
    substr,
    when,
)

HTTP_OK = 200
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the ``path`` and ``body`` of each file in a folder, for cubes downloaded externally."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", col("content").alias("body"))


def is_status_ok() -> Column:
    """Return true only for HTTP 200. A null status, such as after a timeout, returns false."""
    return col("http_status").eqNullSafe(HTTP_OK)


def is_ok_with_content_type(*content_types: str) -> Column:
    """Return true for an HTTP 200 response with one of the given content types."""
    return (col("http_status") == HTTP_OK) & col("content_type").isin(*content_types)


def body_is_utf8() -> Column:
    """Return true if the body is valid UTF-8. An empty body counts as valid."""
    return coalesce(is_valid_utf8(col("body").cast("string")), lit(False))


def decode_body() -> Column:
    """Decode the body as UTF-8 and strip any byte-order mark. Invalid UTF-8 returns null."""
    text = col("body").cast("string")
    return when(
        body_is_utf8(),
        when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text),
    )


def body_error_reason() -> Column:
    """Return the error reason for an empty or non-UTF-8 body, or null if the body is readable."""
    return when(coalesce(length("body"), lit(0)) == 0, "empty_body").when(
        ~body_is_utf8(), "not_utf8"
    )
