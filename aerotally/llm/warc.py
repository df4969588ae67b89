"""Convert ARC files to WARC 1.1 (ISO 28500) with payload deduplication, and read WARC files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    get,
    isnull,
    length,
    lit,
    lpad,
    min_by,
    overlay,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from aerotally.functions.arrays import bind_once
from aerotally.llm.arc import read_arc
from aerotally.llm.archives import (
    ArchiveRecord,
    read_block,
    read_records,
    write_records,
)
from aerotally.llm.corpus import join_documents
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import scratch, stage
from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

VERSION_LINE = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
# The base-32 alphabets of Spark's conv() and of RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*([0-9]{1,18})\s")
HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
# The columns that :func:`read_warc` extracts from the header.
NAMED_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "warc_date": "WARC-Date",
    "block_digest": "WARC-Block-Digest",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}


def sha1_digest(content: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of ``content``, prefixed with ``sha1:``."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return concat(
            *[
                lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
                for start in range(1, 40, 10)
            ]
        )

    return concat(
        lit("sha1:"),
        translate(bind_once(sha1(content), hex_to_base32), SPARK_DIGITS, BASE32_DIGITS),
    )


def record_id(name: Column) -> Column:
    """Return the version 5 UUID of ``name`` in the URL namespace, formatted as a WARC record ID."""

    def format_uuid_urn(hex_digest: Column) -> Column:
        variant = translate(
            substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4
        )
        uuid_hex = overlay(overlay(hex_digest, lit("5"), 13), variant, 17)
        return regexp_replace(
            uuid_hex, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "<urn:uuid:$1-$2-$3-$4-$5>"
        )

    return bind_once(
        sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))),
        format_uuid_urn,
    )


def convert_arc_to_warc(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    order_by: Sequence[Column | str] = ("captured_at",),
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC records under ``arc_path`` to WARC files in the new directory ``warc_path``.

    An HTTP exchange becomes a ``response`` and any other content a ``resource``. Identical payloads of at least
    ``least_revisit_bytes`` are deduplicated: the first record by ``order_by`` (over the columns of :func:`read_arc`),
    file and offset keeps its payload, and the others become ``revisit`` records that refer to it. Record IDs are
    derived from file and offset, so they are stable across runs. Empty payloads get no special treatment, and empty
    input produces no records. Corrupt records are skipped and returned with ``file``, ``offset`` and ``fault``.
    """
    records = read_arc(spark, arc_path).withColumns(
        {
            "record_id": record_id(concat_ws("#", "file", "offset")),
            "url": replace(replace("url", lit(" "), lit("%20")), lit("\r"), lit("%0D")),
            "warc_date": concat(
                translate(col("captured_at").cast("string"), " ", "T"), lit("Z")
            ),
            "payload_digest": sha1_digest(col("payload")),
        }
    )
    original = struct("record_id", "url", "warc_date").alias("original")
    sort_key = struct(struct(*order_by).alias("precedence"), "file", "offset").alias(
        "turn"
    )
    with scratch(spark) as persist_result:
        size = length("payload").alias("size")
        index = stage(
            records.select(
                "file", "offset", "fault", "payload_digest", size, original, sort_key
            )
        )
        dedup_candidates = index.where(
            isnull("fault") & (col("size") >= least_revisit_bytes)
        )
        original_if_duplicated = when(count("*") > 1, min_by("original", "turn")).alias(
            "original"
        )
        originals = dedup_candidates.groupBy("payload_digest").agg(
            original_if_duplicated
        )
        duplicates = lookup(
            dedup_candidates.select("payload_digest", "original.record_id"),
            originals.dropna(),
            "payload_digest",
        )
        revisits = duplicates.where(col("record_id") != col("original.record_id")).drop(
            "payload_digest"
        )
        valid_records = join_documents(
            records.where(isnull("fault")), revisits, "record_id", "left"
        )
        write_records(
            valid_records.select(_build_warc_record()),
            warc_path,
            ".warc.gz",
            _build_warcinfo,
        )
        return persist_result(
            index.where(col("fault").isNotNull()).select("file", "offset", "fault")
        )


def split_warc(stream: BinaryIO) -> Iterator[ArchiveRecord]:
    """Yield the records of a WARC file. After corrupt data, parsing resumes at the next version line."""
    position, is_resyncing = 0, False
    while line := stream.readline():
        offset, lines = position, [line]
        while line.startswith(b"WARC/") and lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        position += len(header)
        if len(lines) > 1 and (length_match := CONTENT_LENGTH_PATTERN.search(header)):
            block = read_block(stream, int(length_match[1]))
            is_resyncing = False
            position += len(block)
            error = "cut_short" if len(block) < int(length_match[1]) else None
            yield ArchiveRecord(
                offset,
                header,
                block=block,
                is_http=bool(HTTP_CONTENT_TYPE_PATTERN.search(header)),
                fault=error,
            )
        elif header.strip() and not is_resyncing:
            yield ArchiveRecord(offset, header, fault="bad_header")
            is_resyncing = True


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records under ``path``, including the full ``header`` and the :data:`NAMED_FIELDS`.

    Missing fields are null. If a block does not match its SHA-1 digest, ``fault`` is set to ``wrong_digest``.
    """
    fields = {
        column: get(
            regexp_extract_all("header", lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*)"), 1), 0
        )
        for column, name in NAMED_FIELDS.items()
    }
    records = read_records(spark, path, split_warc).drop("version").withColumns(fields)
    expected_digest = col("block_digest")
    is_mismatch = expected_digest.rlike(r"^sha1:[A-Z2-7]{32}\z") & (
        expected_digest != sha1_digest(concat("http_head", "payload"))
    )
    return records.withColumn(
        "fault", coalesce("fault", when(is_mismatch, "wrong_digest"))
    )


def _build_warc_record() -> Column:
    is_revisit = col("original").isNotNull()
    is_http = length("http_head") > 0

    def build_header_fields(block: Column) -> Mapping[str, Column]:
        return {
            "WARC-Type": when(is_revisit, "revisit")
            .when(is_http, "response")
            .otherwise("resource"),
            "WARC-Record-ID": col("record_id"),
            "WARC-Date": col("warc_date"),
            "WARC-Target-URI": col("url"),
            "WARC-IP-Address": when(col("ip_address") != "0.0.0.0", col("ip_address")),
            "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": col("original.record_id"),
            "WARC-Refers-To-Target-URI": col("original.url"),
            "WARC-Refers-To-Date": col("original.warc_date"),
            "WARC-Block-Digest": sha1_digest(block),
            "WARC-Payload-Digest": col("payload_digest"),
            "Content-Type": when(is_http, HTTP_RESPONSE_CONTENT_TYPE).otherwise(
                translate("content_type", "\r", " ")
            ),
            "Content-Length": length(block),
        }

    def serialize_record(block: Column) -> Column:
        lines = [
            concat(lit(f"{name}: "), value)
            for name, value in build_header_fields(block).items()
        ]
        header = concat_ws("\r\n", lit(VERSION_LINE), *lines, lit("\r\n"))
        return concat(header.cast("binary"), block, lit(b"\r\n\r\n"))

    content = when(is_revisit, col("http_head")).otherwise(
        concat("http_head", "payload")
    )
    return bind_once(content, serialize_record).alias("record")


def _build_warcinfo(first_record: bytes) -> bytes:
    """Build a file's leading ``warcinfo`` record, deriving its ID and date from the first capture."""
    first_id, date = (
        re.search(rb"%s: (\S+)" % name, first_record)[1].decode()
        for name in (b"WARC-Record-ID", b"WARC-Date")
    )
    block = "software: aerotally\r\nformat: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, first_id).urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"{VERSION_LINE}\r\n{lines}\r\n{block}\r\n\r\n".encode()
