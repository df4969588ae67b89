"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC (Burner and Kahle, 1996)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    when,
)

from aerotally.llm.archives import ArchiveRecord, read_block, read_records
from aerotally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Header line fields by format version.
HEADER_FIELDS = {
    1: "url ip_address archive_date content_type length".split(),
    2: "url ip_address archive_date content_type result_code checksum location offset filename length".split(),
}
# Legacy crawlers left spaces in URLs and content types; no other field contains spaces.
FIELD_PATTERNS = {
    "url": r"[^\n]+?",
    "archive_date": "[0-9]{8,17}",
    "content_type": r"[^\n]*?",
    "length": "[0-9]{1,18}",
}
HEADER_PATTERNS = {
    version: " ".join(f"({FIELD_PATTERNS.get(name, '[^ ]+')})" for name in names)
    for version, names in HEADER_FIELDS.items()
}
VERSION_BLOCK_PREFIX = b"filedesc://"


def split_arc(stream: BinaryIO) -> Iterator[ArchiveRecord]:
    """Yield the records of an ARC file. Each version block sets the header format of the records that follow it.

    After a corrupt record, parsing resumes at the next valid header line.
    """
    header_regexes = {
        version: re.compile(pattern.encode())
        for version, pattern in HEADER_PATTERNS.items()
    }
    version, position, resyncing = 1, 0, False
    while line := stream.readline():
        offset, header = position, line.rstrip(b"\r\n")
        position += len(line)
        is_version_block = header.startswith(VERSION_BLOCK_PREFIX)
        header_match = header_regexes[1 if is_version_block else version].fullmatch(
            header
        )
        if not header_match:
            if header and not resyncing:
                yield ArchiveRecord(offset, header, version, fault="bad_header")
                resyncing = True
            continue
        length = int(header_match.groups()[-1])
        block = read_block(stream, length)
        position += len(block)
        if len(block) < length:
            yield ArchiveRecord(offset, header, version, fault="cut_short")
        elif is_version_block:
            version, resyncing = 2 if block.startswith(b"2 ") else 1, False
        else:
            separator = stream.readline()
            position += len(separator)
            if resyncing := bool(separator.strip()):
                yield ArchiveRecord(offset, header, version, fault="wrong_length")
            else:
                yield ArchiveRecord(
                    offset, header, version, block, is_http=block.startswith(b"HTTP/")
                )


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC records under ``path``, parsing ``url``, ``ip_address``, ``captured_at`` and ``content_type``.

    Version 2 adds ``result_code``, ``checksum`` and ``location``. A ``-`` value is read as null. Corrupt records
    have ``fault`` set to ``bad_header``, ``bad_date``, ``wrong_length``, ``cut_short`` or ``broken_gzip``.
    """

    def extract_group(version: int, group_index: int) -> Column:
        return regexp_extract("header", rf"^{HEADER_PATTERNS[version]}\z", group_index)

    def extract_field(name: str) -> Column:
        by_version = [
            when(
                col("version") == version, extract_group(version, names.index(name) + 1)
            )
            for version, names in HEADER_FIELDS.items()
            if name in names
        ]
        return nullif(regexp_replace(coalesce(*by_version), r"^-\z", ""), lit(""))

    string_columns = {
        name: extract_field(name)
        for name in (
            "url",
            "ip_address",
            "content_type",
            "result_code",
            "checksum",
            "location",
        )
    }
    padded_date = rpad(extract_field("archive_date"), 14, "0")
    captured_at = regexp_replace(
        padded_date, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    records_df = read_records(spark, path, split_arc).withColumns(
        {**string_columns, "captured_at": captured_at}
    )
    return records_df.withColumn(
        "fault", coalesce("fault", when(isnull("captured_at"), "bad_date"))
    )
