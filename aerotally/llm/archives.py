"""Web archive I/O. Each record is a header followed by a block of the declared length, and is gzipped separately.

All I/O goes through Spark, so any Spark-supported file system works and a failed task leaves no partial output.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerotally.session import register_pickle_by_value
from aerotally.sources.bodies import read_bodies
from aerotally.sources.files import Folder

register_pickle_by_value(__name__)

GZIP_MAGIC = b"\x1f\x8b"
GZIP_WBITS = 16 + zlib.MAX_WBITS
BLANK_LINE = re.compile(rb"\r?\n\r?\n")
BATCH_BYTES = 4 << 20
RECORD_SCHEMA = "file string, offset long, header string, version int, http_head binary, payload binary, fault string"
RECORD_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.int32(),
    pa.binary(),
    pa.binary(),
    pa.string(),
)


class ArchiveRecord(NamedTuple):
    """A record at ``offset`` in the decompressed file, or a corrupt section with its error code in ``fault``."""

    offset: int
    header: bytes
    version: int | None = None
    block: bytes = b""
    is_http: bool = False
    fault: str | None = None

    def row(self, file: str) -> tuple:
        blank_line = BLANK_LINE.search(self.block) if self.is_http else None
        payload_start = (
            blank_line.end() if blank_line else len(self.block) * self.is_http
        )
        header = self.header.decode(errors="replace")
        return (
            file,
            self.offset,
            header,
            self.version,
            self.block[:payload_start],
            self.block[payload_start:],
            self.fault,
        )


def read_records(
    spark: SparkSession,
    path: str,
    parser: Callable[[BinaryIO], Iterator[ArchiveRecord]],
) -> DataFrame:
    """Parse the plain or gzipped files under ``path`` with ``parser`` into rows of :data:`RECORD_SCHEMA`.

    Each file is loaded into memory as stored, so it should not greatly exceed the typical 100 MB. If the gzip
    stream is corrupt, the records read so far are followed by a row with the fault ``broken_gzip``.
    """

    def iter_records(body: bytes) -> Iterator[ArchiveRecord]:
        stream = (
            gzip.GzipFile(fileobj=io.BytesIO(body))
            if body.startswith(GZIP_MAGIC)
            else io.BytesIO(body)
        )
        try:
            yield from parser(stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield ArchiveRecord(stream.tell(), b"", fault="broken_gzip")

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), RECORD_ARROW_TYPES)
        ]
        return pa.record_batch(
            columns, names=[field.split()[0] for field in RECORD_SCHEMA.split(",")]
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file, body in zip(batch["path"].to_pylist(), batch["body"]):
                for record in iter_records(body.as_py()):
                    rows.append(record.row(file))
                    buffered_bytes += len(record.header) + len(record.block)
                    if buffered_bytes >= BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return read_bodies(spark, path).mapInArrow(parse_batches, RECORD_SCHEMA)


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot allocate more memory than the file holds."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_records(
    records_df: DataFrame,
    path: str,
    suffix: str,
    build_header_record: Callable[[bytes], bytes],
    level: int = 1,
) -> None:
    """Write a column of serialized records to the new directory ``path``, one file per partition, gzipped at ``level``.

    ``build_header_record`` receives a file's first record and returns the record to write before it.
    """

    def to_gzip_member(record: bytes) -> bytes:
        # Spark's text writer always appends a line separator. A gzip member ends in the high byte of its uncompressed
        # size, which is zero below 16 MiB, so the NUL separator replaces it. Larger records get an empty member appended.
        compressed = zlib.compress(record, level, GZIP_WBITS)
        return (
            compressed + zlib.compress(b"", level, GZIP_WBITS)
            if compressed[-1]
            else compressed
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            header_members = (
                []
                if batch_index
                else [to_gzip_member(build_header_record(batch[0][0].as_py()))]
            )
            yield pa.record_batch(
                {
                    "member": pa.array(
                        header_members
                        + [to_gzip_member(record.as_py()) for record in batch[0]]
                    )
                }
            )

    members_df = records_df.mapInArrow(compress_batches, "member binary")
    members_df.select(col("member").cast("string")).write.text(
        path, compression="none", lineSep="\0"
    )
    folder = Folder(records_df.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.move(name, name.removesuffix(".txt") + suffix)
