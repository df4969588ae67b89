"""Parquet, CSV and JSON I/O on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import sha2, when
from pyspark.sql.types import StructType

from aerotally.operators.joins import salted_repartition
from aerotally.operators.lineage import checkpoint
from aerotally.operators.reshape import column
from aerotally.session import run_concurrently
from aerotally.sources.tables import SchemaError

# RFC 4180 with whitespace preserved. By default, Spark escapes with backslashes and trims values on write.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the number of records per file.
CSV_RECORDS_PER_FILE = 1_000_000

# Sibling folder for backups of replaced output. Spark's readers skip it because of the leading underscore.
BACKUP_NAME = "_replaced"

# Matches folder names that are valid on every file system.
SAFE_NAME_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,59}"


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._resolve = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._resolve(path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._resolve(self._root, name))

    def add_folder(self, name: str) -> None:
        self._files.mkdirs(self._resolve(self._root, name))

    def move(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._resolve(self._root, name), self._resolve(self._root, new_name)
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self._root}")

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Spark's readers skip it if its name starts with an underscore."""
        self._files.createNewFile(self._resolve(self._root, name))

    def add_note(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        with closing(
            self._files.create(self._resolve(self._root, f"{name}.draft"))
        ) as stream:
            stream.write(bytearray(text.encode()))
        self.move(f"{name}.draft", name)

    def note(self, name: str) -> str:
        with closing(self._files.open(self._resolve(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Write ``df`` as a Parquet table, replacing any previous output, and return the stored rows.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks. It requires a
    shuffle, which is not worth the cost for only a few partitions.
    """
    output_df = (
        df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    )
    _writer(output_df, path, partition_by).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(column, df.columns))
    )


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write several tables to ``output_dir`` concurrently and return the stored tables by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as CSV files with a header, replacing any previous output, and return the stored rows.

    Empty strings are read back as null. All other values round-trip unchanged.
    """
    output_df = salted_repartition(checkpoint(df), partition_by) if partition_by else df
    writer = _writer(output_df, path, partition_by).option(
        "maxRecordsPerFile", CSV_RECORDS_PER_FILE
    )
    writer.options(**CSV_DIALECT, emptyValue="").csv(path)
    stored = (
        df.sparkSession.read.schema(df.schema)
        .options(**CSV_DIALECT, multiLine=True)
        .csv(path)
    )
    return stored.select(*map(column, df.columns))


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, replacing any previous output."""
    _writer(df, path).json(path)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the columns in ``schema``, by header name, from CSV files that share one header.

    Only empty fields are null, so the country code ``NA`` remains a string. A missing column raises
    :class:`SchemaError`; a file with a different header fails the read.
    """
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_df = spark.read.options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, recursiveFileLookup=True
    ).csv(path)
    missing = [field.name for field in fields if field.name not in raw_df.columns]
    if missing:
        raise SchemaError(f"{path} lacks the columns {missing}")
    return raw_df.select(
        *[column(field.name).cast(field.dataType).alias(field.name) for field in fields]
    )


def safe_folder_name(text: Column) -> Column:
    """Return a portable folder name: the value if it matches :data:`SAFE_NAME_PATTERN`, else its SHA-256 digest."""
    return when(text.rlike(rf"^{SAFE_NAME_PATTERN}\z"), text).otherwise(sha2(text, 256))


def _writer(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    _back_up_existing_output(df.sparkSession, path)
    return df.write.partitionBy(*partition_by)


def _back_up_existing_output(spark: SparkSession, path: str) -> None:
    """Move existing output at ``path`` to the backup folder so a bad rerun can be rolled back. Nothing is deleted.

    A marker file next to the folder identifies it as job output. An existing path without a marker is left
    untouched and raises :class:`FileExistsError`.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    parent_folder = Folder(spark, parent or ".")
    marker = f".{name}.aerotally"
    if not parent_folder.has(name):
        parent_folder.add_marker(marker)
    elif parent_folder.has(marker):
        parent_folder.add_folder(BACKUP_NAME)
        parent_folder.move(
            name, f"{BACKUP_NAME}/{name}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
        )
    else:
        raise FileExistsError(
            f"{path} was not written by a job; choose another output folder"
        )
