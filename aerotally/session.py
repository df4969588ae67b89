"""Spark session setup, library settings and the shared directory that jobs write to."""

from __future__ import annotations

import math
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Cubes compress to about four bytes per row in Parquet, so a default-sized split has far too many rows for a task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size of a materialized table that can be broadcast.
BROADCAST_BYTES = IntSetting("spark.aerotally.broadcastBytes", 64 * 1024 * 1024)
# Maximum rows per task for a single join key before the key is treated as skewed and split.
ROWS_PER_TASK = IntSetting("spark.aerotally.rowsPerTask", 1_000_000)
# Target number of cube rows per aggregation or sort task.
CUBE_ROWS_PER_TASK = IntSetting("spark.aerotally.cubeRowsPerTask", 1_000_000)
# Approximate best-case shuffle size of a cube row, when its dimension codes are shared with the rest of its year.
SHUFFLE_BYTES_PER_CUBE_ROW = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with defaults tuned for the cubes. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("aerotally").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`configured`, but apply only the settings that are not already set in the session."""
    return configured(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def tune_partitions_for(*cube_dfs: DataFrame) -> AbstractContextManager[None]:
    """Temporarily size scan and shuffle partitions by the row count of these stored cubes, unless already configured.

    Spark sizes tasks by compressed bytes. A cube row is about fifty times larger in a hash table or sort than on
    disk, so default-sized tasks exceed their memory and spill. Counting the rows reads only the Parquet footers.
    """
    spark = cube_dfs[0].sparkSession
    rows_per_task = CUBE_ROWS_PER_TASK.get(spark)
    num_tasks = math.ceil(sum(df.count() for df in cube_dfs) / rows_per_task)
    settings = {
        "spark.sql.files.minPartitionNum": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(num_tasks, get_parallelism(spark))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            rows_per_task * SHUFFLE_BYTES_PER_CUBE_ROW
        ),
    }
    return with_default_conf(
        spark, settings if num_tasks > spark.sparkContext.defaultParallelism else {}
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so that the module need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results.

    This lets one step use executors that another leaves idle. Exceptions are raised only after all steps finish.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for checkpoints and intermediate tables, which all executors must be able to access.

    It must be configured on a cluster. Only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="aerotally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/aerotally/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new path under the shared directory."""
    return str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "output")
