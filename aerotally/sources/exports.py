"""Export cube data for consumers outside the warehouse."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aerotally.operators.reshape import (
    drop_columns,
    drop_columns_by_suffix,
    rename_columns,
    require_columns,
    slice_cube,
    union_all,
)
from aerotally.session import resolve_output_dir, run_concurrently
from aerotally.sources.files import SAFE_NAME_PATTERN, safe_folder_name, write_csv
from aerotally.sources.tables import CUBE_TABLES, read_table

LANGUAGES = ("es", "en")
STATUS_COLUMNS = ("status_es", "confidentiality_es")
EXTRACT_COLUMNS = "dataset origin_es stopover_es movement_es service_es measure_es time_period obs_value".split()


class Extract(NamedTuple):
    """A request for the cube rows that match all equality filters in ``conditions``. Nulls never match."""

    name: str
    cube: str
    conditions: Mapping[str, object]


DEFAULT_EXTRACTS = (
    Extract(
        "month", "territory_obs", {"time_period": "07/2025", "service_es": "Comercial"}
    ),
    Extract(
        "market",
        "territory_obs",
        {
            "territory_code": "ES70",
            "stopover_code": "GB",
            "movement_es": "Total",
            "time_period": "07/2025",
        },
    ),
    Extract(
        "base_month",
        "airport_obs",
        {"base_code": "ES_ZZHUBO", "time_period": "06/2025"},
    ),
    Extract("cargo", "territory_obs", {"dataset": "cargo"}),
)


def localize_cube(cube: DataFrame, language: str) -> DataFrame:
    """Drop a cube's status columns and other languages' labels, and rename the remaining labels to ``*_name``."""
    if language not in LANGUAGES:
        raise ValueError(f"The language must be one of {LANGUAGES}, not {language!r}")
    cube = drop_columns(cube, STATUS_COLUMNS)
    for other_language in LANGUAGES:
        if other_language != language:
            cube = drop_columns_by_suffix(cube, f"_{other_language}")
    suffix = f"_{language}"
    label_columns = [name for name in cube.columns if name.endswith(suffix)]
    return rename_columns(
        cube, {name: name.removesuffix(suffix) + "_name" for name in label_columns}
    )


def select_label_language(
    spark: SparkSession, data_dir: str, language: str = "es"
) -> DataFrame:
    """Return the territory cube with labels in one language. Rows and values are unchanged."""
    return localize_cube(read_table(spark, data_dir, "territory_obs"), language)


def export_cube_slices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str = "06/2025",
) -> DataFrame:
    """Export one period of the passenger cube as labelled CSV, partitioned by base airport.

    Writes ``slices`` and returns the rows read back from those files.
    """
    period_rows = slice_cube(
        read_table(spark, data_dir, "airport_obs"),
        {"dataset": "passengers", "time_period": period},
    )
    labelled = period_rows.where(col("base_code") != "").select(
        "base_code", "base_es", "stopover_es", "service_es", "time_period", "obs_value"
    )
    with_partition_key = labelled.withColumn("base", safe_folder_name(col("base_code")))
    return write_csv(
        with_partition_key, f"{resolve_output_dir(spark, out_dir)}/slices", ["base"]
    ).drop("base")


def export_requested_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: Sequence[Extract] = DEFAULT_EXTRACTS,
) -> DataFrame:
    """Export the requested slices of either cube as labelled CSV, in one folder per request.

    All requests are validated before anything is written, and a rerun replaces only the requested extracts.
    Returns the rows read back from the files, each tagged with its ``extract_name``.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    extracts = {
        name: _build_extract(spark, data_dir, cube, conditions)
        for name, cube, conditions in requests
    }
    if len(extracts) < len(requests) or not all(
        re.fullmatch(SAFE_NAME_PATTERN, name) for name in extracts
    ):
        raise ValueError(
            f"Extracts need different names of letters, digits, _ and -, not {list(extracts)}"
        )

    def write_extract(name: str) -> DataFrame:
        return write_csv(extracts[name], f"{output_dir}/{name}").select(
            lit(name).alias("extract_name"), "*"
        )

    empty_df = (
        _build_extract(spark, data_dir, CUBE_TABLES[0], {})
        .select(lit("").alias("extract_name"), "*")
        .limit(0)
    )
    return union_all(
        [
            empty_df,
            *run_concurrently(
                spark, *[partial(write_extract, name) for name in extracts]
            ),
        ]
    )


def _build_extract(
    spark: SparkSession, data_dir: str, cube_name: str, conditions: Mapping[str, object]
) -> DataFrame:
    if cube_name not in CUBE_TABLES:
        raise ValueError(f"The cube must be one of {CUBE_TABLES}, not {cube_name!r}")
    cube = read_table(spark, data_dir, cube_name)
    require_columns(cube, conditions)
    origin_renames = dict.fromkeys(["base_es", "territory_es"], "origin_es")
    return rename_columns(slice_cube(cube, conditions), origin_renames).select(
        EXTRACT_COLUMNS
    )
