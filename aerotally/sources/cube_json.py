"""Parse and ingest cubes delivered as JSON, with a code list per dimension and a flat array of observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    col,
    floor,
    forall,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_variant_get,
    when,
)

from aerotally.functions.arrays import bind_once
from aerotally.functions.json import json_type, parse_strict_json
from aerotally.operators.lineage import scratch, stage
from aerotally.session import resolve_output_dir
from aerotally.sources.bodies import (
    is_ok_with_content_type,
    body_error_reason,
    decode_body,
)
from aerotally.sources.files import write_tables
from aerotally.sources.tables import read_table

# Maps each output column to the publisher's dimension ID.
DIMENSIONS = {
    "territory_code": "TERRITORIO",
    "stopover_code": "AEROPUERTO_ESCALA",
    "movement_code": "MOVIMIENTO_AERONAVE",
    "service_code": "SERVICIO_AEREO",
    "measure_code": "MEDIDAS",
    "time_period": "TIME_PERIOD",
}

DOCUMENT_SCHEMA = "dimensions array<struct<id: string, codes: array<string>>>, observations array<bigint>"


def parse_json_bodies(downloads: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Parse each binary ``body`` into a row of ``dimensions`` and ``observations``, with a ``reason`` if invalid."""
    parsed = from_json(
        decode_body(),
        f"{DOCUMENT_SCHEMA}, corrupt string",
        {"columnNameOfCorruptRecord": "corrupt"},
    )
    has_codes = bind_once(parse_strict_json(decode_body()), _has_code_lists).alias(
        "has_codes"
    )
    documents = downloads.select(
        *keep_columns,
        body_error_reason().alias("reason"),
        has_codes,
        inline(array(parsed)),
    )
    matches_schema = (
        col("has_codes") & isnull("corrupt") & col("observations").isNotNull()
    )
    reason = (
        when(col("reason").isNotNull(), col("reason"))
        .when(~matches_schema.eqNullSafe(True), "bad_layout")
        .when(
            sort_array("dimensions.id") != lit(sorted(DIMENSIONS.values())),
            "wrong_dimensions",
        )
        .when(
            _count_combinations(col("dimensions")) != size("observations"),
            "wrong_length",
        )
    )
    return documents.select(
        *keep_columns, reason.alias("reason"), "dimensions", "observations"
    )


def flatten_documents(documents: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode valid documents into one row per non-null observation, with its ``obs_index`` and six dimension codes.

    Observations are in row-major order (the last dimension varies fastest), so the index is decoded as a
    mixed-radix number with one digit per dimension.
    """
    axes = {}
    for name, dimension_id in DIMENSIONS.items():
        position = array_position("dimensions.id", dimension_id).cast("int")
        inner_dimensions = F.slice("dimensions", position + 1, lit(len(DIMENSIONS)))
        codes = get("dimensions", position - 1)["codes"]
        axes[name] = struct(
            codes.alias("codes"), _count_combinations(inner_dimensions).alias("stride")
        )
    valid_documents = documents.where(col("reason").isNull()).withColumns(axes)
    cells = valid_documents.select(
        *keep_columns, *axes, posexplode("observations").alias("obs_index", "obs_value")
    )

    def get_code(axis: Column) -> Column:
        code_index = floor(col("obs_index") / axis["stride"]) % size(axis["codes"])
        return get(axis["codes"], code_index.cast("int"))

    non_null_cells = cells.where(col("obs_value").isNotNull())
    return non_null_cells.select(
        *keep_columns,
        "obs_index",
        *[get_code(col(name)).alias(name) for name in axes],
        "obs_value",
    )


def ingest_cube_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON downloads into observations, quarantining documents that fail validation.

    Writes ``observations`` and ``quarantine``, and returns the observations. Downloads are not deduplicated.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    downloads = read_table(spark, data_dir, "api_responses").where(
        is_ok_with_content_type("application/json")
    )
    with scratch(spark):
        documents = stage(parse_json_bodies(downloads, ["response_id"]))
        quarantined = documents.where(col("reason").isNotNull()).select(
            "response_id", "reason"
        )
        tables = {
            "observations": flatten_documents(documents, ["response_id"]),
            "quarantine": quarantined,
        }
        return write_tables(tables, output_dir)["observations"]


def _has_code_lists(document: Column) -> Column:
    """Check that each dimension has an array of string codes. Uses a variant, as ``from_json`` coerces to string."""

    def has_string_codes(dimension: Column) -> Column:
        codes = try_variant_get(dimension, "$.codes", "array<variant>")
        return forall(codes, lambda code: json_type(code) == "string")

    return forall(
        try_variant_get(document, "$.dimensions", "array<variant>"), has_string_codes
    )


def _count_combinations(dimensions: Column) -> Column:
    """Return the product of the code list lengths, as a double to avoid integer overflow."""
    return aggregate(
        dimensions,
        lit(1.0),
        lambda product, dimension: product * size(dimension["codes"]),
    )
