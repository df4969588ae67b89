"""Parse and ingest cubes delivered as CSV.

Every download has its own column order and label columns, but Spark's CSV source applies one header to all
files and cannot reject a file with an invalid encoding. Bodies are therefore split into records and fields with
column expressions, which run in the scan task and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from aerotally.functions.members import MAX_MEASURE_VALUE
from aerotally.session import resolve_output_dir
from aerotally.sources.bodies import (
    is_ok_with_content_type,
    body_error_reason,
    decode_body,
)
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table

# The publisher's header prefix for each dimension, and the suffixes of its code and label columns.
DIMENSION_HEADERS = {
    "base": "AEROPUERTO_BASE",
    "territory": "TERRITORIO",
    "stopover": "AEROPUERTO_ESCALA",
    "movement": "MOVIMIENTO_AERONAVE",
    "service": "SERVICIO_AEREO",
    "measure": "MEDIDAS",
}
PART_SUFFIXES = {"code": "_CODE", "es": "#es", "en": "#en"}

# Candidate header names for each output column. The first candidate present in a file is used.
HEADERS = {
    f"{dimension}_{part}": (header + suffix,)
    for dimension, header in DIMENSION_HEADERS.items()
    for part, suffix in PART_SUFFIXES.items()
} | {
    "origin_code": ("AEROPUERTO_BASE_CODE", "TERRITORIO_CODE"),
    "time_period": ("TIME_PERIOD#es",),
    "obs_value": ("OBS_VALUE",),
    "status_es": ("ESTADO_OBSERVACION#es",),
    "confidentiality_es": ("CONFIDENCIALIDAD_OBSERVACION#es",),
}
_NON_PLACE_COLUMNS = (
    "movement_code",
    "service_code",
    "measure_code",
    "time_period",
    "obs_value",
)
REQUIRED_COLUMNS = ("origin_code", "stopover_code", *_NON_PLACE_COLUMNS)
OBSERVATION_COLUMNS = (
    "origin_code",
    "stopover_code",
    "stopover_es",
    "stopover_en",
    *_NON_PLACE_COLUMNS,
)

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
UNCLOSED_RECORD_PATTERN = rf'^(?:{FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'
WHOLE_NUMBER_PATTERN = r"^([0-9]++)(?:\.0++)?\z"


def parse_csv_bodies(
    downloads: DataFrame,
    keep_columns: Sequence[str],
    columns: Sequence[str] = OBSERVATION_COLUMNS,
) -> DataFrame:
    """Parse each binary ``body`` into rows with ``keep_columns``, ``record_no``, ``reason`` and ``columns``.

    Record 0 represents the body itself. If the body is invalid, that row has a ``reason`` and no records follow.
    Any other malformed record has a ``reason`` and its raw text in ``record``. Include ``cube`` in
    ``keep_columns`` to get the cube table name inferred from the body's header.
    """
    records = regexp_extract_all(decode_body(), lit(RECORD_PATTERN), 0)
    cube = when(
        _find_header_index(HEADERS["base_code"]).isNotNull(), "airport_obs"
    ).otherwise("territory_obs")
    bodies = downloads.withColumns({"reason": body_error_reason(), "records": records})
    bodies = bodies.withColumn("header", _split_fields(get("records", 0))).withColumn(
        "cube", cube
    )
    indices = [
        _find_header_index(HEADERS[name]).alias(name)
        for name in dict.fromkeys([*REQUIRED_COLUMNS, *columns])
    ]
    indexed = bodies.select(
        *keep_columns,
        "reason",
        "records",
        size("header").alias("width"),
        struct(*indices).alias("at"),
    )

    required_indices = array(*[col("at")[name] for name in REQUIRED_COLUMNS])
    has_missing_column = array_size(array_compact(required_indices)) < array_size(
        required_indices
    )
    validated = indexed.withColumn(
        "reason", coalesce("reason", when(has_missing_column, "missing_column"))
    )
    records_to_parse = when(col("reason").isNull(), col("records")).otherwise(
        array(lit(None).cast("string"))
    )
    records = validated.select(
        *keep_columns,
        "reason",
        "width",
        "at",
        posexplode(records_to_parse).alias("record_no", "record"),
    )
    return _parse_observations(
        records.withColumn("fields", _split_fields(col("record"))),
        keep_columns,
        columns,
    )


def filter_valid_bodies(parsed: DataFrame) -> DataFrame:
    """Return one row per valid body from :func:`parse_csv_bodies` output, including header-only bodies."""
    return parsed.where((col("record_no") == 0) & col("reason").isNull())


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid observations from :func:`parse_csv_bodies` output."""
    return parsed.where((col("record_no") > 0) & col("reason").isNull()).drop(
        "record_no", "reason", "record"
    )


def filter_quarantined(parsed: DataFrame) -> DataFrame:
    """Return the invalid bodies and malformed records from :func:`parse_csv_bodies` output."""
    return parsed.where(col("reason").isNotNull()).drop(*HEADERS)


def ingest_cube_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV downloads of both cubes into one typed table, quarantining invalid files and records.

    Writes ``records`` in one pass, partitioned by ``outcome`` into ``observation`` and ``quarantine``, and returns
    the observations. Rows are not deduplicated and values are not trimmed.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    downloads = read_table(spark, data_dir, "api_responses").where(
        is_ok_with_content_type("text/csv")
    )
    parsed = parse_csv_bodies(downloads, ["response_id"])
    # Record 0 of a valid body goes to its own partition, since filtering it out would parse every record twice.
    valid_outcome = when(col("record_no") > 0, "observation").otherwise("body")
    outcome = when(isnull("reason"), valid_outcome).otherwise("quarantine")
    stored = write_table(
        parsed.withColumn("outcome", outcome),
        f"{output_dir}/records",
        ["outcome"],
        rebalance=False,
    )
    return stored.where(col("outcome") == "observation").select(
        "response_id", *OBSERVATION_COLUMNS
    )


def _parse_observations(
    records: DataFrame, keep_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    raw_values = {
        name: get("fields", col("at")[name]) for name in (*columns, "obs_value")
    }
    extracted = records.withColumns(
        {name: when(value != "", value) for name, value in raw_values.items()}
    )
    number = regexp_extract("obs_value", WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")
    typed = extracted.withColumn("number", when(number <= MAX_MEASURE_VALUE, number))
    reason = (
        when(col("record_no") == 0, col("reason"))
        .when(
            col("record").contains('"') & col("record").rlike(UNCLOSED_RECORD_PATTERN),
            "unclosed_quote",
        )
        .when(size("fields") != col("width"), "field_count")
        .when(col("obs_value").isNotNull() & col("number").isNull(), "bad_value")
    )
    return typed.withColumns({"reason": reason, "obs_value": col("number")}).select(
        *keep_columns,
        "record_no",
        "reason",
        when(col("reason").isNotNull(), col("record")).alias("record"),
        *columns,
    )


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, f'^"({QUOTED_CONTENT_PATTERN})"', "$1"),
        lit('""'),
        lit('"'),
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _find_header_index(candidates: Sequence[str]) -> Column:
    indices = [
        when(array_contains("header", name), array_position("header", name) - 1)
        for name in candidates
    ]
    return coalesce(*indices).cast("int")
