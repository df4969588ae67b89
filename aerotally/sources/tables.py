"""Input tables and their declared schemas. Each table is stored as ``<name>.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType


def _build_cube_schema(origin_dimension: str) -> str:
    dimensions = (origin_dimension, "stopover", "movement", "service", "measure")
    dimension_fields = ", ".join(
        f"{name}_{suffix} string"
        for name in dimensions
        for suffix in ("code", "es", "en")
    )
    status_fields = "status_es string, confidentiality_es string"
    return f"dataset string, {dimension_fields}, time_period string, obs_value bigint, {status_fields}"


_RESPONSES_SCHEMA = """
    response_id bigint, url string, dataset string, lang string, fetched_at timestamp_ntz,
    http_status int, content_type string, body binary"""

SCHEMAS = {
    "airport_obs": _build_cube_schema("base"),
    "territory_obs": _build_cube_schema("territory"),
    "airport_revisions": """
        revision_id bigint, release_no int, published_at timestamp_ntz, fetched_at timestamp_ntz,
        base_code string, stopover_code string, movement_code string, service_code string, measure_code string,
        time_period string, obs_value bigint""",
    "api_responses": _RESPONSES_SCHEMA,
    "cube_downloads": _RESPONSES_SCHEMA,
    "gazetteer": """
        gazetteer_id bigint, ident string, airport_type string, airport_name string, latitude_deg double,
        longitude_deg double, iso_country string, municipality string, keywords string""",
    "airport_overrides": """
        override_id bigint, airport_code string, latitude_deg double, longitude_deg double, iso_country string,
        entered_at timestamp_ntz""",
    "area_codes": "place_code string, parent_code string, place_es string",
    "place_codes": "place_code string, parent_code string, place_es string, territory_code string",
}

CUBE_TABLES = ("airport_obs", "territory_obs")


class SchemaError(Exception):
    """Raised when an input does not match its declared schema."""


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def check_schema(spark: SparkSession, data_dir: str, table_name: str) -> None:
    """Raise :class:`SchemaError` if a declared column is missing from the files or has a different type.

    Without this check, a missing column would be read as nulls.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, table_name)).dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: " + "; ".join(mismatches))


def fingerprint_tables(spark: SparkSession, paths: list[str]) -> str:
    """Return a short hash that changes whenever a file in these tables changes. Only file metadata is read."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.agg(
        F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()[0]
