"""Read the gazetteer from the publisher's raw CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotally.sources.files import read_csv

WAREHOUSE_COLUMNS = """
    gazetteer_id bigint, ident string, airport_name string, latitude_deg double, longitude_deg double,
    iso_country string"""


def read_gazetteer_csv(
    spark: SparkSession, path: str, schema: str = WAREHOUSE_COLUMNS
) -> DataFrame:
    """Read gazetteer CSV files by header name, selecting the columns that the warehouse needs.

    Values are not cleaned: duplicate idents and invalid coordinates are left for the audits to report.
    """
    return read_csv(spark, path, schema)
