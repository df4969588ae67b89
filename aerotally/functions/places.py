"""Place code expressions. Airports and their geographic rollups share one column and are distinguished by code format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, octet_length, substr, substring, when

# Formats of non-airport codes. \z is used because $ also matches before a trailing newline.
REMAINDER_SUFFIX = "_O"
AGGREGATE_CODES = ("ES_XES70", "ES70", "FOREIGN")
COUNTRY_PATTERN = r"^[A-Z]{2}\z"
COMMUNITY_PATTERN = r"^ES[0-9]{2}\z"
ISLAND_PATTERN = r"^ES70[0-9]\z"
MAX_AREA_CODE_LENGTH = 5

# Two stopover codes that together cover all of a base's traffic without overlap.
WORLD_TOTAL_CODES = ("ES", "FOREIGN")


def place_level(column: str) -> Column:
    """Classify a place code as unknown, remainder, aggregate, country, community, island or airport.

    Airport is the fallback level, so unrecognised codes such as ``TOTAL`` or ``de`` are classified as airports.
    """
    code = col(column)
    return (
        when(code.isNull(), "unknown")
        .when(code.endswith(REMAINDER_SUFFIX), "remainder")
        .when(code.isin(*AGGREGATE_CODES), "aggregate")
        .when(octet_length(code) > MAX_AREA_CODE_LENGTH, "airport")
        .when(code.rlike(COUNTRY_PATTERN), "country")
        .when(code.rlike(COMMUNITY_PATTERN), "community")
        .when(code.rlike(ISLAND_PATTERN), "island")
        .otherwise("airport")
    )


def is_airport(column: str) -> Column:
    """Return true for an airport-level code, and false for any other code or null."""
    return place_level(column) == "airport"


def is_country(column: str) -> Column:
    """Return true for a code of exactly two uppercase letters."""
    return col(column).rlike(COUNTRY_PATTERN)


def airport_ident(column: str) -> Column:
    """Extract the gazetteer join key from an airport code, e.g. ``ABCD`` from ``ES_ABCD``."""
    return substr(column, lit(4))


def airport_country(column: str) -> Column:
    """Extract the country prefix from an airport code, e.g. ``ES`` from ``ES_ABCD``."""
    return substring(column, 1, 2)
