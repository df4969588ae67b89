"""Extraction, name matching and geocoding of the airports referenced by a cube."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from aerotally.functions.geo import is_valid_coordinate
from aerotally.functions.places import (
    airport_country,
    airport_ident,
    is_airport,
    is_country,
)
from aerotally.functions.text import sorted_tokens
from aerotally.operators.joins import select_first_per_key, lookup
from aerotally.operators.lineage import checkpoint, measure
from aerotally.operators.reshape import slice_cube, union_all
from aerotally.operators.similarity import similarity_join

AIRPORT_ROLES = ("base", "stopover")
MIN_NAME_SIMILARITY = 0.5


def get_distinct_members(
    cube_df: DataFrame, roles: Sequence[str], suffixes: Sequence[str]
) -> DataFrame:
    """Return the distinct members across several roles, such as the ``code`` and ``en`` of base and stopover.

    The result is checkpointed so that Catalyst cannot push callers' per-member work down to every row of the cube.
    """
    member_dfs = [
        cube_df.select(*[f"{role}_{suffix}" for suffix in suffixes]).toDF(*suffixes)
        for role in roles
    ]
    return checkpoint(union_all(member_dfs).distinct())


def get_airport_codes(cube_df: DataFrame) -> DataFrame:
    """Return each distinct ``airport_code`` that appears as a base or stopover."""
    return (
        get_distinct_members(cube_df, AIRPORT_ROLES, ["code"])
        .toDF("airport_code")
        .where(is_airport("airport_code"))
    )


def get_airport_names(cube_df: DataFrame) -> DataFrame:
    """Return each ``airport_code`` with its minimum English label as ``airport_name``, so renamed airports appear once."""
    labels_df = get_distinct_members(cube_df, AIRPORT_ROLES, ["code", "en"]).where(
        is_airport("code")
    )
    return labels_df.groupBy(col("code").alias("airport_code")).agg(
        F.min("en").alias("airport_name")
    )


def deduplicate_gazetteer(gazetteer: DataFrame, *columns: str) -> DataFrame:
    """Keep the row with the lowest id per ``ident``, so that duplicate idents cannot inflate traffic in a join."""
    entries_df = gazetteer.where(col("ident").isNotNull()).select(
        "ident", "gazetteer_id", *columns
    )
    if not columns:
        return entries_df.groupBy("ident").agg(
            F.min("gazetteer_id").alias("gazetteer_id")
        )
    return select_first_per_key(entries_df, ["ident"], ["gazetteer_id"])


def join_gazetteer(
    airports_df: DataFrame, gazetteer: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join distinct airports to the gazetteer, adding ``gazetteer_id`` and the given columns."""
    keyed_df = airports_df.withColumn("ident", airport_ident("airport_code"))
    return keyed_df.join(deduplicate_gazetteer(gazetteer, *columns), "ident", how).drop(
        "ident"
    )


def geocode_airports(airports_df: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the airports that have a gazetteer entry, with its unvalidated ``latitude`` and ``longitude``."""
    matched_df = join_gazetteer(
        airports_df, gazetteer, "latitude_deg", "longitude_deg"
    ).drop("gazetteer_id")
    return matched_df.withColumnsRenamed(
        {"latitude_deg": "latitude", "longitude_deg": "longitude"}
    )


def get_latest_valid_overrides(overrides: DataFrame) -> DataFrame:
    """Return the latest manual override with valid coordinates for each airport."""
    valid_df = overrides.where(is_valid_coordinate() & col("airport_code").isNotNull())
    return select_first_per_key(
        valid_df, ["airport_code"], ["entered_at", "override_id"], last=True
    )


def join_route_endpoints(
    routes_df: DataFrame, airports_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join airport attributes to both route endpoints: ``airport_name`` becomes ``base_name`` and ``stopover_name``."""
    airport_lookup = measure(airports_df)
    for role in AIRPORT_ROLES:
        renamed_cols = [
            col(name).alias(f"{role}_{name.removeprefix('airport_')}")
            for name in airports_df.columns
        ]
        routes_df = lookup(
            routes_df, airport_lookup.select(*renamed_cols), f"{role}_code", how
        )
    return routes_df


def count_passenger_stopovers(cube_df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``stopover_code`` and ``stopover_en`` in the passenger dataset."""
    passengers_df = slice_cube(cube_df, {"dataset": "passengers"})
    return passengers_df.groupBy("stopover_code", "stopover_en").agg(
        count("*").alias("row_count")
    )


def match_stopovers_to_gazetteer(
    stopovers_df: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Match the airports from :func:`count_passenger_stopovers` to gazetteer rows in the countries it lists.

    Returns one row per airport. ``reason`` is null if it was matched, ``no_ident`` if its ident is missing from
    the gazetteer, and ``no_country`` if no row with that ident is in a country listed in the cube.
    """
    countries_df = (
        stopovers_df.where(is_country("stopover_code"))
        .groupBy(col("stopover_code").alias("iso_country"))
        .agg(F.min("stopover_en").alias("country_name"), lit(True).alias("listed"))
    )
    airports_df = (
        stopovers_df.where(is_airport("stopover_code"))
        .groupBy(col("stopover_code").alias("airport_code"))
        .agg(
            F.min("stopover_en").alias("airport_name"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("ident", airport_ident("airport_code"))
    )
    entries_df = gazetteer.select(
        "gazetteer_id", "ident", "latitude_deg", "longitude_deg", "iso_country"
    )
    candidates_df = lookup(entries_df, countries_df, "iso_country", "left")
    best_entries_df = select_first_per_key(
        candidates_df, ["ident"], [col("listed").isNull(), "gazetteer_id"]
    )
    reason = when(col("gazetteer_id").isNull(), "no_ident").when(
        col("listed").isNull(), "no_country"
    )
    return (
        airports_df.join(best_entries_df, "ident", "left")
        .withColumn("reason", reason)
        .drop("listed")
    )


def match_by_name(
    airports_df: DataFrame, gazetteer: DataFrame, threshold: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """Fuzzy-match each airport by name within its country, adding the best gazetteer ``entry`` and its ``similarity``.

    Both are null if no name reaches the threshold. Ties are broken by lowest ident (nulls last), then id. The
    gazetteer is first deduplicated by country and token set, so duplicate names add no comparisons.
    """
    tokenized_df = checkpoint(
        airports_df.withColumns(
            {
                "iso_country": airport_country("airport_code"),
                "words": sorted_tokens(col("airport_name")),
            }
        )
    )
    entry = struct(
        "gazetteer_id",
        "ident",
        "airport_name",
        "latitude_deg",
        "longitude_deg",
        "iso_country",
    )
    tiebreakers = [col("entry.ident").isNull(), "entry.ident", "entry.gazetteer_id"]
    entries_df = gazetteer.where(col("iso_country").isNotNull()).select(
        "iso_country",
        sorted_tokens(col("airport_name")).alias("words"),
        entry.alias("entry"),
    )
    candidates_df = checkpoint(
        select_first_per_key(entries_df, ["iso_country", "words"], tiebreakers)
    )

    pairs_df = similarity_join(tokenized_df, candidates_df, threshold, ["iso_country"])
    scored_df = lookup(
        pairs_df,
        candidates_df.withColumnRenamed("words", "right_words"),
        ["iso_country", "right_words"],
    )
    best_matches_df = select_first_per_key(
        scored_df.select(
            "iso_country", col("left_words").alias("words"), "entry", "similarity"
        ),
        ["iso_country", "words"],
        [-col("similarity"), *tiebreakers],
    )
    return lookup(
        tokenized_df, best_matches_df, ["iso_country", "words"], "left"
    ).select(*airports_df.columns, "entry", "similarity")
