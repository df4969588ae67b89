"""Data quality checks and duplicate detection for the gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    size,
    when,
)

from aerotally.functions.geo import is_valid_coordinate
from aerotally.functions.places import is_country
from aerotally.functions.text import sorted_tokens
from aerotally.operators.integrity import find_duplicate_keys
from aerotally.operators.joins import lookup, many_to_many_join
from aerotally.operators.lineage import checkpoint
from aerotally.operators.similarity import similarity_self_join
from aerotally.operators.spatial import find_pairs_within_radius
from aerotally.sources.tables import read_table


def validate_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gazetteer rows that would break or fan out the airport join, returning one row per problem."""
    gazetteer_df = read_table(spark, data_dir, "gazetteer").select(
        "gazetteer_id", "ident", "latitude_deg", "longitude_deg", "iso_country"
    )
    duplicate_idents_df = find_duplicate_keys(
        gazetteer_df.where(col("ident") != ""), ["ident"]
    )
    countries_df = read_table(spark, data_dir, "area_codes").where(
        is_country("place_code")
    )
    country_codes_df = countries_df.select(
        col("place_code").alias("iso_country"), lit(True).alias("known")
    ).distinct()
    # Safe to broadcast: there are at most 676 two-letter country codes.
    joined_df = lookup(gazetteer_df, duplicate_idents_df, "ident", "left").join(
        broadcast(country_codes_df), "iso_country", "left"
    )
    is_missing_position = isnull("latitude_deg") | isnull("longitude_deg")
    problem_conditions = {
        "missing_ident": isnull("ident") | (col("ident") == ""),
        "duplicate_ident": col("row_count").isNotNull(),
        "missing_position": is_missing_position,
        "impossible_position": ~is_missing_position & ~is_valid_coordinate(),
        "unknown_country": isnull("known"),
    }
    problem = explode(
        array(
            *[when(condition, name) for name, condition in problem_conditions.items()]
        )
    )
    return joined_df.select("gazetteer_id", problem.alias("problem"), "ident").where(
        col("problem").isNotNull()
    )


def find_colocated_airports(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Find pairs of gazetteer rows within ``radius_km`` of each other, which are likely duplicates."""
    points_df = read_table(spark, data_dir, "gazetteer").where(is_valid_coordinate())
    point_columns = ("gazetteer_id", "latitude_deg", "longitude_deg")
    return find_pairs_within_radius(
        points_df.select(*point_columns, "ident"), *point_columns, radius_km
    ).select(
        col("left_gazetteer_id").alias("left_id"),
        col("right_gazetteer_id").alias("right_id"),
        "distance_km",
        (col("left_ident") == col("right_ident")).eqNullSafe(True).alias("same_ident"),
    )


def approx_similar_airport_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.65
) -> DataFrame:
    """Find pairs of similar names across the whole gazetteer, which make name matching ambiguous.

    Each distinct token set is compared once, and the matches are then joined back to the gazetteer rows.
    Filtering candidates on rare tokens is lossless, so no pair is missed.
    """
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    tokens_df = checkpoint(
        gazetteer_df.select(
            "gazetteer_id", sorted_tokens(col("airport_name")).alias("words")
        )
    )
    exact_matches_df = find_duplicate_keys(
        tokens_df.where(size("words") > 0), ["words"]
    ).select("words", "words", lit(1.0))
    pairs_df = checkpoint(
        similarity_self_join(tokens_df, threshold).union(exact_matches_df)
    )
    for side in ("left", "right"):
        pairs_df = many_to_many_join(
            pairs_df, tokens_df.toDF(f"{side}_id", f"{side}_words"), f"{side}_words"
        )
    ids = col("left_id"), col("right_id")
    unique_pairs_df = pairs_df.where((col("similarity") < 1) | (ids[0] < ids[1]))
    return unique_pairs_df.select(
        least(*ids).alias("left_id"), greatest(*ids).alias("right_id"), "similarity"
    )
