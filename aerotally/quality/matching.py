"""Coverage reports for the airport-to-gazetteer join, and fuzzy name matching for unmatched airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit

from aerotally.functions.places import is_airport
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import checkpoint, measure
from aerotally.plans.airports import (
    MIN_NAME_SIMILARITY,
    match_by_name,
    get_airport_names,
    count_passenger_stopovers,
    match_stopovers_to_gazetteer,
    join_gazetteer,
)
from aerotally.sources.tables import read_table


def list_unmatched_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List passenger cube airports dropped by the exact gazetteer join, with the reason and affected row count."""
    stopovers_df = checkpoint(
        count_passenger_stopovers(read_table(spark, data_dir, "airport_obs"))
    )
    unmatched_df = match_stopovers_to_gazetteer(
        stopovers_df, read_table(spark, data_dir, "gazetteer")
    ).where(col("reason").isNotNull())
    return unmatched_df.select(
        "airport_code", "ident", "airport_name", "reason", "row_count"
    )


def report_lost_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airport names dropped by the exact gazetteer join, with distinct name counts before and after the join.

    A name is retained if any airport with that name is matched. Null counts as one name.
    """
    stopovers_df = checkpoint(
        count_passenger_stopovers(read_table(spark, data_dir, "airport_obs"))
    )
    match_results_df = match_stopovers_to_gazetteer(
        stopovers_df, read_table(spark, data_dir, "gazetteer")
    )
    match_flags_df = match_results_df.select(
        col("airport_code").alias("stopover_code"), isnull("reason").alias("matched")
    )
    grouped_by_name = lookup(stopovers_df, match_flags_df, "stopover_code").groupBy(
        col("stopover_en").alias("airport_name")
    )
    names = measure(
        grouped_by_name.agg(bool_or("matched").alias("survives")),
        survivors=count_if("survives"),
    )
    matched_count = names.metrics["survivors"]
    counts = {
        "names_before": names.rows,
        "names_after": matched_count,
        "names_lost": names.rows - matched_count,
    }
    unmatched_df = names.frame.where(~col("survives"))
    return unmatched_df.select(
        "airport_name",
        *[lit(count).cast("bigint").alias(name) for name, count in counts.items()],
    )


def list_suspect_airport_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names that have an airport code but do not end in "Airport", which can indicate a new kind of total."""
    stopovers_df = count_passenger_stopovers(read_table(spark, data_dir, "airport_obs"))
    name = col("stopover_en")
    suspect_df = stopovers_df.where(
        (name.isNull() | ~name.endswith("Airport")) & is_airport("stopover_code")
    )
    return suspect_df.groupBy(name.alias("airport_name")).agg(
        F.count("*").alias("code_count"), F.min("stopover_code").alias("first_code")
    )


def match_airports_by_name(
    spark: SparkSession, data_dir: str, threshold: float = MIN_NAME_SIMILARITY
) -> DataFrame:
    """For each unmatched airport, suggest the gazetteer row in the same country with the most similar name."""
    gazetteer_df = read_table(spark, data_dir, "gazetteer")
    unmatched_df = join_gazetteer(
        get_airport_names(read_table(spark, data_dir, "airport_obs")),
        gazetteer_df,
        how="left_anti",
    )
    return match_by_name(unmatched_df, gazetteer_df, threshold).select(
        "airport_code",
        "airport_name",
        "entry.gazetteer_id",
        col("entry.ident").alias("matched_ident"),
        col("entry.airport_name").alias("matched_name"),
        "similarity",
    )
