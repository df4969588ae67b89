"""Audits for invalid rows, duplicate keys, orphan codes and label conflicts that would corrupt a load or report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, xxhash64

from aerotally.operators.integrity import find_duplicate_keys
from aerotally.operators.joins import lookup
from aerotally.operators.lineage import checkpoint
from aerotally.operators.profile import value_counts
from aerotally.operators.reshape import union_all
from aerotally.plans.airports import AIRPORT_ROLES, get_distinct_members
from aerotally.plans.code_lists import read_code_lists
from aerotally.plans.observations import (
    COMBINED_CELL_KEY,
    ROUTE_KEY,
    read_combined_cubes,
    filter_invalid_rows,
    filter_valid_rows,
)
from aerotally.session import resolve_output_dir
from aerotally.sources.exports import LANGUAGES
from aerotally.sources.files import write_tables
from aerotally.sources.tables import CUBE_TABLES, read_table

# Foreign key columns, by table, whose values should all exist in a code list.
PLACE_COLUMNS = {
    "airport_obs": ROUTE_KEY,
    "airport_revisions": ROUTE_KEY,
    "territory_obs": ("territory_code", "stopover_code"),
    "airport_overrides": ("airport_code",),
    "place_codes": ("parent_code", "territory_code"),
}


def quarantine_invalid_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split both cubes into valid rows and quarantined rows with a failure reason.

    Writes ``quarantine``, which is returned, and ``clean/<cube>.parquet``, with the same layout as the input tables.
    """
    output_path = resolve_output_dir(spark, out_dir)
    tables = {"quarantine": filter_invalid_rows(read_combined_cubes(spark, data_dir))}
    tables |= {
        f"clean/{name}.parquet": filter_valid_rows(read_table(spark, data_dir, name))
        for name in CUBE_TABLES
    }
    return write_tables(tables, output_path)["quarantine"]


def find_duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells published in multiple rows. One distinct value suggests duplicates; several suggest a split value.

    Only a hash of each cell key is shuffled to find candidates, which are then compared on the full key.
    """
    hashed_df = read_combined_cubes(spark, data_dir).withColumn(
        "cell_hash", xxhash64(*COMBINED_CELL_KEY)
    )
    candidates_df = lookup(
        hashed_df,
        find_duplicate_keys(hashed_df, ["cell_hash"]).select("cell_hash"),
        "cell_hash",
        "left_semi",
    )
    value_counts_df = candidates_df.groupBy(*COMBINED_CELL_KEY, "obs_value").count()
    cell_stats_df = value_counts_df.groupBy(*COMBINED_CELL_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_values"),
        F.min("obs_value").alias("min_value"),
        F.max("obs_value").alias("max_value"),
    )
    return cell_stats_df.where(col("row_count") > 1)


def find_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced place codes that are missing from both code lists, with the row count for each."""
    used_codes_df = union_all(
        value_counts(read_table(spark, data_dir, name), columns).withColumn(
            "table_name", lit(name)
        )
        for name, columns in PLACE_COLUMNS.items()
    )
    known_codes_df = read_code_lists(spark, data_dir).select(
        col("place_code").alias("member_value")
    )
    orphans_df = used_codes_df.where(col("member_value").isNotNull()).join(
        known_codes_df, "member_value", "left_anti"
    )
    return orphans_df.select(
        "table_name",
        "column_name",
        col("member_value").alias("orphan_code"),
        "row_count",
    )


def find_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find place codes with several labels and labels shared by several codes, which make labels unsafe as keys."""
    members_df = get_distinct_members(
        read_table(spark, data_dir, "airport_obs"), AIRPORT_ROLES, ["code", *LANGUAGES]
    )
    unpivoted_df = members_df.withColumnRenamed("code", "place_code").unpivot(
        "place_code", None, "lang", "place_label"
    )
    pairs_df = labels_df = checkpoint(unpivoted_df.dropna().distinct())
    count_keys = {"labels_of_code": "place_code", "codes_of_label": "place_label"}
    for count_col, key_col in count_keys.items():
        conflicts_df = (
            labels_df.groupBy("lang", key_col)
            .agg(count("*").alias(count_col))
            .where(col(count_col) > 1)
        )
        pairs_df = lookup(pairs_df, conflicts_df, ["lang", key_col], "left")
    return (
        pairs_df.dropna(how="all", subset=list(count_keys))
        .fillna(1)
        .select("lang", "place_code", "place_label", *count_keys)
    )
