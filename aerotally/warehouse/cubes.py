"""Pivots and rollups of the published cubes: wide tables and totals recomputed from detail rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from aerotally.functions.members import (
    DIRECTIONS,
    MEASURES,
    SERVICE_PARTS,
    TOTAL_MOVEMENT,
    TOTAL_SERVICE,
)
from aerotally.functions.periods import year_label
from aerotally.functions.places import place_level
from aerotally.operators.joins import lookup
from aerotally.operators.reshape import pivot_sums
from aerotally.plans.code_lists import get_code_ancestors, read_hierarchy_edges
from aerotally.plans.observations import (
    ROUTE_KEY,
    TERRITORY_CELL_KEY,
    filter_monthly_totals,
    filter_monthly_rows,
    filter_valid_rows,
    filter_non_null_values,
)
from aerotally.session import resolve_output_dir, tune_partitions_for
from aerotally.sources.files import write_table
from aerotally.sources.tables import read_table

MOVEMENT_SUFFIXES = {"ARRIVAL": "in", "DEPARTURE": "out", TOTAL_MOVEMENT: "total"}


def combine_direction_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the airport datasets into one wide table with a column per measure and direction.

    Totals are used as published, and all twelve columns exist even if a dataset is missing. Writes ``combined``.
    """
    pivot_conditions = {
        f"{measure.lower()}_{suffix}": (col("measure_code") == measure)
        & (col("movement_code") == movement)
        for measure in MEASURES
        for movement, suffix in MOVEMENT_SUFFIXES.items()
    }
    cube_df = read_table(spark, data_dir, "airport_obs")
    wide_df = pivot_sums(
        filter_valid_rows(cube_df),
        [*ROUTE_KEY, "service_code", "time_period"],
        pivot_conditions,
    )
    with tune_partitions_for(cube_df):
        return write_table(wide_df, f"{resolve_output_dir(spark, out_dir)}/combined")


def rebuild_cube_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the movement, service and annual totals of the territory cube using only its detail rows.

    Each detail row contributes to the seven grouping sets that roll up one or more of those three dimensions.
    """
    monthly_df = filter_non_null_values(
        filter_monthly_rows(read_table(spark, data_dir, "territory_obs"))
    )
    details_df = monthly_df.where(
        col("movement_code").isin(*DIRECTIONS)
        & col("service_code").isin(*SERVICE_PARTS)
    )
    total_labels = {
        "movement_code": lit(TOTAL_MOVEMENT),
        "service_code": lit(TOTAL_SERVICE),
        "time_period": col("year"),
    }
    group_cols = ["territory_code", "stopover_code", "measure_code", "year"]
    grouping_sets = [
        [*group_cols, *subset]
        for size in range(len(total_labels))
        for subset in combinations(total_labels, size)
    ]
    aggregated_df = (
        details_df.withColumn("year", year_label())
        .groupingSets(grouping_sets, *group_cols, *total_labels)
        .agg(F.sum("obs_value").alias("obs_value"), count("*").alias("detail_rows"))
    )
    labelled_df = aggregated_df.withColumns(
        {name: coalesce(name, label) for name, label in total_labels.items()}
    )
    return labelled_df.select(*TERRITORY_CELL_KEY, "obs_value", "detail_rows")


def expand_code_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transitive closure of the code lists: every (place, ancestor) pair at any depth.

    Cycles are tolerated. A parent that is not defined in either code list is treated as a root ancestor.
    """
    edges_df = read_hierarchy_edges(spark, data_dir)
    roots_df = (
        edges_df.select("parent_code")
        .subtract(edges_df.select("place_code"))
        .toDF("ancestor_code")
    )
    closure_df = lookup(
        get_code_ancestors(edges_df),
        roots_df.withColumn("is_root", lit(True)),
        "ancestor_code",
        "left",
    )
    return closure_df.select(
        "place_code", "ancestor_code", "distance", "is_root"
    ).fillna(False)


def roll_up_code_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each base airport's yearly traffic from airports and remainders to all their ancestor areas.

    Published area totals are ignored. Rows are pre-aggregated per stopover, so only those sums fan out in the join.
    """
    monthly_df = filter_non_null_values(
        filter_monthly_totals(read_table(spark, data_dir, "airport_obs"))
    )
    details_df = monthly_df.where(
        place_level("stopover_code").isin("airport", "remainder")
    )
    yearly_df = details_df.groupBy(*ROUTE_KEY, "measure_code", "traffic_year").agg(
        F.sum("obs_value").alias("amount")
    )
    areas_df = (
        get_code_ancestors(read_hierarchy_edges(spark, data_dir))
        .drop("distance")
        .toDF("stopover_code", "area_code")
    )
    return (
        lookup(yearly_df, areas_df, "stopover_code")
        .groupBy("base_code", "area_code", "measure_code", "traffic_year")
        .agg(F.sum("amount").alias("amount"), count("*").alias("stopovers"))
    )
