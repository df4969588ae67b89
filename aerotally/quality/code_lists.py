"""Detection and repair of code list errors using the published values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat, count, lit

from aerotally.functions.places import REMAINDER_SUFFIX, is_airport, place_level
from aerotally.operators.folding import pivot_months, unpivot_cells
from aerotally.operators.joins import select_first_per_key, many_to_many_join
from aerotally.operators.lineage import checkpoint
from aerotally.operators.reconcile import reconcile_hierarchy
from aerotally.plans.code_lists import get_code_ancestors, read_hierarchy_edges
from aerotally.plans.observations import (
    filter_monthly_totals,
    filter_non_null_values,
    exclude_columns,
)
from aerotally.sources.tables import read_table

RESIDUAL_SUFFIX = f"_UNLISTED{REMAINDER_SUFFIX}"


def propose_airport_parents(
    spark: SparkSession, data_dir: str, min_figures: int = 3
) -> DataFrame:
    """Find airports that the code lists omit or misplace, and the area whose published total includes them.

    Such an area's total consistently exceeds the sum of its listed children by exactly the airport's value. An area
    is proposed if that holds for at least ``min_figures`` and more than half of the airport's positive monthly
    values, and the area is not already an ancestor of the airport in the code lists.
    """
    return infer_parents(
        read_table(spark, data_dir, "airport_obs"),
        read_hierarchy_edges(spark, data_dir),
        min_figures,
    )


def infer_parents(
    cube_df: DataFrame, edges_df: DataFrame, min_figures: int = 3
) -> DataFrame:
    """Infer the parent ``area_code`` of each omitted or misplaced ``airport_code``.

    ``figures`` counts the airport's positive monthly values, and ``explained`` those that match the area's excess.
    """
    slice_key = ["base_code", "measure_code", "time_period"]
    cell_key = (*slice_key, "stopover_code")
    monthly_df = filter_non_null_values(filter_monthly_totals(cube_df))
    cells_df = unpivot_cells(
        checkpoint(pivot_months(monthly_df, exclude_columns(cell_key, "time_period")))
    ).select(*cell_key, "obs_value")
    checks_df = reconcile_hierarchy(
        cells_df, cell_key, "stopover_code", edges_df
    ).where(col("difference") > 0)
    excesses_df = checkpoint(
        checks_df.select(*cell_key, "difference").toDF(
            *slice_key, "area_code", "amount"
        )
    )
    airport_cells_df = cells_df.where(
        is_airport("stopover_code") & (col("obs_value") > 0)
    )
    amounts_df = airport_cells_df.toDF(*slice_key, "airport_code", "amount")

    pair_key = ["airport_code", "area_code"]
    match_counts_df = (
        many_to_many_join(amounts_df, excesses_df, [*slice_key, "amount"])
        .groupBy(pair_key)
        .agg(count("*").alias("explained"))
    )
    unlisted_df = match_counts_df.join(
        get_code_ancestors(edges_df).drop("distance").toDF(*pair_key),
        pair_key,
        "left_anti",
    )
    best_matches_df = select_first_per_key(
        unlisted_df, ["airport_code"], [-col("explained"), "area_code"]
    )
    candidates_df = best_matches_df.join(
        amounts_df.groupBy("airport_code").agg(count("*").alias("figures")),
        "airport_code",
    )
    return candidates_df.where(
        (col("explained") >= min_figures) & (2 * col("explained") > col("figures"))
    )


def complete_hierarchy_edges(cube_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Assign one ``parent_code`` to each ``place_code``, so that the hierarchy can account for every published total.

    ``origin`` is ``listed``, ``proposed`` for an airport reassigned by :func:`infer_parents`, or ``residual`` for
    a remainder bucket added to an area that has none.
    """
    proposed_df = infer_parents(cube_df, edges_df).select(
        "airport_code", "area_code", lit("proposed")
    )
    candidates_df = edges_df.withColumn("origin", lit("listed")).union(proposed_df)
    parents_df = checkpoint(
        select_first_per_key(
            candidates_df, ["place_code"], [col("origin") == "listed", "parent_code"]
        )
    )
    bucket_flags_df = parents_df.groupBy("parent_code").agg(
        bool_or(place_level("place_code") == "remainder").alias("has_bucket")
    )
    bucket_code = concat("parent_code", lit(RESIDUAL_SUFFIX))
    return parents_df.union(
        bucket_flags_df.where("NOT has_bucket").select(
            bucket_code, "parent_code", lit("residual")
        )
    )
