"""Graph analytics on the route network, modelled as an undirected graph of airports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from aerotally.operators.graph import (
    symmetrize_edges,
    breadth_first_search,
    connected_components,
    page_rank,
)
from aerotally.operators.joins import select_first_per_key, lookup
from aerotally.operators.lineage import checkpoint, measure
from aerotally.plans.observations import filter_route_rows
from aerotally.sources.tables import read_table

YEAR_COLUMN = "traffic_year"


def _load_route_edges(
    spark: SparkSession, data_dir: str, measure_code: str
) -> DataFrame:
    """Load route rows as weighted edges with their year, excluding self-loops and rows without traffic."""
    obs_df = filter_route_rows(read_table(spark, data_dir, "airport_obs"), measure_code)
    edges_df = obs_df.select(
        YEAR_COLUMN, "base_code", "stopover_code", "obs_value"
    ).toDF(YEAR_COLUMN, "src", "dst", "weight")
    return edges_df.where((col("weight") > 0) & (col("src") != col("dst")))


def rank_network_hubs(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank airports by PageRank in the passenger network across all years. The scores sum to 1."""
    scores_df = page_rank(
        _load_route_edges(spark, data_dir, "PASSENGERS"), iterations, damping
    )
    return scores_df.withColumnsRenamed(
        {"node": "airport_code", "degree": "neighbours", "strength": "passengers"}
    )


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each year's flight network to identify isolated groups of airports.

    Each component is labelled with its smallest airport code.
    """
    nodes_df = connected_components(
        _load_route_edges(spark, data_dir, "OPERATIONS"), by=[YEAR_COLUMN]
    )
    components_df = nodes_df.groupBy(YEAR_COLUMN, "component").agg(
        F.min("node").alias("component_code"), count("*").alias("component_size")
    )
    labelled_df = lookup(nodes_df, components_df, [YEAR_COLUMN, "component"])
    return labelled_df.select(
        YEAR_COLUMN,
        col("node").alias("airport_code"),
        "component_code",
        "component_size",
    )


def fewest_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs to each airport from the year's highest-degree airport (the hub).

    ``via_code`` is the previous stop on the shortest path. Both it and ``legs`` are null for unreachable airports.
    """
    edges_df = checkpoint(
        symmetrize_edges(
            _load_route_edges(spark, data_dir, "PASSENGERS").drop("weight")
        ).distinct()
    )
    degrees_df = checkpoint(
        edges_df.groupBy(YEAR_COLUMN, col("src").alias("node")).count()
    )
    hubs_df = measure(
        select_first_per_key(degrees_df, [YEAR_COLUMN], [-col("count"), "node"]).drop(
            "count"
        )
    )
    paths_df = degrees_df.join(
        breadth_first_search(edges_df, hubs_df, by=[YEAR_COLUMN]),
        [YEAR_COLUMN, "node"],
        "left",
    )
    hub_paths_df = lookup(
        paths_df,
        hubs_df.select(YEAR_COLUMN, col("node").alias("hub_code")),
        YEAR_COLUMN,
    )
    column_mapping = {"node": "airport_code", "steps": "legs", "via": "via_code"}
    return hub_paths_df.select(
        YEAR_COLUMN, "node", "hub_code", "steps", "via"
    ).withColumnsRenamed(column_mapping)
