"""The publisher's two code lists, which together define the place hierarchy that totals roll up along."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aerotally.operators.graph import transitive_closure
from aerotally.operators.reshape import union_all
from aerotally.sources.tables import read_table

CODE_LIST_TABLES = ("area_codes", "place_codes")


def read_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``place_code`` and ``parent_code`` from both code lists. A code may appear in both."""
    return union_all(
        read_table(spark, data_dir, name).select("place_code", "parent_code")
        for name in CODE_LIST_TABLES
    )


def read_hierarchy_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct edges from each ``place_code`` to its direct ``parent_code``."""
    return (
        read_code_lists(spark, data_dir)
        .where(col("parent_code").isNotNull())
        .distinct()
    )


def get_code_ancestors(edges_df: DataFrame) -> DataFrame:
    """Return each ``place_code`` with every ``ancestor_code`` and the shortest-path ``distance`` between them."""
    return transitive_closure(edges_df.toDF("src", "dst")).toDF(
        "place_code", "ancestor_code", "distance"
    )
