"""Spatial self-join on great-circle distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence

from aerotally.functions.geo import to_cartesian_km, haversine_km
from aerotally.operators.joins import many_to_many_join

AXES = ("_x", "_y", "_z")
MARGIN_KM = 1e-6


def find_pairs_within_radius(
    points_df: DataFrame, key_col: str, lat_col: str, lon_col: str, radius_km: float
) -> DataFrame:
    """Return each pair of points at most ``radius_km`` apart exactly once, with its ``distance_km``.

    Each input column appears as ``left_<name>`` for the point with the smaller key and ``right_<name>`` for
    the other. Points are bucketed into a 3D grid with cells as wide as the search diameter, so each point probes
    at most eight cells and the number of comparisons is linear in the number of points plus matching pairs.
    """
    search_radius_km = radius_km + MARGIN_KM
    cell_size_km = 2 * search_radius_km
    left_df = points_df.select(
        *[col(name).alias(f"left_{name}") for name in points_df.columns]
    )
    right_df = points_df.select(
        *[col(name).alias(f"right_{name}") for name in points_df.columns]
    )
    left_coords = (f"left_{lat_col}", f"left_{lon_col}")
    right_coords = (f"right_{lat_col}", f"right_{lon_col}")

    left_df = left_df.withColumns(
        {
            axis: floor(coord_km / cell_size_km)
            for axis, coord_km in zip(AXES, to_cartesian_km(*left_coords))
        }
    )
    for axis, coord_km in zip(AXES, to_cartesian_km(*right_coords)):
        cell_indices = sequence(
            floor((coord_km - search_radius_km) / cell_size_km),
            floor((coord_km + search_radius_km) / cell_size_km),
        )
        right_df = right_df.withColumn(axis, explode(cell_indices))
    return (
        many_to_many_join(left_df, right_df, AXES)
        .where(col(f"left_{key_col}") < col(f"right_{key_col}"))
        .withColumn("distance_km", haversine_km(*left_coords, *right_coords))
        .where(col("distance_km") <= radius_km)
        .drop(*AXES)
    )
