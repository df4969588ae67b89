"""Coordinate and distance expressions on a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(
    latitude: str = "latitude_deg", longitude: str = "longitude_deg"
) -> Column:
    """Return whether latitude and longitude are both in range. Null and NaN yield false."""
    return coalesce(
        col(latitude).between(-90, 90) & col(longitude).between(-180, 180), lit(False)
    )


def haversine_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance with the haversine formula, which is numerically stable for nearby points."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian_km(latitude: str, longitude: str) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred Cartesian coordinates, which need no special handling at the poles or antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)
