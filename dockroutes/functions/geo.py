"""Distances between stations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km for coordinates in degrees, or null if any is null."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Clamp to [0, 1]: floating-point error can push the value outside the domain of asin(sqrt(x)).
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
