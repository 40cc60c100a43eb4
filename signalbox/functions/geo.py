"""Geospatial expressions. A position is a struct of ``lat`` and ``lon`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def valid_position(lat: Column, lon: Column) -> Column:
    """Build a position struct; null if it is incomplete, out of range or the placeholder (0, 0)."""
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return when(is_valid, struct(lat.alias("lat"), lon.alias("lon")))


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine great-circle distance in metres, or null if either position is null."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    cos_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    half_chord = least(
        sqrt(sin_half_dlat**2 + cos_product * sin_half_dlon**2), lit(1.0)
    )
    return when(
        start.isNotNull() & end.isNotNull(), 2 * EARTH_RADIUS_M * asin(half_chord)
    )


def cartesian_m(position: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred (x, y, z) in metres, avoiding antimeridian and pole edge cases."""
    lat = radians(position["lat"])
    lon = radians(position["lon"])
    return (
        EARTH_RADIUS_M * cos(lat) * cos(lon),
        EARTH_RADIUS_M * cos(lat) * sin(lon),
        EARTH_RADIUS_M * sin(lat),
    )
