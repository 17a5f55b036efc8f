"""Coordinate and distance expressions for a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

DEGREE_CELL = ("south", "west")
AXES = ("x", "y", "z")


def degree_cell(degrees: int = 1) -> list[Column]:
    """Return the ``south`` and ``west`` edges of the grid cell containing ``lat`` and ``lon``."""
    return [
        (F.floor(F.col(coordinate) / degrees) * degrees).alias(edge)
        for coordinate, edge in zip(("lat", "lon"), DEGREE_CELL)
    ]


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance in kilometres using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_product = F.cos(F.radians(lat)) * F.cos(F.radians(other_lat))
    hav_angle = haversine(other_lat - lat) + cos_product * haversine(other_lon - lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(hav_angle, F.lit(1.0))))


def cartesian_km() -> dict[str, Column]:
    """Convert ``lat`` and ``lon`` to Earth-centred x, y and z coordinates in kilometres.

    A 3D grid over these coordinates needs no special handling at the poles or the antimeridian,
    and the difference along any axis never exceeds the great-circle distance.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
