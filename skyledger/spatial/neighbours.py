"""Exact k-nearest-neighbour search over stations, with no distance limit and no cross join.

1. Group stations with identical coordinates into a single point.
2. Use adjacent points on a Z-order curve to derive a search radius guaranteed to contain enough
   neighbours. The radius is small in a dense network and large for a remote station.
3. Join each point to the grid cubes its radius overlaps (at most eight), at a matching grid level.

A point has a large radius only if few others are near it, so each cube is probed by a bounded
number of points, and the cost is linear in the number of stations regardless of spatial skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, EARTH_RADIUS_KM, cartesian_km, great_circle_km
from skyledger.operators.relational import top_n_per_group
from skyledger.sources.scratch import checkpoint

_POINT_KEY = ["lat", "lon"]
_Z_ORDER_BITS = 21
_HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
# Distances are compared in whole metres, so a slightly farther station can still tie.
_TIE_MARGIN_KM = 0.002


def _z_order_index() -> Column:
    """Interleave the bits of x, y and z. Parsing binary digits as octal spaces them three bits apart."""
    z_index = F.lit(0).cast("long")
    for axis in AXES:
        quantized = F.floor(
            (F.col(axis) / EARTH_RADIUS_KM + 1) / 2 * (2**_Z_ORDER_BITS - 1)
        )
        z_index = z_index * 2 + F.conv(F.bin(quantized), 8, 10).cast("long")
    return z_index


def _group_stations_by_point(stations: DataFrame, count: int) -> DataFrame:
    """Collect the first ``count + 1`` station names at each point.

    Ties are broken by name, so later names can never be selected as neighbours.
    """
    return (
        top_n_per_group(stations, _POINT_KEY, ["city"], count + 1)
        .groupBy(*_POINT_KEY)
        .agg(F.collect_list("city").alias("names"))
        .withColumns(cartesian_km())
    )


def _with_search_radius(points: DataFrame, count: int) -> DataFrame:
    """Add a search ``radius`` covering ``count`` other points, and the matching grid ``level``."""
    partitioned = (
        points.withColumn("position", _z_order_index())
        .repartitionByRange("position", *_POINT_KEY)
        .withColumn("stretch", F.spark_partition_id())
    )
    z_window = Window.partitionBy("stretch").orderBy("position", *_POINT_KEY)
    nearby = F.collect_list(F.struct(*_POINT_KEY)).over(
        z_window.rowsBetween(-2 * count, 2 * count)
    )
    distances = F.transform(
        "nearby",
        lambda point: great_circle_km(
            F.col("lat"), F.col("lon"), point["lat"], point["lon"]
        ),
    )
    kth_distance = F.coalesce(
        F.get(F.sort_array(distances), count), F.lit(_HALF_CIRCUMFERENCE_KM)
    )
    return (
        partitioned.withColumn("nearby", nearby)
        .select(*points.columns, (kth_distance + _TIE_MARGIN_KM).alias("radius"))
        .withColumn("level", F.ceil(F.log2(F.col("radius") * 2)))
    )


def _cube_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(2.0, "level"))


def nearest_stations(stations: DataFrame, count: int = 3) -> DataFrame:
    """Return each station's ``count`` nearest neighbours, ranked by distance in whole metres, then name."""
    points = checkpoint(
        _with_search_radius(_group_stations_by_point(stations, count), count)
    )

    probes = points.drop("names")
    for axis in AXES:
        bounds = [_cube_index(F.col(axis) + sign * F.col("radius")) for sign in (-1, 1)]
        probes = probes.withColumn(axis, F.explode(F.sequence(*bounds)))

    levels_in_use = points.agg(F.collect_set("level")).scalar()
    grid_index = (
        points.withColumn("levels", levels_in_use)
        .withColumn("level", F.explode("levels"))
        .select(
            "level",
            *[_cube_index(F.col(axis)).alias(axis) for axis in AXES],
            F.struct(*_POINT_KEY, "names").alias("other"),
        )
    )

    distance = great_circle_km(
        F.col("lat"), F.col("lon"), F.col("other.lat"), F.col("other.lon")
    )
    candidates = (
        grid_index.join(probes, ["level", *AXES])
        .filter(distance <= F.col("radius"))
        .select(
            *_POINT_KEY,
            (F.rint(distance * 1000) / 1000).alias("distance_km"),
            F.explode("other.names").alias("neighbour"),
        )
    )
    nearest_by_point = (
        top_n_per_group(candidates, _POINT_KEY, ["distance_km", "neighbour"], count + 1)
        .groupBy(*_POINT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("distance_km", "neighbour"))).alias(
                "nearest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda x: x["neighbour"] != F.col("city")), 1, count
    )
    return (
        stations.join(checkpoint(nearest_by_point), _POINT_KEY)
        .select("city", F.posexplode(neighbours).alias("index", "near"))
        .select(
            "city",
            (F.col("index") + 1).alias("place"),
            "near.neighbour",
            "near.distance_km",
        )
    )
