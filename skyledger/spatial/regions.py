"""Single-linkage clustering of stations into regions, without enumerating every linked pair.

Space is divided into grid cubes small enough that all stations in a cube are within the link
distance. This reduces the problem to whether two nearby cubes contain a linked pair, which their
bounding boxes or one sample station each usually determine. Unresolved sparse cubes are compared
pairwise; dense ones are subdivided and checked again. Every pair is resolved, so the result is exact.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, EARTH_RADIUS_KM, cartesian_km, great_circle_km
from skyledger.operators.relational import alias_columns
from skyledger.sources.scratch import checkpoint, materialize
from skyledger.spatial.components import with_component

# Compare the points of two cubes pairwise when that takes at most this many distance calculations.
MAX_DIRECT_COMPARISONS = 4096
_SUBDIVISION_FACTOR = 2
_EPSILON = 1e-9


def _cube_key(side_km: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / side_km).alias(axis) for axis in AXES])


def _bounding_boxes(points: DataFrame, side_km: float) -> DataFrame:
    """Return each non-empty cube's point count, bounding box, sample point, and parent and root cubes."""
    box = F.struct(
        "node",
        F.count("*").alias("spots"),
        F.min("spot").alias("sample"),
        *[F.min(axis).alias(f"low_{axis}") for axis in AXES],
        *[F.max(axis).alias(f"high_{axis}") for axis in AXES],
    )
    keys = [
        _cube_key(side_km).alias("cube"),
        _cube_key(side_km * _SUBDIVISION_FACTOR).alias("parent"),
        "node",
    ]
    return checkpoint(points.groupBy(*keys).agg(box.alias("box")).drop("node"))


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*[f"{name}_{suffix}" for name in df.columns])


def _nearby_pairs(boxes: DataFrame) -> DataFrame:
    """Return each unordered pair of non-empty cubes at most two grid steps apart on every axis."""
    offsets = [
        list(offset)
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    shifted_coords = [
        (F.col("cube_a")[axis] + F.col("step")[index]).alias(axis)
        for index, axis in enumerate(AXES)
    ]
    return (
        _suffix_columns(boxes, "a")
        .withColumn("step", F.explode(F.lit(offsets)))
        .withColumn("cube_b", F.struct(*shifted_coords))
        .join(_suffix_columns(boxes, "b"), "cube_b")
    )


def _child_pairs(pairs: DataFrame, children: DataFrame) -> DataFrame:
    parents = pairs.select("cube_a", "cube_b").toDF("parent_a", "parent_b")
    return parents.join(_suffix_columns(children, "a"), "parent_a").join(
        _suffix_columns(children, "b"), "parent_b"
    )


def _box_gap_km() -> Column:
    a, b = F.col("box_a"), F.col("box_b")
    gaps = [
        F.greatest(
            a[f"low_{axis}"] - b[f"high_{axis}"],
            b[f"low_{axis}"] - a[f"high_{axis}"],
            F.lit(0.0),
        )
        for axis in AXES
    ]
    return F.sqrt(sum(gap * gap for gap in gaps))


def _build_cube_edges(
    points: DataFrame, side_km: float, link_km: float, direct_limit: int
) -> DataFrame:
    """Return edges between ``node`` cubes that contain a pair of points within ``link_km``."""

    def is_linked(a: Column, b: Column) -> Column:
        return great_circle_km(a["lat"], a["lon"], b["lat"], b["lon"]) <= link_km

    edge_dfs = []
    pairs = _nearby_pairs(_bounding_boxes(points, side_km))
    while True:
        pairs = materialize(
            pairs.filter(_box_gap_km() <= _chord_km(link_km) * (1 + _EPSILON)).select(
                F.col("box_a.node").alias("a"),
                F.col("box_b.node").alias("b"),
                "cube_a",
                "cube_b",
                is_linked(F.col("box_a.sample"), F.col("box_b.sample")).alias(
                    "is_linked"
                ),
                (F.col("box_a.spots") > direct_limit / F.col("box_b.spots")).alias(
                    "is_crowded"
                ),
            )
        )
        unresolved = pairs.filter(~F.col("is_linked"))
        cube_points = points.select(_cube_key(side_km).alias("cube"), "spot")
        direct_matches = (
            unresolved.filter(~F.col("is_crowded"))
            .join(_suffix_columns(cube_points, "a"), "cube_a")
            .join(_suffix_columns(cube_points, "b"), "cube_b")
            .filter(is_linked(F.col("spot_a"), F.col("spot_b")))
        )
        sample_edges = pairs.filter("is_linked").select("a", "b")
        edge_dfs += [sample_edges, direct_matches.select("a", "b")]

        dense_pairs = unresolved.filter("is_crowded").join(
            sample_edges, ["a", "b"], "left_anti"
        )
        if dense_pairs.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        side_km /= _SUBDIVISION_FACTOR
        pairs = _child_pairs(dense_pairs, _bounding_boxes(points, side_km))


def _chord_km(surface_km: float) -> float:
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(surface_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def station_regions(
    stations: DataFrame,
    link_km: float = 25.0,
    direct_limit: int = MAX_DIRECT_COMPARISONS,
) -> DataFrame:
    """Return each station's region, named after its first city in sort order, and the region's size.

    ``direct_limit`` only trades iterations against pairwise comparisons; it does not affect the result.
    """
    if link_km <= 0 or direct_limit < 1:
        raise ValueError("link_km and direct_limit must be positive")
    side_km = _chord_km(link_km) / math.sqrt(3) * (1 - _EPSILON)
    indexed_stations = stations.withColumns(cartesian_km()).withColumn(
        "node", _cube_key(side_km)
    )
    points = checkpoint(
        indexed_stations.groupBy("node", *AXES).agg(
            F.min(F.struct("lat", "lon")).alias("spot"),
            F.min("city").alias("region_name"),
            F.count("*").alias("station_count"),
        )
    )
    region_aggs = alias_columns(
        {"region_name": F.min("region_name"), "station_count": F.sum("station_count")}
    )
    edges = _build_cube_edges(points, side_km, link_km, direct_limit)
    cubes = checkpoint(
        with_component(points.groupBy("node").agg(*region_aggs), "node", edges)
    )
    regions = checkpoint(cubes.groupBy("component").agg(*region_aggs))
    return indexed_stations.join(
        cubes.select("node", "component").join(regions, "component"), "node"
    ).select("city", "region_name", "station_count")
