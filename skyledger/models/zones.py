"""Climate zones from k-means clustering of standardised city profiles.

MLlib's k-means uses a single initialisation that depends on partitioning, and can converge to a
poor local optimum. Here, multiple k-means++ runs share each pass over the cities. Initial centroids
are sampled using hashes of the profiles, and only centroids are collected to the driver.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.hashing import exponential_draw
from skyledger.models.settling import passes
from skyledger.operators.daily import climate_profiles
from skyledger.sources.scratch import checkpoint

FEATURES = ("avg_temp", "temp_range", "avg_precipitation", "avg_humidity")

# A run has converged once an iteration reduces its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3
# Round aggregated doubles to this many significant digits so zones do not depend on task order.
_SIGNIFICANT_DIGITS = 10

CentroidSets = list[list[list[float]]]


def _round_significant(value: float) -> float:
    return float(f"{value:.{_SIGNIFICANT_DIGITS}g}")


def _with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add ``point``, the features scaled to mean 0 and variance 1."""
    statistics = profiles.agg(
        *[
            F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
            for name in FEATURES
        ]
    ).first()
    scaled = [
        (
            (F.col(name) - _round_significant(mean)) / _round_significant(stddev)
            if has_variance
            else F.lit(0.0)
        )
        for name, (mean, stddev, has_variance) in zip(FEATURES, statistics)
    ]
    return profiles.withColumn("point", F.array(*scaled))


def _with_nearest_centroid(cities: DataFrame, centroid_sets: CentroidSets) -> DataFrame:
    """Return the nearest ``zone_id`` and its squared distance (``cost``) per city and ``start``."""

    def squared_distance(centroid: Column) -> Column:
        deltas = [
            F.col("point")[axis] - centroid[axis] for axis in range(len(FEATURES))
        ]
        return sum(delta * delta for delta in deltas)

    centroids = F.from_json(
        F.lit(json.dumps(centroid_sets)), "array<array<array<double>>>"
    )
    cost = F.array_min("costs")
    return (
        cities.select("*", F.posexplode(centroids).alias("start", "centres"))
        .withColumn("costs", F.transform("centres", squared_distance))
        .withColumns(
            {"cost": cost, "zone_id": (F.array_position("costs", cost) - 1).cast("int")}
        )
    )


def _init_centroids(cities: DataFrame, num_zones: int, num_runs: int) -> CentroidSets:
    """Sample k-means++ centroids, weighting points by squared distance to the nearest centroid."""
    centroid_sets: CentroidSets = [[] for _ in range(num_runs)]
    for zone in range(num_zones):
        weight = F.coalesce("cost", F.lit(1.0))
        sampling_key = F.try_divide(
            exponential_draw("start", F.lit(zone), *FEATURES), weight
        )
        sampled_point = F.min_by("point", sampling_key).alias("point")
        samples = (
            _with_nearest_centroid(cities, centroid_sets)
            .groupBy("start")
            .agg(sampled_point)
        )
        for run, point in samples.dropna().collect():
            centroid_sets[run].append(point)
    return centroid_sets


def _fit_centroids(cities: DataFrame, centroid_sets: CentroidSets) -> list[list[float]]:
    """Run Lloyd's algorithm to convergence on each centroid set and return the lowest-cost one."""
    converged = []
    previous_costs = [math.inf] * len(centroid_sets)
    means = [F.avg(F.col("point")[axis]) for axis in range(len(FEATURES))]
    for _ in passes("k-means"):
        zones = (
            _with_nearest_centroid(cities, centroid_sets)
            .groupBy("start", "zone_id")
            .agg(F.sum("cost"), *means)
        )
        costs = [0.0] * len(centroid_sets)
        for run, zone, cost, *centroid in sorted(zones.collect()):
            costs[run] += _round_significant(cost)
            centroid_sets[run][zone] = list(map(_round_significant, centroid))
        active = []
        for cost, previous_cost, centroids in zip(costs, previous_costs, centroid_sets):
            (
                active
                if cost < previous_cost * (1 - _CONVERGENCE_TOLERANCE)
                else converged
            ).append((cost, centroids))
        if not active:
            break
        previous_costs, centroid_sets = zip(*active)
    return sorted(min(converged)[1])


def assign_zones(
    profiles: DataFrame, num_zones: int = 5, num_runs: int = 32
) -> DataFrame:
    """Add ``zone_id`` to a DataFrame with the four features. Zones are numbered from cold to warm."""
    cities = _with_scaled_features(checkpoint(profiles))
    centroids = _fit_centroids(cities, _init_centroids(cities, num_zones, num_runs))
    return _with_nearest_centroid(cities, [centroids]).select(
        *profiles.columns, "zone_id"
    )


def climate_zones(observations: DataFrame, num_zones: int = 5) -> DataFrame:
    """Return the features and zone of each city with clean rows in all twelve calendar months."""
    temp_range = F.array_max("monthly_temps") - F.array_min("monthly_temps")
    profiles = climate_profiles(observations).withColumn("temp_range", temp_range)
    return assign_zones(profiles.select("city", *FEATURES), num_zones)
