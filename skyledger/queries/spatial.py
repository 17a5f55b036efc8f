"""Spatial queries over stations and observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries.common import read_clean_observations
from skyledger.sources.inputs import read_input
from skyledger.spatial import grids, heat_events, neighbours, regions


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours, with no distance limit."""
    return neighbours.nearest_stations(read_input(spark, data_dir, "stations"))


def station_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into regions: connected components with edges of up to 25 km."""
    return regions.station_regions(read_input(spark, data_dir, "stations"))


def regional_heat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect heat events that span adjacent areas and dates, and report their extent."""
    return heat_events.regional_heat_events(read_clean_observations(spark, data_dir))


def grid_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual climate statistics by one-degree cell, five-degree block and whole network."""
    stations = read_input(spark, data_dir, "stations")
    return grids.grid_climate_rollup(read_clean_observations(spark, data_dir), stations)


def temperature_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate annual mean temperatures onto a half-degree grid."""
    stations = read_input(spark, data_dir, "stations")
    return grids.temperature_map(read_clean_observations(spark, data_dir), stations)


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each station's daily changes and those of its area."""
    stations = read_input(spark, data_dir, "stations")
    return grids.neighbour_correlation(
        read_clean_observations(spark, data_dir), stations
    )
