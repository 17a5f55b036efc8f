"""Queries that fit statistical models to the observations and apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    analogues,
    forecasts,
    homogenize,
    imputation,
    network,
    reconstruction,
    return_levels,
    seasonal_curve,
    unusual_days,
    zones,
)
from skyledger.queries.common import read_clean_observations
from skyledger.sources.inputs import read_input


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean, amplitude and residual spread of each city's annual temperature cycle."""
    return seasonal_curve.seasonal_curve_fit(read_clean_observations(spark, data_dir))


def network_temp_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide monthly temperature index that allows for changing station coverage."""
    return network.network_temp_index(read_clean_observations(spark, data_dir))


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three leading patterns of covariation in the cities' monthly temperatures."""
    return network.anomaly_patterns(read_clean_observations(spark, data_dir))


def homogenize_temp_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust monthly temperatures for step changes not seen in neighbouring cities."""
    stations = read_input(spark, data_dir, "stations")
    return homogenize.homogenize_temp_series(
        read_clean_observations(spark, data_dir), stations
    )


def adjusted_warming_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's warming rate after removing step changes."""
    return homogenize.adjusted_warming_rates(homogenize_temp_series(spark, data_dir))


def climate_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find three others with a similar annual temperature curve."""
    return analogues.climate_analogues(read_clean_observations(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five zones by temperature, seasonality, precipitation and humidity."""
    return zones.climate_zones(read_clean_observations(spark, data_dir))


def next_day_temp_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day temperature forecasts and observed values for the test period."""
    return forecasts.next_day_temp_forecast(read_clean_observations(spark, data_dir))


def next_day_rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return next-day rain probabilities and observed outcomes for the test period."""
    return forecasts.next_day_rain_forecast(read_clean_observations(spark, data_dir))


def impute_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing humidity for rows that pass all other cleaning rules."""
    return imputation.impute_humidity(read_input(spark, data_dir, "observations"))


def infer_unknown_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weather labels for days recorded as unknown."""
    return imputation.infer_unknown_weather(read_clean_observations(spark, data_dir))


def unusual_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's anomaly score for its city and time of year, and the suspect measure."""
    return unusual_days.unusual_day_scores(read_clean_observations(spark, data_dir))


def reconstruct_daily_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct temperatures for each station's outages and for a held-out test month."""
    stations = read_input(spark, data_dir, "stations")
    return reconstruction.reconstruct_daily_temps(
        read_clean_observations(spark, data_dir), stations
    )


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's 2-, 10- and 20-year return levels for daily rainfall."""
    return return_levels.rain_return_levels(read_clean_observations(spark, data_dir))
