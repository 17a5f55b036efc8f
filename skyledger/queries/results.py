"""The ten standard queries over clean observations. Trends are flattened to one row per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import summaries, trends
from skyledger.queries.common import read_clean_observations


def city_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per city and year."""
    return summaries.city_avg_temp(read_clean_observations(spark, data_dir))


def city_temp_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's maximum and minimum temperatures, with their dates."""
    return summaries.city_temp_extremes(read_clean_observations(spark, data_dir))


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total precipitation per city and month."""
    return summaries.monthly_precipitation(read_clean_observations(spark, data_dir))


def seasonal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature and total precipitation per city, year and season."""
    return summaries.seasonal_comparison(read_clean_observations(spark, data_dir))


def extreme_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean number of heat, cold and heavy-rain days per year."""
    return summaries.extreme_weather(read_clean_observations(spark, data_dir))


def city_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean relative humidity per city and year."""
    return summaries.city_humidity(read_clean_observations(spark, data_dir))


def wind_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, maximum and minimum daily wind speed per city."""
    return summaries.wind_stats(read_clean_observations(spark, data_dir))


def temp_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year and overall change in each city's mean temperature."""
    return trends.flatten_trend(
        trends.temp_trend(read_clean_observations(spark, data_dir))
    )


def precipitation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year and overall change in each city's total precipitation."""
    return trends.flatten_trend(
        trends.precipitation_trend(read_clean_observations(spark, data_dir))
    )


def annual_extreme_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count heat, cold and heavy-rain days per city and year."""
    return trends.flatten_trend(
        trends.annual_extreme_trend(read_clean_observations(spark, data_dir))
    )
