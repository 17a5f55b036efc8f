"""Climate normals, daily time series, spells and comparisons over the clean observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import comparisons, estimates, normals, series, spells
from skyledger.queries.common import read_clean_observations


def monthly_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return climate normals per city and calendar month."""
    return normals.monthly_normals(read_clean_observations(spark, data_dir))


def monthly_temp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's temperature deviation from the city's normal."""
    return normals.monthly_temp_anomalies(read_clean_observations(spark, data_dir))


def clipped_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly temperature normals with outliers excluded."""
    return normals.clipped_normals(read_clean_observations(spark, data_dir))


def rolling_temp_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures with their trailing 30-day mean."""
    return series.rolling_temp_mean(read_clean_observations(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures with gaps of up to three days interpolated."""
    return series.fill_short_gaps(read_clean_observations(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heating and cooling degree days per city and year."""
    return series.degree_days(read_clean_observations(spark, data_dir))


def extreme_day_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows flagged as heat, cold or heavy-rain days."""
    return spells.extreme_day_flags(read_clean_observations(spark, data_dir))


def extreme_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heat waves and cold spells lasting at least three days."""
    return spells.extreme_spells(read_clean_observations(spark, data_dir))


def longest_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest dry spell per city and year, a drought indicator."""
    return spells.longest_dry_spells(read_clean_observations(spark, data_dir))


def wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum five-day precipitation per city and year, a flood indicator."""
    return spells.max_rolling_precipitation(
        read_clean_observations(spark, data_dir), days=5
    )


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a city set a new high or low for the calendar month."""
    return spells.record_breaking_days(read_clean_observations(spark, data_dir))


def relative_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warm days and cold nights per year, relative to each city's own climate."""
    return spells.relative_extreme_days(read_clean_observations(spark, data_dir))


def yearly_city_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's ten warmest, coldest and wettest cities."""
    return comparisons.yearly_city_rankings(read_clean_observations(spark, data_dir))


def warming_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's warming rate per decade, fitted to all its complete years."""
    return comparisons.warming_rates(read_clean_observations(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each city's temperature, precipitation and wind."""
    return estimates.approx_percentiles_by_measure(
        read_clean_observations(spark, data_dir)
    )


def approx_affected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate number of cities affected by each type of extreme, per period."""
    return estimates.approx_affected_cities(read_clean_observations(spark, data_dir))


def stratified_day_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 30 rows per city and year."""
    return estimates.stratified_day_sample(read_clean_observations(spark, data_dir))
