"""Data quality queries: coverage, rejected rows and errors that cleaning does not catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cleaning, coverage, sensor_checks
from skyledger.queries.common import read_clean_observations
from skyledger.sources.inputs import read_input, read_inputs


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw row count, date count and date range per city, with overall totals."""
    return coverage.ingest_summary(read_input(spark, data_dir, "observations"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected raw CSV rows, and validation failures per field."""
    return cleaning.cleaning_report(read_input(spark, data_dir, "dirty_csv"))


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's rejections by rule and its number of valid rows."""
    return cleaning.rejection_reasons(read_input(spark, data_dir, "observations"))


def highland_recleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-years that would change if cleaned with the high-altitude pressure bound."""
    return cleaning.compare_cleaning(read_input(spark, data_dir, "observations"))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's coverage of each collected year."""
    return coverage.station_completeness(
        *read_inputs(spark, data_dir, "stations", "observations")
    )


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's missing date ranges after cleaning, so they can be refetched."""
    return coverage.coverage_gaps(read_input(spark, data_dir, "observations"))


def duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings, whether identical or conflicting."""
    return coverage.duplicate_days(read_input(spark, data_dir, "observations"))


def implausible_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that pass cleaning but have impossible highs, lows or wind speeds."""
    return sensor_checks.implausible_rows(read_clean_observations(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that report the same temperature for five or more consecutive days."""
    return sensor_checks.stuck_sensor_runs(read_clean_observations(spark, data_dir))


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures that deviate from their area's daily median by more than six degrees."""
    return sensor_checks.neighbour_outliers(read_clean_observations(spark, data_dir))
