"""Queries for dashboard views and lookup requests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import dashboard, exports, summaries
from skyledger.plans.analyse import analyse
from skyledger.queries.common import read_clean_observations
from skyledger.results import RESULT_SPECS
from skyledger.sources.inputs import read_input
from skyledger.sources.json_results import read_results_json
from skyledger.sources.scratch import new_scratch_folder


def _saved_results(
    spark: SparkSession, data_dir: str, names: Collection[str]
) -> dict[str, DataFrame]:
    location = new_scratch_folder(spark, "results")
    analyse(read_clean_observations(spark, data_dir), location, names)
    return read_results_json(spark, location, names)


def _answer_lookup_requests(
    spark: SparkSession, data_dir: str, route: str
) -> DataFrame:
    result = RESULT_SPECS[route].compute(read_clean_observations(spark, data_dir))
    return dashboard.answer_requests(
        read_input(spark, data_dir, "lookup_requests"), route, result
    )


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview from saved results: latest means, record temperatures and extreme days."""
    return dashboard.overview(
        **_saved_results(spark, data_dir, dashboard.OVERVIEW_RESULTS)
    )


def result_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city list, year list and all ten saved results as numbered JSON records."""
    return exports.result_bundle(_saved_results(spark, data_dir, RESULT_SPECS))


def list_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable cities in sorted order."""
    return dashboard.list_cities(
        summaries.city_avg_temp(read_clean_observations(spark, data_dir))
    )


def list_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectable years in sorted order."""
    return dashboard.list_years(
        summaries.city_avg_temp(read_clean_observations(spark, data_dir))
    )


def latest_year_temps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per city for the latest year in the whole dataset."""
    return dashboard.latest_year_temps(
        summaries.city_avg_temp(read_clean_observations(spark, data_dir))
    )


def lookup_city_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all lookup requests for a city's annual mean temperatures."""
    return _answer_lookup_requests(spark, data_dir, "city_avg_temp")


def lookup_monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all lookup requests for a city's monthly precipitation in a given year."""
    return _answer_lookup_requests(spark, data_dir, "monthly_precipitation")


def lookup_city_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all lookup requests for a city's seasonal statistics."""
    return _answer_lookup_requests(spark, data_dir, "seasonal_comparison")


def unanswered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup requests with no results, with the reason and a suggested city."""
    annual_temps = summaries.city_avg_temp(read_clean_observations(spark, data_dir))
    return dashboard.unanswered_requests(
        read_input(spark, data_dir, "lookup_requests"), annual_temps
    )


def preview_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first four clean rows as a preview of the published data."""
    return dashboard.preview(read_clean_observations(spark, data_dir))
