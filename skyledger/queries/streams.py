"""Queries that replay a stored table through a streaming job in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import MEASURES
from skyledger.sources.inputs import input_location, read_input
from skyledger.sources.scratch import new_scratch_folder
from skyledger.streaming.ingest import CleanFeed, PayloadIngest
from skyledger.streaming.monitoring import ExtremeAlerts, RainEpisodes, SilentStations
from skyledger.streaming.replay import replay_into
from skyledger.streaming.results import AnnualResults, LatestConditions, MonthlySummary


def stream_ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all payloads and return the table of clean daily observations."""
    stations = read_input(spark, data_dir, "stations")
    job = PayloadIngest(spark, new_scratch_folder(spark, "stream"), stations)
    observations = replay_into(job, input_location(data_dir, "payloads"))
    return observations.drop("year", "month", "wind_direction")


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed update's destination and the field that failed validation, if any."""
    job = CleanFeed(spark, new_scratch_folder(spark, "stream"))
    routed = replay_into(job, input_location(data_dir, "observation_feed"))
    return routed.select("update_id", "city", "date", "destination", "failed_field")


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest valid observation in the feed."""
    job = LatestConditions(spark, new_scratch_folder(spark, "stream"))
    columns = ["city", "date", "update_id", "received_at", *MEASURES, "weather"]
    latest = replay_into(job, input_location(data_dir, "observation_feed"))
    return latest.select(*columns).drop("pressure")


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly temperature and precipitation from each feed reading's current version."""
    job = MonthlySummary(spark, new_scratch_folder(spark, "stream"))
    return replay_into(job, input_location(data_dir, "observation_feed"))


def stream_annual_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate annual statistics per city as observation files arrive."""
    job = AnnualResults(spark, new_scratch_folder(spark, "stream"))
    return replay_into(job, input_location(data_dir, "observations"))


def stream_extreme_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of heat, cold and heavy-rain alerts triggered by the feed."""
    stations = read_input(spark, data_dir, "stations")
    job = ExtremeAlerts(spark, new_scratch_folder(spark, "stream"), stations)
    return replay_into(job, input_location(data_dir, "observation_feed"))


def stream_rain_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's runs of consecutive wet days in the feed."""
    job = RainEpisodes(spark, new_scratch_folder(spark, "stream"))
    return replay_into(job, input_location(data_dir, "observation_feed"))


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's reporting gaps of more than two days."""
    job = SilentStations(spark, new_scratch_folder(spark, "stream"))
    return replay_into(job, input_location(data_dir, "observation_feed"))
