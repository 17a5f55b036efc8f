"""Ingestion queries that parse landed responses, payloads and CSV lines into observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import collection, normalize, payloads, responses
from skyledger.plans import load
from skyledger.queries.common import unpack_csv_archive
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import new_scratch_folder


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid response into one typed row per day and quarantine the rest with a reason."""
    raw_responses = read_input(spark, data_dir, "responses")
    return load.load_responses(
        raw_responses, new_scratch_folder(spark, "rejected")
    ).rows


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch failures per city: rate limits, errors, timeouts and invalid responses."""
    return responses.fetch_outcomes(read_input(spark, data_dir, "responses"))


def flatten_daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid payload into one row per day and quarantine malformed payloads."""
    raw_payloads = read_input(spark, data_dir, "payloads")
    return load.load_payloads(raw_payloads, new_scratch_folder(spark, "rejected")).rows


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed payload can be loaded and, if not, why."""
    return payloads.payload_audit(read_input(spark, data_dir, "payloads"))


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize payloads from known stations into observation rows, without cleaning them."""
    raw_payloads = read_input(spark, data_dir, "payloads")
    stations = read_input(spark, data_dir, "stations")
    return normalize.normalize_observations(raw_payloads, stations).drop("seq")


def weather_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each weather label in each city's payloads."""
    return payloads.weather_label_counts(read_input(spark, data_dir, "payloads"))


def pending_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations with no raw observations, to be fetched in the next collection run."""
    stations = read_input(spark, data_dir, "stations")
    return collection.pending_stations(
        stations, read_input(spark, data_dir, "observations")
    )


def load_published_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published CSV files as typed rows. Malformed lines are quarantined and counted."""
    csv_location = unpack_csv_archive(spark, data_dir)
    return load.load_published_csv(
        spark, csv_location, new_scratch_folder(spark, "rejected")
    ).rows
