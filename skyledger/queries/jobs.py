"""Queries that run a batch job in a scratch folder and read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.corrections import annual_results
from skyledger.operators.exports import unpivot_results
from skyledger.operators.vetting import KEPT
from skyledger.plans import analyse, clean, collect, corrections, run, serve, vet
from skyledger.plans.layout import OutputLayout
from skyledger.queries.common import read_clean_observations, unpack_csv_archive
from skyledger.results import STORED_RESULT_NAMES
from skyledger.schemas import MEASURES, OBSERVATION_COLUMNS, OBSERVATIONS_SCHEMA
from skyledger.sources.csv_files import csv_table
from skyledger.sources.datasets import Dataset
from skyledger.sources.inputs import find_input, read_input, read_inputs
from skyledger.sources.json_results import read_results_json
from skyledger.sources.scratch import materialize, new_scratch_folder


def collect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append observations for pending stations and return the raw CSV table."""
    stations, payloads = read_inputs(spark, data_dir, "stations", "payloads")
    raw = find_input(spark, data_dir, "observations")
    layout = OutputLayout.under(new_scratch_folder(spark, "collect"))
    collect.collect_observations(stations, payloads, layout, initial=raw)
    return csv_table(spark, layout.raw).read()


def clean_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV rows and return the output with every column as a string."""
    location = new_scratch_folder(spark, "clean")
    clean.write_clean_csv(read_input(spark, data_dir, "dirty_csv"), location)
    return csv_table(spark, location, as_text=True).read()


def collect_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect pending stations, validate existing and new rows, and return the clean CSV table."""
    stations, payloads = read_inputs(spark, data_dir, "stations", "payloads")
    raw = find_input(spark, data_dir, "observations")
    layout = OutputLayout.under(new_scratch_folder(spark, "ingest"))
    clean.collect_and_clean(stations, payloads, layout, initial=raw)
    return csv_table(spark, layout.clean).read()


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten JSON results from the published CSV files and return them unpivoted."""
    location = new_scratch_folder(spark, "results")
    analyse.run_all_analyses(spark, unpack_csv_archive(spark, data_dir), location)
    return unpivot_results(read_results_json(spark, location))


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the city-month rollup from which all ten results can be derived."""
    location = new_scratch_folder(spark, "rollup")
    return analyse.write_monthly_rollup(
        read_clean_observations(spark, data_dir), location
    ).read()


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (collect, clean, publish, analyse, store) and audit every output."""
    stations, payloads = read_inputs(spark, data_dir, "stations", "payloads")
    raw = find_input(spark, data_dir, "observations")
    layout = OutputLayout.under(new_scratch_folder(spark, "run"))
    run.run_pipeline(stations, payloads, layout, initial=raw)
    return run.audit_outputs(spark, layout)


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days backfilled from payloads into the raw table, including for loaded cities."""
    stations, payloads, raw = read_inputs(
        spark, data_dir, "stations", "payloads", "observations"
    )
    table = Dataset(spark, new_scratch_folder(spark, "raw"), OBSERVATIONS_SCHEMA)
    table.replace(raw)
    backfilled = collect.backfill_missing_days(stations, payloads, table)
    return backfilled.select("city", "date", "payload_id", *MEASURES)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed and return the observation table with the ID of each applied update."""
    feed, raw = read_inputs(spark, data_dir, "observation_feed", "observations")
    location = new_scratch_folder(spark, "corrected")
    corrections.upsert_observations(feed, location, initial=raw)
    merged = corrections.corrected_observations_table(spark, location).read()
    return merged.select(*OBSERVATION_COLUMNS, "update_id")


def refresh_changed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the annual results for city-years affected by the feed and return the changes."""
    feed, raw = read_inputs(spark, data_dir, "observation_feed", "observations")
    annual_table = corrections.annual_results_table(
        spark, new_scratch_folder(spark, "annual")
    )
    annual_table.merge(annual_results(raw))
    return corrections.refresh_changed_results(annual_table, raw, feed)


def observation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each reading with its validity interval (SCD Type 2)."""
    feed = read_input(spark, data_dir, "observation_feed")
    return corrections.write_observation_history(
        feed, new_scratch_folder(spark, "history")
    ).read()


def serve_corrected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every value in the seven SQL serving tables before and after merging the feed."""
    feed, raw = read_inputs(spark, data_dir, "observation_feed", "observations")
    layout = OutputLayout.under(new_scratch_folder(spark, "serve"))

    def serve_and_query(prefix: str) -> DataFrame:
        serve.serve_results(raw, layout)
        unpivoted = unpivot_results(
            {name: spark.table(name) for name in STORED_RESULT_NAMES}
        )
        column_renames = {"amount": f"{prefix}_amount", "on_date": f"{prefix}_date"}
        return materialize(unpivoted.withColumnsRenamed(column_renames))

    before = serve_and_query("old")
    corrections.upsert_observations(feed, layout.corrections)
    join_keys = ["dataset", "city", "period", "measure"]
    comparison = before.join(serve_and_query("new"), join_keys, "full")
    return comparison.select(
        *join_keys, "old_amount", "new_amount", "old_date", "new_date"
    )


def build_vetted_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with its verdict, read back from the validated and quarantine tables."""
    layout = OutputLayout.under(new_scratch_folder(spark, "vet"))
    vet.build_validated_dataset(read_input(spark, data_dir, "observations"), layout)
    valid_rows = (
        vet.validated_dataset(spark, layout).read().withColumn("verdict", F.lit(KEPT))
    )
    return valid_rows.union(vet.quarantine_dataset(spark, layout).read())
