"""Collect jobs: incrementally load landed payloads or responses into the raw observation table.

The raw table is the source of truth for progress, and each run appends its rows atomically.
A station is therefore never partially loaded, and reruns neither lose nor duplicate rows.
CSV written to the raw location by another tool is used as is and never rewritten.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.collection import (
    select_earliest_payloads,
    missing_days,
    pending_stations,
)
from skyledger.operators.normalize import normalize_observations, to_observation_rows
from skyledger.operators.payloads import (
    complete_days,
    malformed_payloads,
    validate_payloads,
    filter_usable_payloads,
)
from skyledger.operators.relational import cast_like
from skyledger.plans.layout import OutputLayout
from skyledger.plans.load import (
    REJECTED_PAYLOADS_SCHEMA,
    LoadResult,
    load_response_payloads,
    quarantine_records,
)
from skyledger.schemas import LONG, OBSERVATION_COLUMNS, TEXT, build_schema
from skyledger.sources.csv_files import csv_table
from skyledger.sources.datasets import Dataset
from skyledger.sources.keyed_tables import KeyedTable
from skyledger.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = build_schema(city=TEXT, run=TEXT, source_id=LONG)


@dataclass(frozen=True)
class CollectReport:
    """Counts of added stations and rows, rejected inputs, and raw rows before and after a run."""

    collected_stations: int
    collected_rows: int
    total_rows: int
    rejected_answers: int
    existing_rows: int


def load_log_table(spark: SparkSession, layout: OutputLayout) -> KeyedTable:
    """Return the log of which run loaded each station, and from which payload or response."""
    return KeyedTable(spark, layout.loads, LOAD_LOG_SCHEMA, ["city"], pending_limit=16)


def _count_rows_per_city(raw_df: DataFrame) -> DataFrame:
    # An empty city name is read back from CSV as null.
    return (
        raw_df.fillna({"city": ""}).groupBy("city").agg(F.count("*").alias("raw_rows"))
    )


def _checkpoint_with_total(df: DataFrame, column: str) -> tuple[DataFrame, int, int]:
    """Checkpoint ``df``, computing its row count and the sum of ``column`` in the same pass."""
    metrics = Observation()
    aggregates = F.count("*").alias("rows"), F.zeroifnull(F.sum(column)).alias("total")
    return (
        checkpoint(df.observe(metrics, *aggregates)),
        metrics.get["rows"],
        metrics.get["total"],
    )


def _collect(
    stations: DataFrame,
    load_result: LoadResult,
    layout: OutputLayout,
    initial: DataFrame | None,
    run: str,
    compress: bool,
    usable_ids: DataFrame | None = None,
) -> CollectReport:
    spark = stations.sparkSession
    raw_table = csv_table(spark, layout.raw)
    raw_table.finish_move()
    if not raw_table.exists():
        raw_table = csv_table(spark, layout.raw, compress=compress)
    should_seed = initial is not None and not raw_table.exists()
    existing_df = initial if should_seed else raw_table.read()
    city_counts, _, existing_row_count = _checkpoint_with_total(
        _count_rows_per_city(existing_df), "raw_rows"
    )
    nonempty_payloads = (
        select_earliest_payloads(
            load_result.rows, pending_stations(stations, city_counts), usable_ids
        )
        .withColumn("day_count", complete_days(F.col("daily")))
        .filter(F.col("day_count") > 0)
    )
    selected_payloads, station_count, new_row_count = _checkpoint_with_total(
        nonempty_payloads, "day_count"
    )

    if station_count:
        # Write the load log first: if the append fails, the next run overwrites these entries.
        lineage_columns = [
            F.lit(run).alias("run"),
            F.col("payload_id").alias("source_id"),
        ]
        load_log_table(spark, layout).merge(
            selected_payloads.select("city", *lineage_columns)
        )
    new_df = to_observation_rows(selected_payloads).select(*OBSERVATION_COLUMNS)
    if should_seed:
        seed_df = initial.select(*OBSERVATION_COLUMNS)
        raw_table.append(seed_df.union(cast_like(new_df, seed_df)))
    elif station_count or not raw_table.exists():
        raw_table.append(new_df)

    total_row_count = existing_row_count + new_row_count
    report = CollectReport(
        station_count,
        new_row_count,
        total_row_count,
        load_result.rejected_count,
        existing_row_count,
    )
    logger.info("collected into %s: %s", layout.raw, report)
    return report


def collect_observations(
    stations: DataFrame,
    payloads: DataFrame,
    layout: OutputLayout,
    initial: DataFrame | None = None,
    run: str = "collected",
    strict: bool = False,
    compress: bool = True,
) -> CollectReport:
    """Load the first usable payload of each station that is not yet in the raw table.

    If the raw table does not exist, ``initial`` seeds it and ``compress`` controls whether it
    is gzipped. An existing table keeps its current compression.
    ``run`` identifies this run in the load log.
    """
    rejected_table = Dataset(
        payloads.sparkSession, layout.rejected_payloads, REJECTED_PAYLOADS_SCHEMA
    )
    validation_df = checkpoint(validate_payloads(payloads))
    rejected_count = quarantine_records(
        malformed_payloads(validation_df), rejected_table, strict
    )
    load_result = LoadResult(filter_usable_payloads(payloads), rejected_count)
    return _collect(
        stations,
        load_result,
        layout,
        initial,
        run,
        compress,
        filter_usable_payloads(validation_df),
    )


def collect_responses(
    stations: DataFrame,
    responses: DataFrame,
    layout: OutputLayout,
    initial: DataFrame | None = None,
    run: str = "collected",
    compress: bool = True,
) -> CollectReport:
    """Like ``collect_observations``, using each station's first valid response with a complete day.

    Stations whose attempts all failed stay pending for the next run.
    """
    valid_responses = load_response_payloads(responses, layout.rejected_responses)
    payloads = valid_responses.rows.withColumnRenamed("response_id", "payload_id")
    load_result = LoadResult(
        payloads.filter(complete_days(F.col("daily")) > 0),
        valid_responses.rejected_count,
    )
    return _collect(stations, load_result, layout, initial, run, compress)


def collection_status(stations: DataFrame, layout: OutputLayout) -> DataFrame:
    """Return each station's raw row count and load lineage.

    ``outcome`` is the name of the run that loaded the station, 'existing' if its rows predate
    all runs, or 'pending'.
    """
    spark = stations.sparkSession
    loaded_stations = _count_rows_per_city(csv_table(spark, layout.raw).read()).join(
        load_log_table(spark, layout).read(), "city", "left"
    )
    outcome = F.when(F.col("raw_rows").isNull(), "pending").otherwise(
        F.coalesce("run", F.lit("existing"))
    )
    return stations.join(loaded_stations, "city", "left").select(
        "city",
        outcome.alias("outcome"),
        "source_id",
        F.zeroifnull("raw_rows").alias("raw_rows"),
    )


def backfill_missing_days(
    stations: DataFrame, payloads: DataFrame, raw_table: Dataset
) -> DataFrame:
    """Append and return the days missing from ``raw_table``, even for cities already loaded."""
    raw_table.finish_move()
    missing_df = checkpoint(
        missing_days(normalize_observations(payloads, stations), raw_table.read())
    )
    if not missing_df.isEmpty():
        logger.info(
            "backfilled %d days into %s",
            raw_table.append(missing_df),
            raw_table.location,
        )
    return missing_df
