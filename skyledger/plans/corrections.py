"""Correction jobs: apply the change feed of readings to the stored tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.corrections import (
    apply_corrections,
    changed_results,
    observation_history,
    get_latest_updates,
)
from skyledger.operators.pruning import month_range_predicate
from skyledger.operators.relational import upsert_few
from skyledger.operators.rollup import YEAR_KEY
from skyledger.operators.sifting import split_by_bloom_filter
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.schemas import DOUBLE, FEED_SCHEMA, INT, READING_KEY, TEXT, build_schema
from skyledger.sizing import limit_task_size
from skyledger.sources.datasets import Dataset
from skyledger.sources.keyed_tables import KeyedTable
from skyledger.sources.scratch import checkpoint, run_with_row_count, materialize

logger = logging.getLogger(__name__)

ANNUAL_RESULTS_SCHEMA = build_schema(
    city=TEXT, year=INT, avg_temp=DOUBLE, precipitation=DOUBLE
)


@dataclass(frozen=True)
class UpsertReport:
    """Counts of feed keys that were inserted and that matched existing rows."""

    inserted_keys: int
    replaced_keys: int


def corrected_observations_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of observations with their latest ``update_id`` and ``received_at``, if any."""
    return KeyedTable(
        spark,
        location,
        FEED_SCHEMA,
        READING_KEY,
        pending_limit=16,
        sort_by=["date"],
        few_changes=True,
    )


def upsert_observations(
    feed: DataFrame, location: str, initial: DataFrame | None = None
) -> UpsertReport:
    """Atomically upsert the latest update for each reading in ``feed``.

    An older update never overwrites a newer stored one, so feed batches can be applied out of
    order or replayed. A new table is written in full, seeded from ``initial``. Later merges
    read only the months covered by the feed and write only the readings it contains.
    """
    keys = list(READING_KEY)
    table = corrected_observations_table(feed.sparkSession, location)
    current_df = table.read()
    is_new_table = not table.exists()
    if is_new_table and initial is not None:
        current_df = current_df.unionByName(initial, allowMissingColumns=True)
    pruned_df = current_df.filter(month_range_predicate(feed))
    applied_updates = pruned_df.filter(F.col("update_id").isNotNull()).join(
        feed.select(*keys).distinct(), keys, "left_semi"
    )
    updates, key_count = run_with_row_count(
        materialize,
        get_latest_updates(
            feed.select(*FEED_SCHEMA.names).unionByName(applied_updates)
        ),
    )
    candidate_keys, _ = split_by_bloom_filter(
        pruned_df.select(*keys), updates.select(*keys)
    )
    replaced_count = updates.join(candidate_keys, keys, "left_semi").count()
    with limit_task_size(current_df):
        table.merge(upsert_few(current_df, updates, keys) if is_new_table else updates)
    report = UpsertReport(key_count - replaced_count, replaced_count)
    logger.info("merged the feed into %s: %s", location, report)
    return report


def apply_stored_corrections(raw_df: DataFrame, location: str) -> DataFrame:
    """Apply any corrections stored at ``location`` by ``upsert_observations`` to ``raw_df``."""
    table = corrected_observations_table(raw_df.sparkSession, location)
    return apply_corrections(raw_df, table.read()) if table.exists() else raw_df


def write_observation_history(feed: DataFrame, location: str) -> Dataset:
    """Overwrite the history table with every version of the readings in ``feed``."""
    history = observation_history(feed)
    table = Dataset(feed.sparkSession, location, history.schema)
    table.replace(history)
    return table


def annual_results_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of mean temperature and total precipitation per city and year."""
    return KeyedTable(spark, location, ANNUAL_RESULTS_SCHEMA, YEAR_KEY, pending_limit=8)


def refresh_changed_results(
    table: KeyedTable, raw_df: DataFrame, feed: DataFrame, ranges: Ranges = VALID_RANGES
) -> DataFrame:
    """Insert, update or delete the stored results affected by ``feed``, and return a report.

    The resulting table matches a full recomputation over ``raw_df`` merged with ``feed``.
    """
    report = checkpoint(changed_results(table.read(), raw_df, feed, ranges))
    outcome = F.col("outcome")
    table.merge(
        upserts=report.filter(outcome.isin("inserted", "updated")).withColumnsRenamed(
            {"new_avg_temp": "avg_temp", "new_precipitation": "precipitation"}
        ),
        deletes=report.filter(outcome == "deleted"),
    )
    return report
