"""Upserts and version history from the change feed of new and corrected readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.decimals import difference
from skyledger.functions.parsing import parse_date, parse_decimal
from skyledger.operators.cleaning import clean_observations
from skyledger.operators.relational import (
    cast_like,
    last_per_key,
    with_row_number,
    upsert_by_key,
)
from skyledger.operators.rollup import YEAR_KEY, aggregate_totals
from skyledger.operators.sifting import split_by_bloom_filter
from skyledger.operators.summaries import rounded_mean, rounded_total
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.schemas import READING_KEY, TEXT
from skyledger.sources.scratch import checkpoint

# Sort order for updates to the same reading; the last one takes precedence.
UPDATE_ORDER = ("received_at", "update_id")


def get_latest_updates(feed: DataFrame) -> DataFrame:
    """Return the latest version of each reading in the feed."""
    return last_per_key(feed, READING_KEY, UPDATE_ORDER)


def apply_corrections(raw: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert ``latest_updates`` into typed or string ``raw``, replacing all rows of a matched key.

    String keys are parsed for comparison, so '30' matches the latitude 30.0. Unmatched rows keep
    their original strings. Only the rows that may have a correction are shuffled.
    """
    parsers = {"lat": parse_decimal, "lon": parse_decimal, "date": parse_date}

    def parse_key(key: str) -> Column:
        needs_parsing = key in parsers and raw.schema[key].dataType == TEXT
        return parsers[key](F.col(key)) if needs_parsing else F.col(key)

    join_keys = list(map(parse_key, READING_KEY))
    update_keys = latest_updates.select(
        *[F.col(key).alias(f"_corrected_{key}") for key in READING_KEY]
    )
    candidates, non_candidates = split_by_bloom_filter(raw, update_keys, join_keys)
    join_condition = [
        key == F.col(name) for key, name in zip(join_keys, update_keys.columns)
    ]
    unmatched = non_candidates.union(
        candidates.join(update_keys, join_condition, "left_anti")
    )
    return unmatched.union(cast_like(latest_updates, raw))


def observation_history(feed: DataFrame) -> DataFrame:
    """Return every version of each reading with its validity interval (SCD Type 2).

    Adjacent versions are self-joined on version number rather than read from a window over the
    reading key, so a frequently corrected reading is distributed across tasks without skew.
    """
    updates = feed.select(
        *UPDATE_ORDER, *READING_KEY, "temp_avg", "precipitation"
    ).distinct()
    versions = checkpoint(
        with_row_number(updates, READING_KEY, UPDATE_ORDER, "version_no")
    )
    version_key = [*READING_KEY, "version_no"]

    def shift_versions(offset: int, column: str, alias: str) -> DataFrame:
        version_no = (F.col("version_no") + offset).alias("version_no")
        return versions.select(*READING_KEY, version_no, F.col(column).alias(alias))

    return (
        versions.join(
            shift_versions(-1, "received_at", "valid_to"), version_key, "left"
        )
        .join(shift_versions(1, "temp_avg", "previous_temp"), version_key, "left")
        .select(
            "update_id",
            *READING_KEY,
            F.col("version_no").cast("int"),
            F.col("received_at").alias("valid_from"),
            "valid_to",
            "temp_avg",
            "precipitation",
            difference(F.col("temp_avg"), F.col("previous_temp")).alias("temp_change"),
        )
    )


def annual_results(raw: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Compute mean temperature and total precipitation of the clean rows per city and year."""
    yearly = aggregate_totals(
        clean_observations(raw, ranges), YEAR_KEY, "temp_sum", "precipitation_sum"
    )
    return yearly.select(
        *YEAR_KEY,
        rounded_mean("temp_sum").alias("avg_temp"),
        rounded_total("precipitation_sum").alias("precipitation"),
    )


def changed_results(
    stored_results: DataFrame,
    raw: DataFrame,
    feed: DataFrame,
    ranges: Ranges = VALID_RANGES,
) -> DataFrame:
    """Return old and new annual results and an ``outcome`` for each city and year in the feed.

    Only those years are recomputed. Cleaning runs after the upsert, so an invalid correction
    removes the reading that it replaces.
    """
    keys = list(YEAR_KEY)
    updates = checkpoint(get_latest_updates(feed).select(*raw.columns))
    affected_keys = updates.select(*keys).distinct()
    merged = upsert_by_key(
        raw.join(checkpoint(affected_keys), keys, "left_semi"), updates, READING_KEY
    )

    def nest_measures(results: DataFrame, alias: str) -> DataFrame:
        return results.select(*keys, F.struct("avg_temp", "precipitation").alias(alias))

    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(old.eqNullSafe(new), "unchanged")
        .when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        affected_keys.join(nest_measures(stored_results, "old"), keys, "left")
        .join(nest_measures(annual_results(merged, ranges), "new"), keys, "left")
        .select(
            *keys,
            old["avg_temp"].alias("old_avg_temp"),
            new["avg_temp"].alias("new_avg_temp"),
            old["precipitation"].alias("old_precipitation"),
            new["precipitation"].alias("new_precipitation"),
            outcome.alias("outcome"),
        )
    )
