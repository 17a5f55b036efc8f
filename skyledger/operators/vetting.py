"""Apply the data quality checks and assign a verdict to every raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.cleaning import clean_observations, is_clean
from skyledger.operators.coverage import repeated_readings
from skyledger.operators.sensor_checks import (
    SITE_KEY,
    implausibility_flags,
    neighbour_outliers,
    aggregate_site_days,
    stuck_sensor_runs,
)
from skyledger.operators.sifting import split_by_bloom_filter
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.schemas import OBSERVATION_COLUMNS, READING_KEY
from skyledger.sources.scratch import materialize

KEPT = "kept"
REJECTION_VERDICTS = (
    "out_of_range",
    "implausible",
    "stuck",
    "outlier",
    "conflict",
    "copy",
)


def _find_flagged_readings(clean_rows: DataFrame) -> DataFrame:
    """Return one row per site and date that is ``stuck``, has an outlier or has multiple rows.

    All rows for a site and date are compared with the same median, so the outliers are exactly
    those with a temperature at or below ``too_cold``, or at or above ``too_warm``.
    """
    has_duplicates = F.col("row_count") > 1
    candidate_days = materialize(
        aggregate_site_days(clean_rows).filter(F.col("repeats") | has_duplicates)
    )
    stuck_dates = F.explode(F.sequence(F.date_add("start_date", 1), "end_date")).alias(
        "date"
    )
    stuck_readings = stuck_sensor_runs(candidate_days).select(
        *SITE_KEY, stuck_dates, F.lit(True).alias("stuck")
    )
    temp = F.col("temp_avg")
    deviation = F.col("deviation")
    return (
        candidate_days.filter(has_duplicates)
        .select(*READING_KEY)
        .unionByName(stuck_readings, allowMissingColumns=True)
        .unionByName(neighbour_outliers(clean_rows), allowMissingColumns=True)
        .groupBy(*READING_KEY)
        .agg(
            F.bool_or("stuck").alias("stuck"),
            F.max(F.when(deviation < 0, temp)).alias("too_cold"),
            F.min(F.when(deviation > 0, temp)).alias("too_warm"),
        )
    )


def _apply_sensor_checks(rows: DataFrame, flagged_readings: DataFrame) -> DataFrame:
    """Set ``verdict`` on clean, plausible rows using the stuck-sensor and outlier checks."""
    temp = F.col("temp_avg")
    verdict = (
        F.when(F.col("stuck"), "stuck")
        .when((temp <= F.col("too_cold")) | (temp >= F.col("too_warm")), "outlier")
        .otherwise(KEPT)
    )
    return rows.join(flagged_readings, list(READING_KEY), "left").select(
        *OBSERVATION_COLUMNS, verdict.alias("verdict")
    )


def _apply_duplicate_checks(checked_rows: DataFrame) -> DataFrame:
    """Flag conflicting and exact duplicates among the rows whose ``verdict`` is still 'kept'."""
    verdict = F.col("verdict")
    # Materialize so that the row IDs that distinguish duplicates stay stable across retries.
    rows = materialize(checked_rows.withColumn("row", F.monotonically_increasing_id()))
    duplicates = repeated_readings(
        rows.filter(verdict == KEPT), F.min("row").alias("first")
    )
    duplicate_verdict = (
        F.when(verdict != KEPT, verdict)
        .when(F.col("version_count") > 1, "conflict")
        .when(F.col("row") > F.col("first"), "copy")
        .otherwise(KEPT)
    )
    return rows.join(materialize(duplicates), list(READING_KEY), "left").select(
        *OBSERVATION_COLUMNS, duplicate_verdict.alias("verdict")
    )


def validate_observations(raw: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Return every row, unchanged, with the first ``verdict`` that applies.

    In order: 'out_of_range' if cleaning removes the row, 'implausible', 'stuck' from the second
    day of a stuck-sensor run, and 'outlier' relative to its neighbours. If the remaining rows for
    a site and date differ, all get 'conflict'. Otherwise one is 'kept' and the rest get 'copy'.

    Each check scans all clean rows, but only candidates for rejection are materialized and fully
    validated. Reading the rejected rows does not rescan ``raw``; the kept rows take one scan.
    """
    raw = raw.select(*OBSERVATION_COLUMNS)
    verdict = F.col("verdict")
    flagged_readings = materialize(
        _find_flagged_readings(clean_observations(raw, ranges))
    )
    row_level_verdict = (
        F.when(~is_clean(raw, ranges), "out_of_range")
        .when(F.greatest(*implausibility_flags().values()), "implausible")
        .otherwise(KEPT)
    )
    candidates, valid_rows = split_by_bloom_filter(
        raw, flagged_readings.select(*READING_KEY), also=row_level_verdict != KEPT
    )
    candidates = materialize(candidates.withColumn("verdict", row_level_verdict))
    checked_rows = materialize(
        _apply_duplicate_checks(
            _apply_sensor_checks(candidates.filter(verdict == KEPT), flagged_readings)
        )
    )
    invalid_rows = candidates.filter(verdict != KEPT)
    return (
        valid_rows.withColumn("verdict", F.lit(KEPT))
        .union(invalid_rows)
        .union(checked_rows)
    )
