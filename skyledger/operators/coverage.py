"""Date coverage, gap and duplicate reports for raw observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import count_days
from skyledger.functions.decimals import difference
from skyledger.operators.cleaning import is_clean
from skyledger.operators.relational import with_global_aggregates
from skyledger.operators.rollup import YEAR_KEY
from skyledger.operators.sifting import split_by_bloom_filter
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.schemas import OBSERVATION_COLUMNS, READING_KEY
from skyledger.sources.scratch import checkpoint, materialize

# The first and last year requested from the weather service.
COLLECTED_YEARS = (2020, 2025)


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Summarize rows, distinct dates and date range per city, with table totals on every row."""
    yearly_stats = raw.groupBy(*YEAR_KEY).agg(
        F.count("*").alias("row_count"),
        count_days(F.col("date")).alias("day_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    city_stats = yearly_stats.groupBy("city").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("day_count").alias("day_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return with_global_aggregates(
        checkpoint(city_stats), total_rows=F.sum("row_count"), city_count=F.count("*")
    )


def station_completeness(
    stations: DataFrame,
    raw: DataFrame,
    year_range: tuple[int, int] = COLLECTED_YEARS,
    ranges: Ranges = VALID_RANGES,
) -> DataFrame:
    """Count reported and clean dates for every station and year, including those without data."""
    date = F.col("date")
    day_counts = (
        raw.filter(F.col("year").between(*year_range))
        .withColumn("is_clean", is_clean(raw, ranges))
        .groupBy(*YEAR_KEY)
        .agg(
            count_days(date).alias("raw_days"),
            count_days(F.when(F.col("is_clean"), date)).alias("clean_days"),
        )
    )
    expected = stations.select(
        "city", F.explode(F.sequence(*map(F.lit, year_range))).alias("year")
    )
    return (
        expected.join(day_counts, list(YEAR_KEY), "left")
        .select(
            *YEAR_KEY,
            F.dayofyear(F.make_date("year", F.lit(12), F.lit(31))).alias(
                "expected_days"
            ),
            F.zeroifnull("raw_days").alias("raw_days"),
            F.zeroifnull("clean_days").alias("clean_days"),
        )
        .withColumn("completeness", F.col("clean_days") / F.col("expected_days"))
    )


def coverage_gaps(raw: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Find each city's gaps between dates that have a clean row.

    ``rejected_days`` counts the dates in a gap that were reported but failed validation.
    """
    city_window = Window.partitionBy("city").orderBy("date")
    previous_date = F.lag("date").over(city_window)
    rejected_days = F.col("position") - F.lag("position").over(city_window) - 1
    return (
        raw.groupBy("city", "date")
        .agg(F.bool_or(is_clean(raw, ranges)).alias("has_clean_row"))
        .withColumn("position", F.row_number().over(city_window))
        .filter("has_clean_row")
        .select(
            "city",
            F.date_add(previous_date, 1).alias("gap_start"),
            F.date_sub("date", 1).alias("gap_end"),
            (F.datediff("date", previous_date) - 1).alias("gap_days"),
            rejected_days.alias("rejected_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def repeated_readings(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``row_count``, ``version_count`` and ``aggregates`` for each duplicate reading key.

    Rows are counted by key first, so full rows are compared only for duplicate keys.
    """
    keys = list(READING_KEY)
    counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"), *aggregates)
    duplicates = materialize(counts.filter(F.col("row_count") > 1))
    candidates, _ = split_by_bloom_filter(df, duplicates.select(*keys))
    versions = (
        candidates.join(duplicates, keys, "left_semi")
        .select(*OBSERVATION_COLUMNS)
        .distinct()
    )
    return duplicates.join(
        versions.groupBy(*keys).agg(F.count("*").alias("version_count")), keys
    )


def duplicate_days(raw: DataFrame) -> DataFrame:
    """Find readings that occur more than once. A ``version_count`` of 1 means exact duplicates."""
    temp_spread = difference(F.max("temp_avg"), F.min("temp_avg")).alias("temp_spread")
    duplicates = repeated_readings(raw, temp_spread)
    return duplicates.select(*READING_KEY, "row_count", "version_count", "temp_spread")
