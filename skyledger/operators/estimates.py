"""Sketches and samples of clean observations for approximate queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import month_label
from skyledger.operators.relational import top_n_per_group
from skyledger.operators.rollup import YEAR_KEY
from skyledger.operators.spells import explode_extreme_kinds
from skyledger.rules import DEFAULT_EXTREME_THRESHOLDS, ExtremeThresholds

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
PERCENTILE_MEASURES = ("temp_avg", "precipitation", "wind_speed")
SAMPLE_COLUMNS = (*YEAR_KEY, "date", "temp_avg", "precipitation")


def approx_percentiles_by_measure(
    observations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate percentiles per city and measure, each within ``1 / accuracy`` of its true rank."""
    per_city = observations.groupBy("city").agg(
        F.count("*").alias("row_count"),
        *[
            F.percentile_approx(name, list(PERCENTILES.values()), accuracy).alias(name)
            for name in PERCENTILE_MEASURES
        ],
    )
    by_measure = per_city.unpivot(
        ["city", "row_count"], PERCENTILE_MEASURES, "measure", "found"
    )
    columns = [
        F.col("found")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return by_measure.select("city", "measure", "row_count", *columns)


def approx_affected_cities(
    observations: DataFrame,
    thresholds: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
    lg_nom_entries: int = 14,
) -> DataFrame:
    """Count extreme-weather rows and estimate their distinct cities per month, year and overall.

    Yearly and overall estimates merge the monthly theta sketches. With the default size they are
    exact up to 16,384 cities and have a standard error of 0.8% above that, regardless of row order.
    """
    merged_sketch = F.theta_union_agg("cities", lg_nom_entries)
    periods = F.array(
        month_label(F.col("year"), F.col("month")),
        F.col("year").cast("string"),
        F.lit("all"),
    )
    return (
        explode_extreme_kinds(observations, thresholds)
        .groupBy("kind", "year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("city"), lg_nom_entries).alias("cities"),
        )
        .withColumn("period", F.explode(periods))
        .groupBy("kind", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.theta_sketch_estimate(merged_sketch).alias("city_estimate"),
        )
    )


def stratified_day_sample(
    observations: DataFrame,
    sample_size: int = 30,
    seed: int = 0,
    row_key: Column | None = None,
) -> DataFrame:
    """Sample up to ``sample_size`` rows per city-year, with weights that sum to its row count.

    Rows are hashed during the scan and the lowest hashes are selected, so each task emits at most
    ``sample_size`` rows per group. ``row_key`` gives duplicate rows distinct hashes. It defaults to
    the Parquet file name and row index, which do not depend on how files are split among tasks.
    """
    if row_key is None:
        row_key = F.struct("_metadata.file_name", "_metadata.row_index")
    row_hash = F.xxhash64(F.lit(seed), *SAMPLE_COLUMNS, row_key).alias("ticket")
    hashed = observations.select(*SAMPLE_COLUMNS, row_hash)
    weights = observations.groupBy(*YEAR_KEY).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(sample_size))).alias("weight")
    )
    sampled = top_n_per_group(
        hashed, YEAR_KEY, ["ticket", "date", "temp_avg", "precipitation"], sample_size
    )
    return sampled.join(weights, list(YEAR_KEY)).select(*SAMPLE_COLUMNS, "weight")
