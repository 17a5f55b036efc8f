"""Monthly climate normals and anomalies per city. Each operator takes clean observations."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.decimals import (
    difference,
    exact_sum,
    from_tenths,
    rounded_ratio,
    tenths,
)
from skyledger.operators.rollup import MONTH_KEY, aggregate_totals
from skyledger.operators.summaries import rounded_mean
from skyledger.schemas import DOUBLE, INT, LONG, TEXT, build_schema

CLIPPED_NORMALS_SCHEMA = build_schema(
    city=TEXT,
    month=INT,
    kept_rows=LONG,
    dropped_rows=LONG,
    normal_temp=DOUBLE,
    temp_stddev=DOUBLE,
)

_NORMAL_SOURCE_COLUMNS = {
    "normal_temp": "temp_avg",
    "normal_high": "temp_max",
    "normal_low": "temp_min",
    "normal_humidity": "humidity",
}


def monthly_normals(observations: DataFrame) -> DataFrame:
    """Compute mean temperatures, humidity and monthly precipitation per city and calendar month."""
    sums = [
        exact_sum(name).alias(name)
        for name in (*_NORMAL_SOURCE_COLUMNS.values(), "precipitation")
    ]
    means = [
        rounded_ratio(exact_sum(measure), F.sum("row_count")).alias(normal)
        for normal, measure in _NORMAL_SOURCE_COLUMNS.items()
    ]
    return (
        observations.groupBy(*MONTH_KEY)
        .agg(F.count("*").alias("row_count"), *sums)
        .groupBy("city", "month")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            *means,
            rounded_ratio(exact_sum("precipitation"), F.count("*")).alias(
                "normal_precipitation"
            ),
        )
    )


def monthly_temp_anomalies(observations: DataFrame) -> DataFrame:
    """Compare each month's rounded mean temperature with that calendar month's all-years mean."""
    month_window = Window.partitionBy("city", "month")
    pooled_sum = from_tenths(F.sum(tenths(F.col("temp_sum"))).over(month_window))
    return (
        aggregate_totals(observations, MONTH_KEY, "temp_sum")
        .withColumns(
            {
                "pooled_sum": pooled_sum,
                "pooled_rows": F.sum("row_count").over(month_window),
            }
        )
        .select(
            *MONTH_KEY,
            rounded_mean("temp_sum").alias("avg_temp"),
            rounded_ratio(F.col("pooled_sum"), F.col("pooled_rows")).alias(
                "normal_temp"
            ),
        )
        .withColumn("anomaly", difference(F.col("avg_temp"), F.col("normal_temp")))
    )


def _sigma_clip_histograms(batch: pa.RecordBatch, sigmas: float) -> pa.RecordBatch:
    """Sigma-clip all histograms in a batch together until an iteration finds no outliers.

    ``scaled_variance`` is n² times the variance, so the outlier test uses integer arithmetic.
    Equal values therefore have exactly zero variance, and a value exactly on the threshold is kept.
    """
    histograms = batch.column("histogram")
    values, counts = (field.to_numpy() for field in histograms.flatten().flatten())
    group_ids = histograms.value_parent_indices().to_numpy()
    offsets = np.searchsorted(group_ids, np.arange(len(batch)))
    numerator, denominator = (Fraction(str(sigmas)) ** 2).as_integer_ratio()
    inlier_counts = counts.copy()
    while True:
        n, total, sum_squares = (
            np.add.reduceat(inlier_counts * values**power, offsets)
            for power in range(3)
        )
        scaled_variance = (
            n.astype(object) * sum_squares.astype(object) - total.astype(object) ** 2
        )
        thresholds = np.array(
            [math.isqrt(limit) for limit in scaled_variance * numerator // denominator]
        )
        is_outlier = (
            np.abs(n[group_ids] * values - total[group_ids]) > thresholds[group_ids]
        )
        if not inlier_counts[is_outlier].any():
            break
        inlier_counts[is_outlier] = 0
    dropped_rows = np.add.reduceat(counts, offsets) - n
    stats = [
        n,
        dropped_rows,
        total / n / 10,
        np.sqrt(scaled_variance.astype(float)) / n / 10,
    ]
    return pa.record_batch(
        [batch["city"], batch["month"], *stats], CLIPPED_NORMALS_SCHEMA.names
    )


def clipped_normals(observations: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Compute monthly temperature normals after removing outliers by iterative sigma clipping.

    Clipping runs on each month's histogram in tenths of a degree, which has at most 1,051 bins for
    clean temperatures, so the observations are scanned once regardless of the iteration count.
    """
    if sigmas < 1:
        raise ValueError(
            "clipping inside one standard deviation could remove every value"
        )
    return (
        observations.groupBy(
            "city", "month", tenths(F.col("temp_avg")).cast("long").alias("value")
        )
        .count()
        .groupBy("city", "month")
        .agg(F.collect_list(F.struct("value", "count")).alias("histogram"))
        .mapInArrow(
            lambda batches: (
                _sigma_clip_histograms(batch, sigmas) for batch in batches
            ),
            CLIPPED_NORMALS_SCHEMA,
        )
    )
