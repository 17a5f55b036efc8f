"""Imputation of missing humidity values and unknown weather labels.

Rows dated the 15th of a month are held out of training and returned with both their predicted and
actual values, so accuracy can be evaluated on every run.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.decimals import exact_mean, tenths
from skyledger.functions.weather import UNKNOWN_WEATHER
from skyledger.models.regression import clamp, fit_linear
from skyledger.operators.cleaning import clean_observations, is_clean
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.sources.scratch import checkpoint, materialize

HELD_OUT_DAY = 15

# Row count at which a city-month's mean residual is shrunk by half.
_SHRINKAGE_ROWS = 5

# Bin edges are learnt from a histogram of integer tenths up to this magnitude, with hashed labels.
_HISTOGRAM_TENTHS = 2000
_LABEL_GROUPS = 256
_BITS_PER_BIN = 4


def _is_held_out() -> Column:
    return F.dayofmonth("date") == HELD_OUT_DAY


def _diurnal_range() -> Column:
    return clamp(F.abs(F.col("temp_max") - F.col("temp_min")), 0, 25)


def impute_humidity(raw: DataFrame, ranges: Ranges = VALID_RANGES) -> DataFrame:
    """Estimate humidity for held-out rows and for otherwise valid rows where it is null.

    The estimate is a network-wide regression on precipitation, temperature and diurnal range,
    corrected by its mean residual for the city and calendar month.
    """
    features = {
        "is_wet": (F.col("precipitation") > 0).cast("double"),
        "log_rain": F.log1p(F.greatest("precipitation", F.lit(0.0))),
        "swing": _diurnal_range(),
        "temp": F.col("temp_avg"),
    }
    other_ranges = {
        name: bounds for name, bounds in ranges.items() if name != "humidity"
    }
    features_df = clean_observations(raw, other_ranges).withColumns(features)
    training_df = features_df.where(is_clean(raw, ranges) & ~_is_held_out())
    inference_df = features_df.where(
        F.col("humidity").isNull() | (is_clean(raw, ranges) & _is_held_out())
    )

    global_estimate = fit_linear(training_df, list(features), F.col("humidity"))
    shrinkage_factor = F.count("*") / (F.count("*") + _SHRINKAGE_ROWS)
    corrections = (
        training_df.withColumn("error", F.col("humidity") - global_estimate)
        .groupBy("city", "month")
        .agg((exact_mean("error") * shrinkage_factor).alias("correction"))
    )
    estimate = clamp(global_estimate + F.coalesce("correction", F.lit(0.0)), 0, 100)
    return inference_df.join(
        materialize(corrections), ["city", "month"], "left"
    ).select(
        "city",
        "date",
        "lat",
        "lon",
        "temp_avg",
        "humidity",
        estimate.alias("humidity_estimate"),
    )


def _find_bin_edges(counts: pd.DataFrame, num_bins: int) -> list[float]:
    """Find bin edges by greedily splitting a value-by-label histogram on information gain."""
    cumulative = np.vstack([np.zeros(counts.shape[1]), counts.cumsum()])

    def weighted_entropy(label_counts: np.ndarray) -> np.ndarray:
        proportions = label_counts.clip(min=1) / label_counts.sum(
            axis=1, keepdims=True
        ).clip(min=1)
        return -(label_counts * np.log(proportions)).sum(axis=1)

    splits = np.array([0, len(counts)])
    positions = np.arange(len(counts))
    for _ in range(min(num_bins, len(counts)) - 1):
        right = np.searchsorted(splits, positions, "right")
        low = cumulative[splits[right - 1]]
        mid = cumulative[positions]
        high = cumulative[splits[right]]
        gain = (
            weighted_entropy(high - low)
            - weighted_entropy(mid - low)
            - weighted_entropy(high - mid)
        )
        splits = np.union1d(splits, gain.argmax())
    return counts.index[splits[1:-1]].tolist()


def _fit_bins(
    training_df: DataFrame, measures: Sequence[tuple[Column, int]]
) -> list[Column]:
    """Fit bin edges and return a bin index expression for each (measure, bin count) pair."""
    values = [
        clamp(tenths(value), -_HISTOGRAM_TENTHS, _HISTOGRAM_TENTHS)
        for value, _ in measures
    ]
    label = F.pmod(F.xxhash64("weather"), F.lit(_LABEL_GROUPS)).alias("label")
    exploded_df = training_df.select(
        label, F.posexplode(F.array(*values)).alias("measure", "value")
    )
    histogram = exploded_df.groupBy(*exploded_df.columns).count().toArrow().to_pandas()
    bins = []
    for index, (value, (_, num_bins)) in enumerate(zip(values, measures)):
        measure_histogram = histogram[histogram["measure"] == index]
        label_counts = measure_histogram.pivot(
            index="value", columns="label", values="count"
        ).fillna(0)
        edges = _find_bin_edges(label_counts, num_bins)
        bins.append(sum(((value >= edge).cast("int") for edge in edges), F.lit(0)))
    return bins


def infer_unknown_weather(observations: DataFrame, min_rows: int = 20) -> DataFrame:
    """Predict weather for unknown and held-out clean rows as the most frequent label in their bins.

    Days are binned by precipitation, temperature, humidity and diurnal range, with edges learnt
    from the training rows. If fewer than ``min_rows`` training days match, the model backs off by
    dropping features one at a time, last first. The model has one row per combination of bins,
    under 5,000 regardless of input size, and is broadcast.
    """
    needs_prediction = (F.col("weather") == UNKNOWN_WEATHER) | _is_held_out()
    rain, temp, humidity = map(F.col, ("precipitation", "temp_avg", "humidity"))
    bins = _fit_bins(
        observations.where(~needs_prediction),
        [(rain, 12), (temp, 6), (humidity, 8), (_diurnal_range(), 6)],
    )
    # Pack the bin indices after a leading 1 bit, so each right shift drops the last feature.
    bin_key = reduce(
        lambda acc, bin_index: F.shiftleft(acc, _BITS_PER_BIN) + bin_index,
        bins,
        F.lit(1),
    )
    backoff_keys = [
        F.shiftright("code", _BITS_PER_BIN * n) for n in range(len(bins) + 1)
    ]
    binned_df = observations.withColumn("code", bin_key)

    most_frequent_label = F.max_by("weather", F.struct("days", "weather"))
    model = checkpoint(
        binned_df.where(~needs_prediction)
        .groupBy("code", "weather")
        .count()
        .withColumn("alike", F.explode(F.array(*backoff_keys)))
        .groupBy("alike", "weather")
        .agg(F.sum("count").alias("days"))
        .groupBy("alike")
        .agg(most_frequent_label.alias("label"), F.sum("days").alias("days"))
        .where((F.col("days") >= min_rows) | (F.col("alike") == 1))
        .drop("days")
    )

    inference_df = binned_df.where(needs_prediction).withColumn(
        "predicted_weather", F.lit(None).cast("string")
    )
    for join_key in backoff_keys:
        inference_df = (
            inference_df.withColumn("alike", join_key)
            .join(F.broadcast(model), "alike", "left")
            .withColumn("predicted_weather", F.coalesce("predicted_weather", "label"))
            .drop("label")
        )
    return inference_df.select(
        "city",
        "date",
        "lat",
        "lon",
        "temp_avg",
        "precipitation",
        "weather",
        "predicted_weather",
    )
