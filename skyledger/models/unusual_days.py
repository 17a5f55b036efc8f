"""Outlier scores for readings whose measures are individually valid but jointly anomalous.

A typically sized city is shuffled once and scored in a single task. Other cities get the same
scores by joining aggregates back to their rows, which distributes the work across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from skyledger.functions.decimals import exact_mean
from skyledger.models.regression import clamp
from skyledger.operators.relational import alias_columns
from skyledger.operators.sifting import split_by_bloom_filter
from skyledger.schemas import DOUBLE, MEASURES, READING_KEY, TEXT, build_schema
from skyledger.sizing import limit_task_size, estimate_partition_count
from skyledger.sources.scratch import run_with_row_count, materialize

# Minimum standard deviation of each measure, so that a short or constant history does not turn
# every small change into an outlier. Precipitation is on a logarithmic scale.
NOISE_FLOORS = {
    "temp_jump": 0.7,
    "temp_avg": 1.0,
    "temp_max": 0.5,
    "temp_min": 0.5,
    "humidity": 3.0,
    "precipitation": 0.5,
    "wind_speed": 1.0,
    "pressure": 1.0,
}
# With eight measures, one in 10,000 normally distributed readings scores above this threshold.
SUSPECT_SCORE = 5.64
# Per-measure z-score threshold, since the overall score dilutes a fault in a single measure.
SUSPECT_SURPRISE = 4.5
# A jump is measured against the site's readings up to this many days before and after.
_NEARBY_DAYS = 3
# Non-zero so that a month containing only suspect rows still has a climatology.
_SUSPECT_WEIGHT = 1e-6
# Upper bounds used when fitting the climatology, for measures that cleaning does not validate.
_CLAMP_LIMITS = {"temp_max": 15, "temp_min": 15, "wind_speed": 30}
# Maximum rows for a city to be scored in a single task, about ninety years of data for one site.
_CITY_ROWS = 1 << 15

_KEY_COLUMNS = ["city", "date", "lat", "lon"]
_SCORES_SCHEMA = build_schema(score=DOUBLE, main_measure=TEXT, is_suspect=BooleanType())
_GROUP_KEYS = ["city", "month"]
_INDICES = range(len(NOISE_FLOORS))
_PAIRS = [(i, j) for i in _INDICES for j in range(i + 1)]
_MEAN_COLUMNS = [f"mean_{i}" for i in _INDICES]
# One column per entry of a matrix's lower triangle.
_MATRIX_COLUMNS = [f"entry_{i}_{j}" for i, j in _PAIRS]


def _with_temp_jump(observations: DataFrame) -> DataFrame:
    """Add ``temp_jump``: the temperature's deviation from the site's previous and next readings.

    The deviation from their mean is capped at twice the distance to the closer value, so that
    days adjacent to a spike are not flagged as spikes themselves.
    """
    site_window = Window.partitionBy("city", "lat", "lon").orderBy("date")
    gaps = [
        F.abs(F.datediff("date", shift("date").over(site_window)))
        for shift in (F.lag, F.lead)
    ]
    adjacent_temps = F.array(
        F.lag("temp").over(site_window), F.lead("temp").over(site_window)
    )
    has_nearby_days = (gaps[0] <= _NEARBY_DAYS) & (gaps[1] <= _NEARBY_DAYS)
    daily_df = observations.groupBy(*READING_KEY).agg(
        exact_mean("temp_avg").alias("temp")
    )
    daily_df = daily_df.select(
        *READING_KEY, F.when(has_nearby_days, adjacent_temps).alias("around")
    )

    temp = F.col("temp_avg")
    low = F.array_min("around")
    high = F.array_max("around")
    max_jump = 2 * F.greatest(temp - high, low - temp, F.lit(0.0))
    jump = F.least(F.greatest(temp - (low + high) / 2, -max_jump), max_jump)
    return observations.join(materialize(daily_df), list(READING_KEY)).select(
        *READING_KEY, "month", *MEASURES, jump.alias("temp_jump")
    )


def _measures() -> dict[str, Column]:
    """Return the measure expressions used for scoring.

    The high and low are relative to the daily mean. Pressure is relative to 1,000 hPa to keep
    sums small.
    """
    return {
        "temp_jump": F.col("temp_jump"),
        "temp_avg": F.col("temp_avg"),
        "temp_max": F.col("temp_max") - F.col("temp_avg"),
        "temp_min": F.col("temp_avg") - F.col("temp_min"),
        "humidity": F.col("humidity"),
        "precipitation": F.log1p("precipitation"),
        "wind_speed": F.col("wind_speed"),
        "pressure": F.col("pressure") - 1000,
    }


def _inverse_cholesky_factors(
    mean: np.ndarray, second_moments: np.ndarray
) -> np.ndarray:
    """Compute each group's whitening matrix from its means and second moments."""
    variance_floor = np.diag(np.square(list(NOISE_FLOORS.values())))
    covariance = second_moments - mean[:, :, None] * mean[:, None, :] + variance_floor
    return np.linalg.inv(np.linalg.cholesky(covariance))


def _compute_whitening_matrices(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Replace each group's second moments with the inverse Cholesky factor of its covariance."""
    row, column = np.transpose(_PAIRS)
    for batch in batches:
        second_moments = np.empty((len(batch), len(_INDICES), len(_INDICES)))
        second_moments[:, row, column] = second_moments[:, column, row] = batch[
            _MATRIX_COLUMNS
        ]
        factors = _inverse_cholesky_factors(
            batch[_MEAN_COLUMNS].to_numpy(), second_moments
        )
        yield batch.assign(**dict(zip(_MATRIX_COLUMNS, factors[:, row, column].T)))


def _fit_climatology(observations: DataFrame) -> DataFrame:
    """Compute the measure means and whitening matrix for each city and calendar month.

    Cleaning does not validate highs, lows or wind, so they are clamped here. Otherwise a single
    sentinel value would inflate the variance enough to mask the month's other outliers.
    """

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    measures = _measures()
    for name, limit in _CLAMP_LIMITS.items():
        measures[name] = clamp(measures[name], 0, limit)
    values = [F.col(name) for name in measures]
    moments = (
        observations.select(*_GROUP_KEYS, "weight", *alias_columns(measures))
        .groupBy(*_GROUP_KEYS)
        .agg(
            *[
                weighted_mean(value).alias(name)
                for name, value in zip(_MEAN_COLUMNS, values)
            ],
            *[
                weighted_mean(values[i] * values[j]).alias(name)
                for name, (i, j) in zip(_MATRIX_COLUMNS, _PAIRS)
            ],
        )
    )
    return moments.mapInPandas(_compute_whitening_matrices, moments.schema)


def _score_rows(
    rows: DataFrame, weighted_df: DataFrame, suspect_score: float
) -> DataFrame:
    """Score ``rows`` against the climatology fitted to ``weighted_df``."""
    measures = list(_measures().values())
    deviations = {
        f"offset_{i}": measures[i] - F.col(_MEAN_COLUMNS[i]) for i in _INDICES
    }
    z_scores = {
        f"surprise_{i}": sum(
            F.col(f"entry_{i}_{j}") * F.col(f"offset_{j}") for j in range(i + 1)
        )
        for i in _INDICES
    }
    squares = [F.col(name) * F.col(name) for name in z_scores]
    max_position = F.array_position(F.array(*squares), F.greatest(*squares)).cast("int")
    score = F.rint(F.sqrt(sum(squares)) * 1e4) / 1e4
    is_suspect = (score > suspect_score) | (F.greatest(*squares) > SUSPECT_SURPRISE**2)
    return (
        rows.join(materialize(_fit_climatology(weighted_df)), _GROUP_KEYS)
        .withColumns(deviations)
        .withColumns(z_scores)
        .select(
            *rows.columns,
            score.alias("score"),
            F.element_at(F.lit(list(NOISE_FLOORS)), max_position).alias("main_measure"),
            is_suspect.alias("is_suspect"),
        )
    )


def _score_by_joins(observations: DataFrame, suspect_score: float) -> DataFrame:
    """Score cities of any size using joins. Rows may have null keys or measures."""
    rows = materialize(_with_temp_jump(observations))
    initial_scores = _score_rows(
        rows, rows.withColumn("weight", F.lit(1.0)), suspect_score
    )
    weight = F.when(F.col("is_suspect"), _SUSPECT_WEIGHT).otherwise(1.0)
    final_scores = _score_rows(
        rows, initial_scores.withColumn("weight", weight), suspect_score
    )
    return final_scores.select(*_KEY_COLUMNS, *_SCORES_SCHEMA.names)


def _city_jumps(rows: pa.Table) -> np.ndarray:
    """Compute the same jumps as ``_with_temp_jump`` for one city's rows, sorted by site and date."""
    lat, lon, temp = (rows[name].to_numpy() for name in ("lat", "lon", "temp_avg"))
    day = rows["date"].to_numpy().astype(int)
    is_new_site = np.r_[True, (np.diff(lat) != 0) | (np.diff(lon) != 0)]
    is_new_day = is_new_site | np.r_[True, np.diff(day) != 0]
    reading_index = np.cumsum(is_new_day) - 1
    means = np.bincount(reading_index, temp) / np.bincount(reading_index)
    has_previous = (
        ~is_new_site[is_new_day]
        & np.r_[False, np.diff(day[is_new_day]) <= _NEARBY_DAYS]
    )
    previous_temp = np.roll(means, 1)[reading_index]
    next_temp = np.roll(means, -1)[reading_index]
    low = np.minimum(previous_temp, next_temp)
    high = np.maximum(previous_temp, next_temp)
    max_jump = 2 * np.maximum(np.maximum(temp - high, low - temp), 0)
    has_nearby_days = (has_previous & np.roll(has_previous, -1))[reading_index]
    return np.where(
        has_nearby_days, np.clip(temp - (low + high) / 2, -max_jump, max_jump), 0.0
    )


def _score_city(suspect_score: float, rows: pa.Table) -> pa.Table:
    """Run both fitting passes and score one city, given all its rows with ``_measures`` applied."""
    names = list(NOISE_FLOORS)
    rows = rows.sort_by(
        [(name, "ascending") for name in ("lat", "lon", "date", *names[1:])]
    )
    values = np.column_stack(
        [_city_jumps(rows), *(rows[name].to_numpy() for name in names[1:])]
    )
    bounds = [
        (0, _CLAMP_LIMITS[name]) if name in _CLAMP_LIMITS else (-np.inf, np.inf)
        for name in names
    ]
    clamped = np.clip(values, *np.transpose(bounds))
    months = rows["month"].to_numpy()
    groups = [np.flatnonzero(months == month) for month in np.unique(months)]
    z_scores = np.empty_like(values)
    is_suspect = np.zeros(len(values), bool)
    for _ in range(2):
        weights = np.where(is_suspect, _SUSPECT_WEIGHT, 1.0)
        samples = [(clamped[group], weights[group]) for group in groups]
        means = np.array([w @ x / w.sum() for x, w in samples])
        second_moments = np.array([(x.T * w) @ x / w.sum() for x, w in samples])
        for group, mean, factor in zip(
            groups, means, np.tril(_inverse_cholesky_factors(means, second_moments))
        ):
            z_scores[group] = (values[group] - mean) @ factor.T
        squares = z_scores**2
        score = np.rint(np.sqrt(squares.sum(axis=1)) * 1e4) / 1e4
        is_suspect = (score > suspect_score) | (
            squares.max(axis=1) > SUSPECT_SURPRISE**2
        )
    scores = [score, pa.array(names).take(squares.argmax(axis=1)), is_suspect]
    return pa.table(
        [*rows.select(_KEY_COLUMNS).columns, *scores],
        [*_KEY_COLUMNS, *_SCORES_SCHEMA.names],
    )


def _score_by_city(
    observations: DataFrame, num_partitions: int, suspect_score: float
) -> DataFrame:
    """Score each typically sized city in one task. Keys and measures must be non-null and finite."""
    measures = {name: value for name, value in _measures().items() if name in MEASURES}
    schema = build_schema(observations.select(*_KEY_COLUMNS).schema, _SCORES_SCHEMA)
    return (
        observations.select(*_KEY_COLUMNS, "month", *MEASURES)
        .repartition(num_partitions, "city")
        .withColumns(measures)
        .groupBy("city")
        .applyInArrow(lambda rows: _score_city(suspect_score, rows), schema)
    )


def _cities_requiring_joins(observations: DataFrame) -> DataFrame:
    """Return cities that are too large for ``_score_by_city`` or have null or non-finite values."""
    abs_sum = F.abs(F.unix_date("date")) + sum(
        map(F.abs, ("lat", "lon", "month", *MEASURES))
    )
    is_finite = F.coalesce(abs_sum < 1e100, F.lit(False))
    is_eligible = (F.count("*") <= _CITY_ROWS) & F.bool_and(is_finite)
    return (
        observations.groupBy("city")
        .agg(is_eligible.alias("fits"))
        .where("NOT fits")
        .select("city")
    )


def unusual_day_scores(
    observations: DataFrame, suspect_score: float = SUSPECT_SCORE
) -> DataFrame:
    """Score every clean row by its Mahalanobis distance from its city's monthly climatology.

    The distance combines the z-score of each measure, conditional on those listed before it.
    ``main_measure`` has the largest absolute z-score and should be checked first. The climatology
    is refitted with the first pass's suspect rows downweighted, so outliers cannot mask each other.
    """
    rows = observations.where(F.col("city").isNotNull())
    num_partitions = estimate_partition_count(observations)
    fallback_cities, fallback_count = run_with_row_count(
        materialize, _cities_requiring_joins(rows)
    )
    if not fallback_count:
        return _score_by_city(rows, num_partitions, suspect_score)
    candidates_df, unmatched_df = split_by_bloom_filter(rows, fallback_cities)
    regular_df = unmatched_df.unionByName(
        candidates_df.join(fallback_cities, "city", "left_anti")
    )
    with limit_task_size(rows):
        fallback_scores = _score_by_joins(
            candidates_df.join(fallback_cities, "city", "left_semi"), suspect_score
        )
    return _score_by_city(regular_df, num_partitions, suspect_score).union(
        fallback_scores
    )
