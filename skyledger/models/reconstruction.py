"""Imputation of daily temperatures across outages of any length, using the rest of the network.

Each estimate is the sum of the city's seasonal curve, its nearest stations' anomaly for that day,
and the mean residual of those two terms over the surrounding weeks. The residual term absorbs
persistent level shifts at the city or its neighbours.

A city's series has at most one entry per date, so it is small enough to join as a single row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from skyledger.functions.dates import DAYS_PER_YEAR, MONTHS
from skyledger.functions.decimals import exact_sum
from skyledger.operators.daily import city_series
from skyledger.schemas import DATE, DOUBLE, INT, TEXT, build_schema
from skyledger.sizing import estimate_partition_count
from skyledger.sources.scratch import materialize
from skyledger.spatial.neighbours import nearest_stations

TEST_YEAR = 2025

# Neighbours are weighted by 1 / (distance + _NEAR_KM)^2. A zero-anomaly prior with weight
# 1 / _FAR_KM^2 reduces the influence of distant neighbours.
_NEAR_KM, _FAR_KM = 100.0, 1000.0
_ERROR_DAYS = 60
# Number of known days around a date at which their mean residual is shrunk by half.
_SHRINKAGE_DAYS = 10
# Regularisation that keeps the seasonal curve stable for short series.
_RIDGE_PENALTY = 0.002

# ``temps`` and ``actual_temps`` have one entry per date starting at ``first_day``, with NaN for
# missing values. ``curve`` holds the intercept and the annual cosine and sine coefficients.
_SERIES_SCHEMA = build_schema(
    city=TEXT,
    first_day=INT,
    temps=ArrayType(DOUBLE),
    actual_temps=ArrayType(DOUBLE),
    curve=ArrayType(DOUBLE),
    known_days=INT,
    temp_sum=DOUBLE,
)
_ESTIMATES_SCHEMA = build_schema(
    city=TEXT, date=DATE, actual_temp=DOUBLE, estimated_temp=DOUBLE
)


def _harmonics(first_day: int, length: int) -> np.ndarray:
    """Return the day-of-year cosine and sine terms for consecutive dates."""
    dates = (first_day + np.arange(length)).astype("datetime64[D]")
    angle = (
        ((dates - dates.astype("datetime64[Y]")).astype(int) + 1)
        * 2
        * np.pi
        / DAYS_PER_YEAR
    )
    return np.array([np.cos(angle), np.sin(angle)])


def _fit_curve(harmonics: np.ndarray, temps: np.ndarray) -> list[float]:
    """Fit an annual harmonic to the known temperatures by ridge regression."""
    harmonic_means = harmonics.mean(axis=1)
    mean_temp = temps.mean()
    centred = harmonics - harmonic_means[:, None]
    moments = centred @ centred.T / len(temps) + _RIDGE_PENALTY * np.eye(2)
    coefficients = np.linalg.solve(moments, centred @ (temps - mean_temp) / len(temps))
    return [mean_temp - coefficients @ harmonic_means, *coefficients]


def _build_station_series(
    observations: DataFrame, stations: DataFrame, test_year: int
) -> DataFrame:
    """Return one row per station with its known and held-out temperatures and seasonal curve."""
    schema = to_arrow_schema(_SERIES_SCHEMA)

    def build_series_row(key: tuple, rows: pa.Table) -> pa.Table:
        test_month = np.datetime64(f"{test_year:04}-01") + rows.num_rows % len(MONTHS)
        rows = rows.filter(rows["day"].is_valid())
        if not rows.num_rows:
            return schema.empty_table()
        days = rows["day"].to_numpy()
        first_day = int(days.min())
        day_range = np.arange(days.min(), days.max() + 1)
        reported = np.full(len(day_range), np.nan)
        reported[days - first_day] = rows["temp"].to_numpy()
        is_held_out = (
            day_range.astype("datetime64[D]").astype("datetime64[M]") == test_month
        )
        is_known = ~is_held_out & ~np.isnan(reported)
        known_temps = reported[is_known]
        harmonics = _harmonics(first_day, len(day_range))[:, is_known]
        series = {
            "city": key[0].as_py(),
            "first_day": first_day,
            "temps": np.where(is_known, reported, np.nan),
            "actual_temps": np.where(is_held_out, reported, np.nan),
            "curve": _fit_curve(harmonics, known_temps) if len(known_temps) else None,
            "known_days": len(known_temps),
            "temp_sum": known_temps.sum(),
        }
        return pa.Table.from_pylist([series], schema)

    reports = observations.withColumn(
        "reports", F.col("temp_avg").isNotNull().cast("long")
    )
    temp = F.try_divide("temp_avg", "reports")
    return (
        city_series(reports, temp_avg=exact_sum, reports=F.sum)
        .select("city", F.unix_date("date").alias("day"), temp.alias("temp"))
        .groupBy("city")
        .applyInArrow(build_series_row, _SERIES_SCHEMA)
        .join(stations, "city", "left_semi")
    )


def _field_to_numpy(series: pa.StructScalar, name: str) -> np.ndarray:
    return series[name].values.to_numpy()


def _evaluate_curve(series: pa.StructScalar, harmonics: np.ndarray) -> np.ndarray:
    curve = _field_to_numpy(series, "curve")
    return curve[0] + curve[1:] @ harmonics


def _weighted_neighbour_anomaly(
    neighbours: list[pa.StructScalar], days: np.ndarray, harmonics: np.ndarray
) -> np.ndarray:
    """Return the inverse-distance-weighted anomaly of the neighbours reporting on each date."""
    weighted_sum = np.zeros(len(days))
    total_weight = np.zeros(len(days))
    for neighbour in neighbours:
        temps = _field_to_numpy(neighbour, "temps")
        indices = days - neighbour["first_day"].as_py()
        anomaly = temps.take(indices, mode="clip") - _evaluate_curve(
            neighbour, harmonics
        )
        has_reading = (indices >= 0) & (indices < len(temps)) & ~np.isnan(anomaly)
        weight = (neighbour["distance_km"].as_py() + _NEAR_KM) ** -2
        weighted_sum[has_reading] += weight * anomaly[has_reading]
        total_weight[has_reading] += weight
    return weighted_sum / (total_weight + _FAR_KM**-2)


def _centred_sums(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum ``values`` over a window extending ``_ERROR_DAYS`` either side of each index."""
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    end_sums = prefix_sums.take(indices + _ERROR_DAYS + 1, mode="clip")
    return end_sums - prefix_sums.take(indices - _ERROR_DAYS, mode="clip")


def _impute_city_gaps(group: pa.Table) -> pa.Table:
    """Impute gaps in a city's series (the row with a null ``place``) from its neighbours."""
    *neighbours, target = group.sort_by("place").to_struct_array()
    temps = _field_to_numpy(target, "temps")
    first_day = target["first_day"].as_py()
    days = first_day + np.arange(len(temps))
    harmonics = _harmonics(first_day, len(temps))
    baseline = (
        _evaluate_curve(target, harmonics)
        if target["curve"].is_valid
        else target["overall"].as_py()
    )
    estimate = baseline + _weighted_neighbour_anomaly(neighbours, days, harmonics)
    gaps = np.flatnonzero(np.isnan(temps))
    residual_sums = _centred_sums(np.nan_to_num(temps - estimate), gaps)
    known_days = _centred_sums(~np.isnan(temps), gaps)
    columns = [
        pa.repeat(target["city"], len(gaps)),
        pa.array(days[gaps].astype("datetime64[D]")),
        pa.array(_field_to_numpy(target, "actual_temps")[gaps], from_pandas=True),
        pa.array(estimate[gaps] + residual_sums / (known_days + _SHRINKAGE_DAYS)),
    ]
    return pa.table(columns, _ESTIMATES_SCHEMA.names)


def reconstruct_daily_temps(
    observations: DataFrame,
    stations: DataFrame,
    neighbours: int = 8,
    test_year: int = TEST_YEAR,
) -> DataFrame:
    """Return an ``estimated_temp`` for each missing temperature within a station's date range.

    One month of ``test_year`` per city, chosen by its number of dates, is held out of all fitting.
    Those dates are also returned, with their ``actual_temp``, so accuracy can be evaluated on every
    run. A city with only held-out dates uses the mean of all known temperatures as its baseline,
    or zero if there are none.
    """
    num_partitions = estimate_partition_count(observations)
    series = materialize(_build_station_series(observations, stations, test_year))
    global_mean = series.agg(
        F.zeroifnull(F.try_divide(F.sum("temp_sum"), F.sum("known_days")))
    )
    fitted_series = series.where(F.col("known_days") > 0)
    pairs = materialize(
        nearest_stations(
            stations.join(fitted_series.select("city"), "city"), neighbours
        )
    )
    neighbour_series = fitted_series.select(
        F.col("city").alias("neighbour"), "first_day", "temps", "curve"
    )
    return (
        series.withColumn("overall", global_mean.scalar())
        .unionByName(
            neighbour_series.join(pairs, "neighbour"), allowMissingColumns=True
        )
        .repartition(num_partitions, "city")
        .groupBy("city")
        .applyInArrow(_impute_city_gaps, _ESTIMATES_SCHEMA)
        .withColumn("estimated_temp", F.round("estimated_temp", 4))
    )
