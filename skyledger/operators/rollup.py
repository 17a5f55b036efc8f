"""Mergeable aggregates of clean observations, shared by all ten results.

A rollup holds counts, exact sums and extremes, never rounded means, so it can be re-aggregated to
a coarser grain. ``aggregate_totals`` and ``records`` accept either daily rows or rollups. That
gives every result a single definition, whether it is computed alone or from a shared rollup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.decimals import exact_sum, tenths
from skyledger.operators.relational import alias_columns
from skyledger.rules import DEFAULT_EXTREME_THRESHOLDS, ExtremeThresholds

MONTH_KEY = ("city", "year", "month")
YEAR_KEY = ("city", "year")

_SUM_SOURCE_COLUMNS = {
    "temp_sum": "temp_avg",
    "humidity_sum": "humidity",
    "precipitation_sum": "precipitation",
    "wind_sum": "wind_speed",
}
_DAY_COUNT_KINDS = {"heat_days": "heat", "cold_days": "cold", "rain_days": "heavy_rain"}
_WIND_AGGREGATES = {"wind_min": F.min, "wind_max": F.max}
_TOTAL_COLUMNS = (*_SUM_SOURCE_COLUMNS, *_WIND_AGGREGATES, *_DAY_COUNT_KINDS)
RECORD_COLUMNS = ("max_temp", "max_temp_date", "min_temp", "min_temp_date")
ROLLUP_COLUMNS = (
    "row_count",
    *_SUM_SOURCE_COLUMNS,
    *_WIND_AGGREGATES,
    *RECORD_COLUMNS,
    *_DAY_COUNT_KINDS,
)


def _is_rollup(source: DataFrame) -> bool:
    return set(ROLLUP_COLUMNS) <= set(source.columns)


def daily_total_aggregates(
    *names: str, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> list[Column]:
    """Build aggregates that compute ``row_count`` and the named rollup totals from daily rows."""

    def build_aggregate(name: str) -> Column:
        if name in _DAY_COUNT_KINDS:
            return F.count_if(extremes.flags()[_DAY_COUNT_KINDS[name]])
        if name in _WIND_AGGREGATES:
            return _WIND_AGGREGATES[name]("wind_speed")
        return exact_sum(_SUM_SOURCE_COLUMNS[name])

    return [
        F.count("*").alias("row_count"),
        *[build_aggregate(name).alias(name) for name in names],
    ]


def _rollup_merge_aggregates(*names: str) -> list[Column]:
    merge_functions = {
        **dict.fromkeys(_SUM_SOURCE_COLUMNS, exact_sum),
        **_WIND_AGGREGATES,
    }
    return [
        merge_functions.get(name, F.sum)(name).alias(name)
        for name in ("row_count", *names)
    ]


def _temp_record_aggregates() -> list[Column]:
    """Build aggregates for the max and min temperature, each with the latest date it occurred."""
    high, high_date, low, low_date = RECORD_COLUMNS
    return alias_columns(
        {
            "max_temp": F.max(high),
            "max_temp_date": F.max_by(high_date, F.struct(high, high_date)),
            "min_temp": F.min(low),
            "min_temp_date": F.max_by(low_date, F.struct(-F.col(low), low_date)),
        }
    )


def _pre_aggregate(
    observations: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Hash-aggregate daily rows into partial temperature records, usually one row per key.

    Comparing (temperature, date) structs would make Spark sort every daily row. Instead, the
    temperature in integer tenths and the date are packed into one long. A temperature that cannot
    be packed is added to the grouping key, so its group compares only dates and stays exact.
    """

    def is_packable(value: Column) -> Column:
        return (tenths(value) / 10 == value) & (F.abs(value) < 1e8)

    def get_record_date(value: Column) -> Column:
        sort_key = (
            F.when(is_packable(value), tenths(value))
            .when(~is_packable(value), 0)
            .cast("long")
        )
        return F.max_by("date", F.shiftleft(sort_key, 32) + F.unix_date("date"))

    high, low = F.col("temp_max"), F.col("temp_min")
    fallback_keys = alias_columns(
        {
            "_high": F.when(~is_packable(high), high),
            "_low": F.when(~is_packable(low), low),
        }
    )
    return observations.groupBy(*keys, *fallback_keys).agg(
        F.max(high).alias("max_temp"),
        get_record_date(high).alias("max_temp_date"),
        F.min(low).alias("min_temp"),
        get_record_date(-low).alias("min_temp_date"),
        *extra_aggregates,
    )


def aggregate_totals(
    source: DataFrame,
    keys: Sequence[str],
    *names: str,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> DataFrame:
    """Compute ``row_count`` and the named rollup sums, wind extremes or day counts per key.

    ``extremes`` applies only to daily rows; a rollup keeps the thresholds it was built with.
    """
    if _is_rollup(source):
        return source.groupBy(*keys).agg(*_rollup_merge_aggregates(*names))
    return source.groupBy(*keys).agg(*daily_total_aggregates(*names, extremes=extremes))


def records(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest and lowest temperature per key, breaking ties by latest date."""
    partial_records = source if _is_rollup(source) else _pre_aggregate(source, keys)
    return partial_records.groupBy(*keys).agg(*_temp_record_aggregates())


def rollup(
    source: DataFrame,
    keys: Sequence[str],
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> DataFrame:
    """Compute all totals and records per key from daily rows, or from finer or partial rollups."""
    if not _is_rollup(source):
        source = _pre_aggregate(
            source, keys, *daily_total_aggregates(*_TOTAL_COLUMNS, extremes=extremes)
        )
    merged = source.groupBy(*keys).agg(
        *_rollup_merge_aggregates(*_TOTAL_COLUMNS), *_temp_record_aggregates()
    )
    return merged.select(*keys, *ROLLUP_COLUMNS)


def monthly_rollup(
    observations: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Aggregate to one row per city and month, which is enough to derive every result."""
    return rollup(observations, MONTH_KEY, extremes)
