"""Rolling window aggregates over per-city time series. Input must have one row per city and date.

Spark re-aggregates the entire sliding frame for each row. These functions subtract two cumulative
sums instead, so the cost does not grow with the window size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def with_day_number(df: DataFrame) -> DataFrame:
    """Add ``day`` (days since the Unix epoch), the ordering column for this module's windows."""
    return df.withColumn("day", F.unix_date("date"))


def city_day_window() -> WindowSpec:
    """Return a window partitioned by ``city`` and ordered by ``day``."""
    return Window.partitionBy("city").orderBy("day")


def _cumulative_sum(value: Column, offset: int) -> Column:
    return F.sum(value).over(
        city_day_window().rangeBetween(Window.unboundedPreceding, offset)
    )


def trailing_sum(value: Column, days: int) -> Column:
    """Sum ``value`` over the ``days`` calendar days ending on the current row's date."""
    return _cumulative_sum(value, 0) - F.coalesce(
        _cumulative_sum(value, -days), F.lit(0)
    )


def centred_sum(value: Column, days: int) -> Column:
    """Sum ``value`` over the current row's date and ``days`` calendar days on either side."""
    return _cumulative_sum(value, days) - F.coalesce(
        _cumulative_sum(value, -days - 1), F.lit(0)
    )


def trailing_mean(value: Column, days: int) -> Column:
    """Average ``value``, which must be non-null, over a trailing window, ignoring missing dates."""
    return trailing_sum(value, days) / trailing_sum(F.lit(1), days)
