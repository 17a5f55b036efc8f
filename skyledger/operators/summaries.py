"""The seven flat summary results. Each takes clean daily observations or their monthly rollup.

Rows are not deduplicated, and partial years are not scaled. Means and totals are computed exactly
and rounded once, to one decimal place using half-even rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import season
from skyledger.functions.decimals import rounded, rounded_ratio
from skyledger.operators.rollup import MONTH_KEY, YEAR_KEY, records, aggregate_totals
from skyledger.rules import DEFAULT_EXTREME_THRESHOLDS, ExtremeThresholds

# Maps the rollup's extreme-day count columns to their output names.
EXTREME_DAY_COLUMNS = {
    "heat_days": "extreme_heat_days",
    "cold_days": "extreme_cold_days",
    "rain_days": "heavy_rain_days",
}


def rounded_mean(sum_column: str) -> Column:
    """Divide a rollup sum column by ``row_count`` and round the result."""
    return rounded_ratio(F.col(sum_column), F.col("row_count"))


def rounded_total(sum_column: str) -> Column:
    """Round a rollup sum column."""
    return rounded_ratio(F.col(sum_column), F.lit(1))


def mean_by_key(source: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Average 'temp', 'humidity', 'precipitation' or 'wind' per key, as ``avg_<measure>``."""
    sum_column = f"{measure}_sum"
    return aggregate_totals(source, keys, sum_column).select(
        *keys, rounded_mean(sum_column).alias(f"avg_{measure}")
    )


def city_avg_temp(source: DataFrame) -> DataFrame:
    """Compute mean temperature per city and year."""
    return mean_by_key(source, YEAR_KEY, "temp")


def city_humidity(source: DataFrame) -> DataFrame:
    """Compute mean relative humidity per city and year."""
    return mean_by_key(source, YEAR_KEY, "humidity")


def city_temp_extremes(source: DataFrame) -> DataFrame:
    """Return each city's highest and lowest temperature, with the latest date each occurred."""
    return records(source, ["city"])


def monthly_precipitation(source: DataFrame) -> DataFrame:
    """Compute total precipitation per city and month. Months with no data are omitted."""
    total = rounded_total("precipitation_sum").alias("precipitation")
    return aggregate_totals(source, MONTH_KEY, "precipitation_sum").select(
        *MONTH_KEY, total
    )


def annual_precipitation(source: DataFrame) -> DataFrame:
    """Compute total precipitation per city and year."""
    total = rounded_total("precipitation_sum").alias("total_precipitation")
    return aggregate_totals(source, YEAR_KEY, "precipitation_sum").select(
        *YEAR_KEY, total
    )


def with_season(source: DataFrame) -> DataFrame:
    """Add the ``season`` of each row's month."""
    return source.withColumn("season", season(F.col("month")))


def seasonal_comparison(source: DataFrame) -> DataFrame:
    """Compute mean temperature and total precipitation per city, calendar year and season."""
    keys = [*YEAR_KEY, "season"]
    return aggregate_totals(
        with_season(source), keys, "temp_sum", "precipitation_sum"
    ).select(
        *keys,
        rounded_mean("temp_sum").alias("avg_temp"),
        rounded_total("precipitation_sum").alias("total_precipitation"),
    )


def yearly_extreme_days(
    source: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Count heat, cold and heavy-rain days per city and year, including zero counts."""
    counts = aggregate_totals(source, YEAR_KEY, *EXTREME_DAY_COLUMNS, extremes=extremes)
    return counts.drop("row_count").withColumnsRenamed(EXTREME_DAY_COLUMNS)


def extreme_weather(
    source: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Average each city's yearly extreme-day counts over the years for which it has data."""
    averages = [
        rounded_ratio(F.sum(count_column), F.count("*")).alias(f"avg_{count_column}")
        for count_column in EXTREME_DAY_COLUMNS.values()
    ]
    return yearly_extreme_days(source, extremes).groupBy("city").agg(*averages)


def wind_stats(source: DataFrame) -> DataFrame:
    """Compute the mean, maximum and minimum daily wind speed per city.

    Ingestion stores a missing wind reading as 0.0, and those zeros are included here.
    """
    return aggregate_totals(
        source, ["city"], "wind_sum", "wind_max", "wind_min"
    ).select(
        "city",
        rounded_mean("wind_sum").alias("avg_wind_speed"),
        rounded(F.col("wind_max")).alias("max_wind_speed"),
        rounded(F.col("wind_min")).alias("min_wind_speed"),
    )
