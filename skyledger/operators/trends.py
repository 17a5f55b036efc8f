"""The three trend results: one row per city with an array sorted by year in ``trend``.

Each takes clean daily observations or their monthly rollup. Arrays are built from yearly totals,
so they hold at most one entry per year regardless of how many rows a city has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.decimals import difference
from skyledger.operators import summaries
from skyledger.rules import DEFAULT_EXTREME_THRESHOLDS, ExtremeThresholds


def with_year_over_year_change(
    yearly: DataFrame, measure: str, output_column: str
) -> DataFrame:
    """Add the change from the city's previous available year, or 0.0 for its first year."""
    previous = F.lag(measure).over(Window.partitionBy("city").orderBy("year"))
    return yearly.withColumn(
        output_column, F.coalesce(difference(F.col(measure), previous), F.lit(0.0))
    )


def nest_years(yearly: DataFrame) -> DataFrame:
    """Collect each city's yearly rows into a ``trend`` array sorted by year."""
    value_columns = [name for name in yearly.columns if name not in ("city", "year")]
    entries = F.collect_list(F.struct("year", *value_columns))
    return yearly.groupBy("city").agg(F.sort_array(entries).alias("trend"))


def with_trend_endpoints(trends: DataFrame, measure: str, suffix: str) -> DataFrame:
    """Add the first and last year's values and their difference (not a fitted slope)."""
    start, end = (F.element_at("trend", position)[measure] for position in (1, -1))
    return trends.withColumns(
        {
            "total_change": difference(end, start),
            f"start_{suffix}": start,
            f"end_{suffix}": end,
        }
    )


def temp_trend(source: DataFrame) -> DataFrame:
    """Compute yearly mean temperatures and year-over-year changes between the rounded means."""
    yearly = with_year_over_year_change(
        summaries.city_avg_temp(source), "avg_temp", "temp_change"
    )
    return with_trend_endpoints(nest_years(yearly), "avg_temp", "temp")


def precipitation_trend(source: DataFrame) -> DataFrame:
    """Compute yearly precipitation totals and their year-over-year changes."""
    measure = "total_precipitation"
    yearly = with_year_over_year_change(
        summaries.annual_precipitation(source), measure, "precip_change"
    )
    return with_trend_endpoints(nest_years(yearly), measure, "precip")


def annual_extreme_trend(
    source: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Compute yearly counts of heat, cold and heavy-rain days."""
    return nest_years(summaries.yearly_extreme_days(source, extremes))


def flatten_trend(trends: DataFrame) -> DataFrame:
    """Explode to one row per city and year, numbered in ``seq``, repeating city-level columns."""
    entry_fields = trends.schema["trend"].dataType.elementType.names
    city_columns = [name for name in trends.columns if name not in ("city", "trend")]
    return trends.select(
        "city", *city_columns, F.posexplode("trend").alias("index", "entry")
    ).select(
        "city",
        "entry.year",
        (F.col("index") + 1).alias("seq"),
        *[f"entry.{name}" for name in entry_fields if name != "year"],
        *city_columns,
    )
