"""Comparisons between complete years of clean observations, across cities and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import YEARS_PER_DECADE
from skyledger.operators.daily import complete_years
from skyledger.operators.relational import with_columns_evaluated_once, top_n_per_group
from skyledger.operators.summaries import rounded_mean
from skyledger.rules import COMPLETE_YEAR_DAYS


def yearly_city_rankings(
    observations: DataFrame, top_n: int = 10, min_days: int = COMPLETE_YEAR_DAYS
) -> DataFrame:
    """Rank the warmest, coldest and wettest cities of each year, breaking ties by city name."""

    def build_category(name: str, amount: Column, rank_by: Column) -> Column:
        return F.struct(
            F.lit(name).alias("category"),
            amount.alias("amount"),
            rank_by.alias("rank_by"),
        )

    temp, rain = F.col("temp"), F.col("rain")
    categories = F.array(
        build_category("warmest", temp, -temp),
        build_category("coldest", temp, temp),
        build_category("wettest", rain, -rain),
    )
    entries = (
        complete_years(observations, min_days)
        .withColumns(
            {
                "temp": rounded_mean("temp_sum"),
                "rain": rounded_mean("precipitation_sum"),
            }
        )
        .select("year", "city", F.inline(categories))
    )
    top_cities = top_n_per_group(
        entries, ["year", "category"], ["rank_by", "city"], top_n
    )
    return top_cities.select("year", "category", "place", "city", "amount")


def _sorted_slopes(points: Column) -> Column:
    """Return the sorted pairwise slopes of one city's yearly ``points``."""
    slopes = F.transform(
        points,
        lambda later, index: F.transform(
            F.slice(points, 1, index),
            lambda earlier: (later["temp"] - earlier["temp"])
            / (later["year"] - earlier["year"]),
        ),
    )
    return F.sort_array(F.flatten(slopes))


def _sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values for an even length."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def decade_slopes(yearly: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute least-squares and Theil-Sen slopes per decade from one ``temp`` per city and year."""
    fitted = (
        yearly.groupBy("city")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            F.regr_slope("temp", "year").alias("slope"),
            F.collect_list(F.struct("year", "temp")).alias("points"),
        )
        .filter(F.col("year_count") >= min_years)
    )
    return with_columns_evaluated_once(
        fitted, slopes=_sorted_slopes(F.col("points"))
    ).select(
        "city",
        "year_count",
        (F.col("slope") * YEARS_PER_DECADE).alias("slope_per_decade"),
        (_sorted_median(F.col("slopes")) * YEARS_PER_DECADE + 0.0).alias(
            "median_slope_per_decade"
        ),
    )


def warming_rates(
    observations: DataFrame, min_years: int = 3, min_days: int = COMPLETE_YEAR_DAYS
) -> DataFrame:
    """Estimate each city's warming per decade from the rounded means of all its complete years."""
    yearly = complete_years(observations, min_days).withColumn(
        "temp", rounded_mean("temp_sum")
    )
    return decade_slopes(yearly, min_years)
