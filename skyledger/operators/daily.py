"""Per-city time series with at most one row per calendar period.

The data is skewed: a large city reports from many sites and can hold a third of all rows. Reducing
to one row per date or year first, with map-side aggregation, makes a per-city window safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import MONTHS, count_days
from skyledger.functions.decimals import exact_mean, exact_sum, rounded_mean
from skyledger.operators.rollup import (
    MONTH_KEY,
    YEAR_KEY,
    daily_total_aggregates,
    aggregate_totals,
)
from skyledger.rules import COMPLETE_YEAR_DAYS
from skyledger.sizing import estimate_partition_count


def city_days(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per city and date. Spark prunes any unused columns.

    ``high``, ``low`` and ``rain`` are the extremes of the day's observations, so duplicates do not
    affect them; the other columns are means over all of the day's observations.
    """
    return observations.groupBy("city", "date").agg(
        exact_mean("temp_avg").alias("temp"),
        rounded_mean("temp_avg").alias("rounded_temp"),
        F.max("temp_max").alias("high"),
        F.min("temp_min").alias("low"),
        F.max("precipitation").alias("rain"),
        exact_mean("humidity").alias("humidity"),
    )


def city_series(
    observations: DataFrame, **agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Aggregate to one row per city and date, partitioned by city with bounded partition sizes.

    Each named column is reduced by its aggregate, which must also merge its own partial results.
    Most dates have one observation, so aggregating in a scan task would hold all its rows in
    memory. Rows are first repartitioned by city, input partition and year instead, which still
    distributes a skewed city across many tasks.
    """
    num_partitions = estimate_partition_count(observations)
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    salt_columns = [
        F.spark_partition_id().alias("_scan"),
        F.year("date").alias("_year"),
    ]
    return (
        observations.select("city", "date", *agg_funcs, *salt_columns)
        .repartition(num_partitions, "city", "_scan", "_year")
        .groupBy("city", "_scan", "_year", "date")
        .agg(*aggregates)
        .repartition(num_partitions, "city")
        .groupBy("city", "date")
        .agg(*aggregates)
    )


def city_months(observations: DataFrame) -> DataFrame:
    """Compute each city's unrounded mean ``temp`` per year and month."""
    return observations.groupBy(*MONTH_KEY).agg(exact_mean("temp_avg").alias("temp"))


def complete_years(
    observations: DataFrame, min_days: int = COMPLETE_YEAR_DAYS
) -> DataFrame:
    """Compute totals for the city-years with at least ``min_days`` distinct dates."""
    sums = daily_total_aggregates("temp_sum", "precipitation_sum")
    return (
        observations.groupBy(*YEAR_KEY)
        .agg(*sums, count_days(F.col("date")).alias("day_count"))
        .filter(F.col("day_count") >= min_days)
    )


def climate_profiles(observations: DataFrame) -> DataFrame:
    """Compute unrounded means for the cities that have rows in all twelve calendar months.

    ``monthly_temps`` lists the mean temperature from January to December, pooling all years.
    """
    month_temp = F.col("temp_sum") / F.col("row_count")
    monthly_temps = [
        F.max(F.when(F.col("month") == month, month_temp)) for month in MONTHS
    ]
    sums = {
        f"avg_{name}": f"{name}_sum" for name in ("temp", "precipitation", "humidity")
    }
    means = [
        (exact_sum(total) / F.sum("row_count")).alias(mean)
        for mean, total in sums.items()
    ]
    return (
        aggregate_totals(observations, ["city", "month"], *sums.values())
        .groupBy("city")
        .agg(
            F.array(*monthly_temps).alias("monthly_temps"),
            *means,
            F.count("*").alias("months"),
        )
        .filter(F.col("months") == len(MONTHS))
        .drop("months")
    )
