"""Daily rainfall return levels, estimated from a Gumbel fit to annual maxima."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import count_days
from skyledger.operators.relational import with_columns_evaluated_once
from skyledger.operators.rollup import YEAR_KEY
from skyledger.rules import COMPLETE_YEAR_DAYS

# Each bisection step gains one bit of precision, and a double has 53.
_BISECTION_STEPS = 64


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value) / F.size(
        values
    )


def _mean_weight(excess: Column, scale: Column) -> Column:
    return _array_mean(F.transform(excess, lambda peak: F.exp(-peak / scale)))


def _fit_gumbel_scale(excess: Column) -> Column:
    """Solve for the scale equal to the peaks' mean minus their mean weighted by exp(-peak / scale).

    That difference decreases as the scale increases, so bisection finds the unique solution.
    """

    def bisect(interval: Column, _: Column) -> Column:
        width = interval["width"] / 2
        midpoint = interval["low"] + width
        weighted = _array_mean(
            F.transform(excess, lambda peak: peak * F.exp(-peak / midpoint))
        )
        is_too_low = midpoint < _array_mean(excess) - weighted / _mean_weight(
            excess, midpoint
        )
        low = F.when(is_too_low, midpoint).otherwise(interval["low"])
        return F.struct(low.alias("low"), width.alias("width"))

    initial_interval = F.struct(
        F.lit(0.0).alias("low"), _array_mean(excess).alias("width")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), initial_interval, bisect
    )["low"]


def rain_return_levels(
    observations: DataFrame,
    return_years: Sequence[int] = (2, 10, 20),
    min_years: int = 5,
    min_days: int = COMPLETE_YEAR_DAYS,
) -> DataFrame:
    """Compute the maximum-likelihood Gumbel parameters and return levels, in mm, for each city.

    A year's peak is its maximum precipitation, and is included if the year has clean rows on at
    least ``min_days`` dates. A city needs at least ``min_years`` such years. If all its peaks are
    equal, the scale is zero.
    """
    if min(return_years) < 2:
        raise ValueError("a return period is at least two years")
    # Subtract the minimum peak so that no weight overflows and at least one is 1.
    min_peak = F.col("peaks")[0]
    excess = F.col("excess")
    scale = F.col("scale")
    city_peaks = (
        observations.groupBy(*YEAR_KEY)
        .agg(
            F.max("precipitation").alias("peak"),
            count_days(F.col("date")).alias("day_count"),
        )
        .filter(F.col("day_count") >= min_days)
        .groupBy("city")
        .agg(F.sort_array(F.collect_list("peak")).alias("peaks"))
        .filter(F.size("peaks") >= min_years)
        .withColumn("excess", F.transform("peaks", lambda peak: peak - min_peak))
    )
    fitted_scale = F.when(F.array_max(excess) > 0, _fit_gumbel_scale(excess)).otherwise(
        0.0
    )
    location_offset = F.when(
        scale > 0, -scale * F.log(_mean_weight(excess, scale))
    ).otherwise(0.0)
    reduced_variate = -F.log(-F.log1p(-1 / F.col("return_years")))
    return (
        with_columns_evaluated_once(city_peaks, scale=fitted_scale)
        .select(
            "city",
            F.explode(F.lit(list(return_years))).alias("return_years"),
            F.size("peaks").alias("year_count"),
            (min_peak + location_offset).alias("location"),
            scale,
        )
        .withColumn("return_level", F.col("location") + scale * reduced_variate)
    )
