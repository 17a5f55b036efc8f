"""Daily temperature series. A city's temperature on a date is the mean of its clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.windows import trailing_mean, trailing_sum, with_day_number
from skyledger.operators.daily import city_days


def rolling_temp_mean(observations: DataFrame, days: int = 30) -> DataFrame:
    """Return each date's temperature and its trailing mean over ``days`` calendar days."""
    return with_day_number(city_days(observations)).select(
        "city",
        "date",
        F.col("temp").alias("day_temp"),
        trailing_sum(F.lit(1), days).cast("int").alias("window_days"),
        trailing_mean(F.col("temp"), days).alias("rolling_temp"),
    )


def fill_short_gaps(observations: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return one temperature per city and date, filling short gaps by linear interpolation."""
    city_window = Window.partitionBy("city").orderBy("date")
    days_to_next = F.col("distance")
    offset = F.col("offset")
    last_offset = F.when(days_to_next <= max_gap_days + 1, days_to_next - 1).otherwise(
        0
    )
    temp_delta = (F.col("next_temp") - F.col("temp")) * offset / days_to_next
    return (
        city_days(observations)
        .withColumns(
            {
                "distance": F.datediff(F.lead("date").over(city_window), "date"),
                "next_temp": F.lead("temp").over(city_window),
            }
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .select(
            "city",
            F.date_add("date", offset).alias("date"),
            (F.col("temp") + F.when(offset > 0, temp_delta).otherwise(0.0)).alias(
                "temp_avg"
            ),
            (offset > 0).alias("is_filled"),
        )
    )


def degree_days(observations: DataFrame, base_temp: float = 18.0) -> DataFrame:
    """Compute heating and cooling degree days per city and year, relative to ``base_temp``."""
    return (
        city_days(observations)
        .groupBy("city", F.year("date").alias("year"))
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.sum(F.greatest(base_temp - F.col("temp"), F.lit(0.0))).alias(
                "heating_degree_days"
            ),
            F.sum(F.greatest(F.col("temp") - base_temp, F.lit(0.0))).alias(
                "cooling_degree_days"
            ),
        )
    )
