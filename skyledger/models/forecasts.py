"""Next-day forecasts, trained on dates before a cutoff and tested on dates from the cutoff onward.

A single global model covers all cities, and city-specific features use only that city's recent
history. Cities unseen in training therefore get a forecast, and no feature leaks the target day.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import year_angle
from skyledger.functions.windows import city_day_window, trailing_mean, with_day_number
from skyledger.models.regression import clamp, fit_linear, fit_probability
from skyledger.operators.daily import city_days
from skyledger.operators.relational import alias_columns
from skyledger.rules import WET_DAY_MM
from skyledger.sources.scratch import checkpoint

TEST_START_DATE = datetime.date(2025, 1, 1)


def _seasonal_features() -> dict[str, Column]:
    angle = year_angle(F.col("date"))
    return {"season_cos": F.cos(angle), "season_sin": F.sin(angle)}


def _build_examples(
    observations: DataFrame, target: Column, features: Mapping[str, Column]
) -> DataFrame:
    """Build one row per pair of consecutive days, with both targets and the first day's features."""
    return checkpoint(
        with_day_number(city_days(observations))
        .select(
            "city",
            F.date_add("date", 1).alias("date"),
            target.alias("previous"),
            F.lead(target).over(city_day_window()).alias("actual"),
            (F.lead("day").over(city_day_window()) - F.col("day")).alias("days_ahead"),
            *alias_columns(features),
        )
        .filter(F.col("days_ahead") == 1)
        .drop("days_ahead")
    )


def next_day_temp_forecast(
    observations: DataFrame, test_from: datetime.date = TEST_START_DATE
) -> DataFrame:
    """Forecast the next day's mean temperature with a linear mean-reversion model."""
    temp = F.col("temp")
    features = {
        **{
            f"above_last_{days}": temp - trailing_mean(temp, days)
            for days in (2, 7, 30)
        },
        "outside_own_range": clamp(
            temp - F.least(F.greatest(temp, "low"), "high"), -15, 15
        ),
        **_seasonal_features(),
    }
    examples = _build_examples(observations, temp, features)
    is_test = F.col("date") >= F.lit(test_from)
    delta = fit_linear(
        examples.filter(~is_test), list(features), F.col("actual") - F.col("previous")
    )
    return examples.filter(is_test).select(
        "city",
        "date",
        F.col("previous").alias("previous_temp"),
        F.col("actual").alias("actual_temp"),
        (F.col("previous") + delta).alias("predicted_temp"),
    )


def next_day_rain_forecast(
    observations: DataFrame,
    test_from: datetime.date = TEST_START_DATE,
    wet_mm: float = WET_DAY_MM,
) -> DataFrame:
    """Forecast wet-day probability from the previous day, recent wet-day frequency and season."""
    is_wet = F.col("rain") >= wet_mm
    wet_indicator = is_wet.cast("double")
    features = {
        "was_wet": wet_indicator,
        "humidity": F.col("humidity"),
        **{
            f"wet_share_{days}": trailing_mean(wet_indicator, days)
            for days in (30, 365)
        },
        **_seasonal_features(),
    }
    examples = _build_examples(observations, is_wet, features)
    is_test = F.col("date") >= F.lit(test_from)
    probability = fit_probability(
        examples.filter(~is_test), list(features), F.col("actual")
    )
    return examples.filter(is_test).select(
        "city",
        "date",
        F.col("actual").alias("is_wet"),
        probability.alias("rain_probability"),
    )
