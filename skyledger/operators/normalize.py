"""Normalization of the weather service's flattened daily records into observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import weather
from skyledger.functions.decimals import rounded
from skyledger.operators.payloads import (
    TEMPERATURE_ARRAYS,
    explode_days,
    filter_usable_payloads,
)
from skyledger.schemas import MEASURE_ARRAYS, OBSERVATION_COLUMNS


def attach_coordinates(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each city's ``lat`` and ``lon``, dropping rows whose city is not in ``stations``."""
    return df.join(stations.select("city", "lat", "lon"), "city")


def drop_missing_temperature(days: DataFrame) -> DataFrame:
    """Drop the days with a null mean, maximum or minimum temperature."""
    has_max, has_min, has_mean = (
        F.col(name).isNotNull() for name in TEMPERATURE_ARRAYS
    )
    return days.filter(has_max & has_min & has_mean)


def derive_calendar(days: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` of ``date``."""
    return days.withColumns({"year": F.year("date"), "month": F.month("date")})


def quantize_measures(days: DataFrame) -> DataFrame:
    """Add the measures rounded to one decimal. Null precipitation becomes 0.0; other nulls stay."""
    return days.withColumns(
        {
            "temp_avg": rounded(F.col("temperature_2m_mean")),
            "temp_max": rounded(F.col("temperature_2m_max")),
            "temp_min": rounded(F.col("temperature_2m_min")),
            "humidity": rounded(F.col("relative_humidity_2m_mean")),
            "pressure": rounded(F.col("surface_pressure_mean")),
            "precipitation": F.coalesce(
                rounded(F.col("precipitation_sum")), F.lit(0.0)
            ),
        }
    )


def convert_wind_speed(days: DataFrame) -> DataFrame:
    """Add ``wind_speed`` in m/s, defaulting to 0.0 for a missing reading."""
    speed = weather.metres_per_second(F.col("windspeed_10m_max"))
    return days.withColumn("wind_speed", F.coalesce(speed, F.lit(0.0)))


def decode_weather_code(days: DataFrame) -> DataFrame:
    """Add the ``weather`` label."""
    return days.withColumn("weather", weather.weather_label(F.col("weathercode")))


def add_wind_direction(days: DataFrame) -> DataFrame:
    """Add the placeholder ``wind_direction``."""
    direction = weather.synthetic_wind_direction(F.col("city"), F.col("date"))
    return days.withColumn("wind_direction", direction)


def to_observation_rows(payloads: DataFrame) -> DataFrame:
    """Explode usable payloads with coordinates into observation rows, without range validation.

    The payloads' other columns and each day's position ``seq`` come before the observation columns.
    """
    days = (
        explode_days(payloads)
        .transform(drop_missing_temperature)
        .transform(derive_calendar)
        .transform(quantize_measures)
        .transform(convert_wind_speed)
        .transform(decode_weather_code)
        .transform(add_wind_direction)
    )
    lineage_columns = days.drop(*MEASURE_ARRAYS, *OBSERVATION_COLUMNS).columns
    return days.select(*lineage_columns, *OBSERVATION_COLUMNS)


def normalize_observations(
    payloads: DataFrame, stations: DataFrame, strict: bool = False
) -> DataFrame:
    """Convert known stations' usable payloads to observations with ``payload_id`` and ``seq``."""
    usable = filter_usable_payloads(payloads, strict).select(
        "payload_id", "city", "daily"
    )
    return to_observation_rows(attach_coordinates(usable, stations))
