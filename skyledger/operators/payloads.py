"""Validate and flatten payloads, whose ``daily`` struct holds one array per measure."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.parsing import parse_date
from skyledger.functions.weather import weather_label
from skyledger.schemas import MEASURE_ARRAYS

USABLE = "usable"
# A payload with no dates is empty, not malformed, so it is skipped rather than quarantined.
EMPTY_PAYLOAD_VERDICTS = ("no_daily", "no_dates")

TEMPERATURE_ARRAYS = ("temperature_2m_max", "temperature_2m_min", "temperature_2m_mean")


def validate_daily_arrays(daily: Column) -> Column:
    """Return 'usable', or the first reason the arrays cannot be aligned with their dates."""
    dates = daily["time"]
    measures = [daily[name] for name in MEASURE_ARRAYS]
    return (
        F.when(daily.isNull(), "no_daily")
        .when(dates.isNull() | (F.size(dates) == 0), "no_dates")
        .when(reduce(or_, (array.isNull() for array in measures)), "missing_array")
        .when(F.least(*map(F.size, measures)) < F.size(dates), "short_array")
        .when(
            F.exists(dates, lambda date_str: parse_date(date_str).isNull()), "bad_date"
        )
        .otherwise(USABLE)
    )


def complete_days(daily: Column) -> Column:
    """Count the dates in a usable ``daily`` struct that have all three temperatures."""
    complete_dates = F.filter(
        daily["time"],
        lambda _, index: reduce(
            and_, (F.get(daily[name], index).isNotNull() for name in TEMPERATURE_ARRAYS)
        ),
    )
    return F.size(complete_dates)


def with_verdict(payloads: DataFrame) -> DataFrame:
    """Add ``verdict``, unless an upstream step such as response parsing already added it."""
    if "verdict" in payloads.columns:
        return payloads
    return payloads.withColumn("verdict", validate_daily_arrays(F.col("daily")))


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Return every payload with its ``verdict``, setting ``daily`` to null for usable ones."""
    arrays_if_unusable = F.when(F.col("verdict") != USABLE, F.col("daily"))
    return with_verdict(payloads).withColumn("daily", arrays_if_unusable)


def malformed_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads to quarantine, with the reason in ``verdict``."""
    return with_verdict(payloads).filter(
        ~F.col("verdict").isin(USABLE, *EMPTY_PAYLOAD_VERDICTS)
    )


def filter_usable_payloads(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """Return the payloads that can be loaded. With ``strict``, a malformed one fails the job."""
    verdict = F.col("verdict")
    is_usable = verdict == USABLE
    if strict:
        error_message = F.format_string("malformed payload for %s: %s", "city", verdict)
        is_usable = F.when(
            verdict.isin(USABLE, *EMPTY_PAYLOAD_VERDICTS), is_usable
        ).otherwise(F.raise_error(error_message))
    return with_verdict(payloads).filter(is_usable).drop("verdict")


def explode_days(usable_payloads: DataFrame) -> DataFrame:
    """Explode ``daily`` into one row per date, with its 1-based position in ``seq``.

    Null elements keep their position. Elements beyond the last date are ignored.
    """
    passthrough_columns = [name for name in usable_payloads.columns if name != "daily"]
    days = F.arrays_zip(
        *[F.col(f"daily.{name}").alias(name) for name in ("time", *MEASURE_ARRAYS)]
    )
    return (
        usable_payloads.select(
            *passthrough_columns, F.posexplode(days).alias("index", "day")
        )
        .filter(F.col("day.time").isNotNull())
        .select(
            *passthrough_columns,
            (F.col("index") + 1).alias("seq"),
            F.col("day.time").cast("date").alias("date"),
            *[f"day.{name}" for name in MEASURE_ARRAYS],
        )
    )


def flatten_daily_payloads(
    payloads: DataFrame, strict: bool = False, id_column: str = "payload_id"
) -> DataFrame:
    """Return one row per usable payload and date, with the raw measure values."""
    days = explode_days(filter_usable_payloads(payloads, strict))
    return days.select(id_column, "seq", "city", "date", *MEASURE_ARRAYS)


def payload_audit(payloads: DataFrame) -> DataFrame:
    """Report each payload's verdict, date count and, if it is usable, complete-day count."""
    return with_verdict(payloads).select(
        "payload_id",
        "city",
        "verdict",
        F.coalesce(F.array_size("daily.time"), F.lit(0)).alias("day_count"),
        F.when(F.col("verdict") == USABLE, complete_days(F.col("daily"))).alias(
            "complete_days"
        ),
    )


def weather_label_counts(payloads: DataFrame) -> DataFrame:
    """Count days per city and weather label, with each label's share of the city's total."""
    codes = F.slice("daily.weathercode", 1, F.size("daily.time"))
    city_day_count = F.sum("day_count").over(Window.partitionBy("city"))
    return (
        filter_usable_payloads(payloads)
        .select("city", F.explode(codes).alias("code"))
        .groupBy("city", weather_label(F.col("code")).alias("weather"))
        .agg(F.count("*").alias("day_count"))
        .withColumn("share", F.col("day_count") / city_day_count)
    )
