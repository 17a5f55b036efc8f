"""Detect sensor faults that range validation misses. Each check takes clean observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import consecutive_run_id
from skyledger.functions.decimals import from_tenths, tenths
from skyledger.functions.geo import DEGREE_CELL, degree_cell
from skyledger.operators.relational import alias_columns
from skyledger.operators.spells import run_span_aggregates
from skyledger.rules import VALID_RANGES, Bounds
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import materialize

PLAUSIBLE_TEMPERATURE_RANGE = VALID_RANGES["temp_avg"]
PLAUSIBLE_WIND_RANGE = Bounds(0, 75)

SITE_KEY = ("city", "lat", "lon")
_SITE_DAY_COLUMNS = {*READING_KEY, "temp_avg", "row_count", "repeats"}


def implausibility_flags(
    temp_range: Bounds = PLAUSIBLE_TEMPERATURE_RANGE,
    wind_range: Bounds = PLAUSIBLE_WIND_RANGE,
) -> dict[str, Column]:
    """Build failure flags for the fields that cleaning does not validate. Flags are never null."""
    high, low = F.col("temp_max"), F.col("temp_min")
    checks = {
        "bad_order": F.col("temp_avg").between(low, high),
        "bad_extreme": temp_range.contains(high) & temp_range.contains(low),
        "bad_wind": wind_range.contains(F.col("wind_speed")),
    }
    return {name: ~is_valid.eqNullSafe(True) for name, is_valid in checks.items()}


def implausible_rows(
    observations: DataFrame,
    temp_range: Bounds = PLAUSIBLE_TEMPERATURE_RANGE,
    wind_range: Bounds = PLAUSIBLE_WIND_RANGE,
) -> DataFrame:
    """Return rows whose unvalidated fields would corrupt temperature records or wind statistics."""
    flags = implausibility_flags(temp_range, wind_range)
    return observations.select(
        "city",
        "date",
        "temp_avg",
        "temp_max",
        "temp_min",
        "wind_speed",
        *alias_columns(flags),
    ).filter(F.col("bad_order") | F.col("bad_extreme") | F.col("bad_wind"))


def aggregate_site_days(observations: DataFrame) -> DataFrame:
    """Aggregate to one row per site and date, with its maximum ``temp_avg`` and ``row_count``.

    ``repeats`` is true if the site's previous or next reported date has the same temperature.
    """
    site_window = Window.partitionBy(*SITE_KEY).orderBy("date")
    is_repeated = F.col("temp_avg").isin(
        F.lag("temp_avg").over(site_window), F.lead("temp_avg").over(site_window)
    )
    return (
        observations.groupBy(*READING_KEY)
        .agg(F.max("temp_avg").alias("temp_avg"), F.count("*").alias("row_count"))
        .withColumn("repeats", is_repeated)
    )


def stuck_sensor_runs(observations: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of consecutive dates on which a site reports the same mean temperature.

    Accepts either observations or the precomputed output of ``aggregate_site_days``.
    """
    is_aggregated = set(observations.columns) == _SITE_DAY_COLUMNS
    site_days = observations if is_aggregated else aggregate_site_days(observations)
    return (
        site_days.filter(F.col("repeats") | F.lit(min_days < 2))
        .withColumn("run", consecutive_run_id([*SITE_KEY, "temp_avg"]))
        .groupBy(*SITE_KEY, "temp_avg", "run")
        .agg(*run_span_aggregates())
        .filter(F.col("day_count") >= min_days)
        .select(*SITE_KEY, "start_date", "end_date", "day_count", "temp_avg")
    )


def neighbour_outliers(
    observations: DataFrame, tolerance: float = 6.0, min_rows: int = 3
) -> DataFrame:
    """Find rows more than ``tolerance`` degrees from their one-degree grid cell's daily median.

    Spark's exact median keeps a count per distinct value, and clean temperatures have at most
    1,051 distinct values, so even a dense cell merges only small histograms. Only cells whose
    minimum or maximum is outside the tolerance are joined back to their rows.
    """
    cell_day_keys = [*DEGREE_CELL, "date"]
    readings = observations.select(
        "city", "date", "lat", "lon", "temp_avg", *degree_cell()
    )
    temp_tenths = tenths(F.col("temp_avg"))
    median = F.col("median")
    outlier_cells = (
        readings.groupBy(*cell_day_keys)
        .agg(
            F.count("*").alias("cell_rows"),
            F.median(temp_tenths).alias("median"),
            F.min(temp_tenths).alias("lowest"),
            F.max(temp_tenths).alias("highest"),
        )
        .filter(F.col("cell_rows") >= min_rows)
        .filter(
            from_tenths(F.greatest(F.col("highest") - median, median - F.col("lowest")))
            > tolerance
        )
        .drop("lowest", "highest")
    )
    return (
        readings.join(materialize(outlier_cells), cell_day_keys)
        .select(
            *readings.drop(*DEGREE_CELL).columns,
            "cell_rows",
            from_tenths(median).alias("cell_median"),
            from_tenths(temp_tenths - median).alias("deviation"),
        )
        .filter(F.abs("deviation") > tolerance)
    )
