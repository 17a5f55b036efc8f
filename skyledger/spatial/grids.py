"""Climate statistics on latitude-longitude grids, from cleaned observations of known stations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.decimals import tenths
from skyledger.functions.geo import (
    DEGREE_CELL,
    EARTH_RADIUS_KM,
    degree_cell,
    great_circle_km,
)
from skyledger.operators.daily import city_days, complete_years
from skyledger.operators.normalize import attach_coordinates
from skyledger.operators.rollup import YEAR_KEY, aggregate_totals
from skyledger.rules import COMPLETE_YEAR_DAYS
from skyledger.sources.scratch import checkpoint, materialize

BLOCK_DEGREES = 5
# Station-to-grid-point distances are clamped to this minimum when computing weights.
MIN_WEIGHTING_DISTANCE_KM = 1.0


def grid_climate_rollup(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute yearly means per one-degree cell, per five-degree block and globally.

    Cities are weighted equally.
    """
    global_corner = [
        F.lit(-90).cast("long").alias("south"),
        F.lit(-180).cast("long").alias("west"),
    ]
    corners_by_grain = {
        "cell": degree_cell(),
        "block": degree_cell(BLOCK_DEGREES),
        "all": global_corner,
    }
    areas = [
        F.struct(F.lit(grain).alias("grain"), *corner)
        for grain, corner in corners_by_grain.items()
    ]
    yearly_totals = aggregate_totals(
        observations, YEAR_KEY, "temp_sum", "precipitation_sum"
    )
    return (
        attach_coordinates(yearly_totals, stations)
        .select("*", F.inline(F.array(*areas)))
        .groupBy(
            "year",
            "grain",
            *[F.col(name).cast("int").alias(name) for name in DEGREE_CELL],
        )
        .agg(
            F.count("*").alias("city_count"),
            F.avg(F.col("temp_sum") / F.col("row_count")).alias("avg_temp"),
            F.avg(F.col("precipitation_sum") / F.col("row_count")).alias(
                "avg_daily_precipitation"
            ),
        )
    )


def _grid_indices(low: Column, high: Column, step: float) -> Column:
    """Return the indices ``i`` where ``low <= i * step <= high``, or null if there are none."""
    first = F.ceil(low / step)
    last = F.floor(high / step)
    return F.when(first <= last, F.sequence(first, last))


def _with_grid_points(df: DataFrame, step: float, radius_km: float) -> DataFrame:
    """Explode each row into one row per grid point in the bounding box of its search radius."""
    lat, lon = F.col("lat"), F.col("lon")
    radius_deg = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    half_width = F.degrees(
        F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(lat)))
    )
    antimeridian_index = round(180 / step)
    south = F.greatest(lat - radius_deg, F.lit(-90.0))
    north = F.least(lat + radius_deg, F.lit(90.0))
    lat_indices = _grid_indices(south, north, step)
    lon_indices = F.when(
        F.abs(lat) + radius_deg < 90 - 1e-6,
        _grid_indices(lon - half_width, lon + half_width, step),
    ).otherwise(F.sequence(F.lit(-antimeridian_index), F.lit(antimeridian_index - 1)))
    wrapped_lon_index = (
        F.pmod(F.col("column") + antimeridian_index, F.lit(2 * antimeridian_index))
        - antimeridian_index
    )
    return (
        df.withColumn("column", F.explode(lon_indices))
        .withColumn("row", F.explode(lat_indices))
        .withColumns(
            {"grid_lat": F.col("row") * step, "grid_lon": wrapped_lon_index * step}
        )
    )


def temperature_map(
    observations: DataFrame,
    stations: DataFrame,
    step: float = 0.5,
    radius_km: float = 100.0,
    min_days: int = COMPLETE_YEAR_DAYS,
) -> DataFrame:
    """Interpolate yearly mean temperatures onto a grid using inverse squared distance weighting.

    Each station row is exploded to the few grid points within ``radius_km``, which avoids a join
    with the full grid. ``step`` is in degrees and must divide 180 evenly.
    """
    if step <= 0 or not math.isclose(180 / step, round(180 / step)):
        raise ValueError("step must be positive and divide 180 degrees")
    yearly_means = complete_years(observations, min_days).select(
        *YEAR_KEY, (F.col("temp_sum") / F.col("row_count")).alias("temp")
    )
    distance = great_circle_km(
        F.col("lat"), F.col("lon"), F.col("grid_lat"), F.col("grid_lon")
    )
    weight = F.pow(F.greatest("distance", F.lit(MIN_WEIGHTING_DISTANCE_KM)), -2)
    return (
        _with_grid_points(
            attach_coordinates(yearly_means, stations), float(step), radius_km
        )
        .withColumn("distance", distance)
        .filter(F.col("distance") <= radius_km)
        .groupBy("year", "grid_lat", "grid_lon")
        .agg(
            F.count("*").alias("station_count"),
            (F.sum(weight * F.col("temp")) / F.sum(weight)).alias("avg_temp"),
        )
    )


def neighbour_correlation(
    observations: DataFrame, stations: DataFrame, min_days: int = 30
) -> DataFrame:
    """Correlate each city's daily temperature change with the mean for other cities in its cell.

    The leave-one-out mean is derived by subtracting the city's own change from the cell total,
    which avoids a pairwise self-join.
    """
    city_window = Window.partitionBy("city").orderBy("date")
    is_consecutive_day = F.datediff("date", F.lag("date").over(city_window)) == 1
    temp_change = F.col("tenths") - F.lag("tenths").over(city_window)
    daily_changes = checkpoint(
        city_days(observations)
        .select("city", "date", tenths(F.col("rounded_temp")).alias("tenths"))
        .select("city", "date", F.when(is_consecutive_day, temp_change).alias("own"))
        .filter(F.col("own").isNotNull())
        .join(stations.select("city", *degree_cell()), "city")
    )
    cell_day_key = [*DEGREE_CELL, "date"]
    cell_totals = (
        daily_changes.groupBy(*cell_day_key)
        .agg(F.sum("own").alias("total"), F.count("*").alias("cities"))
        .filter(F.col("cities") > 1)
    )
    both_have_variance = (F.min("own") < F.max("own")) & (
        F.min("peers") < F.max("peers")
    )
    pearson = F.covar_pop("own", "peers") / (
        F.stddev_pop("own") * F.stddev_pop("peers")
    )
    return (
        daily_changes.join(materialize(cell_totals), cell_day_key)
        .withColumn("peers", (F.col("total") - F.col("own")) / (F.col("cities") - 1))
        .groupBy("city")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.when(both_have_variance, pearson).alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )
