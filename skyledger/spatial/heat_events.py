"""Detect heat events that span adjacent grid cells and consecutive days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import consecutive_run_id
from skyledger.functions.geo import DEGREE_CELL, degree_cell
from skyledger.operators.spells import run_span_aggregates
from skyledger.rules import DEFAULT_EXTREME_THRESHOLDS, ExtremeThresholds
from skyledger.sources.scratch import checkpoint
from skyledger.spatial.components import with_component

_NEIGHBOUR_OFFSETS = [
    [lat_offset, lon_offset]
    for lat_offset in (-1, 0, 1)
    for lon_offset in (-1, 0, 1)
    if lat_offset or lon_offset
]


def _find_hot_runs(observations: DataFrame, thresholds: ExtremeThresholds) -> DataFrame:
    """Return runs of consecutive hot days per one-degree cell, each identified by ``node``."""
    return (
        observations.filter(thresholds.flags()["heat"])
        .groupBy(*degree_cell(), "date")
        .agg(F.max("temp_max").alias("peak_temp"))
        .withColumn("run", consecutive_run_id(DEGREE_CELL))
        .groupBy(*DEGREE_CELL, "run")
        .agg(*run_span_aggregates(), F.max("peak_temp").alias("peak_temp"))
        .withColumn("node", F.struct("start_date", *DEGREE_CELL))
    )


def _build_adjacency_edges(runs: DataFrame) -> DataFrame:
    """Connect runs in adjacent cells if one starts during the other or the day after it ends."""
    shifted_starts = runs.withColumn(
        "step", F.explode(F.lit(_NEIGHBOUR_OFFSETS))
    ).select(
        F.col("node").alias("a"),
        (F.col("south") + F.col("step")[0]).alias("south"),
        (F.col("west") + F.col("step")[1]).alias("west"),
        F.unix_date("start_date").alias("day"),
    )
    extended_day_range = F.sequence(
        F.unix_date("start_date"), F.unix_date("end_date") + 1
    )
    run_days = runs.select(
        F.col("node").alias("b"),
        *DEGREE_CELL,
        F.explode(extended_day_range).alias("day"),
    )
    return shifted_starts.join(run_days, [*DEGREE_CELL, "day"]).select("a", "b")


def regional_heat_events(
    observations: DataFrame, thresholds: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Return one row per connected component of hot cell-days, with its start, extent and peak.

    Cell-days are adjacent if latitude, longitude and date each differ by at most one step.
    Longitudes do not wrap at the antimeridian.
    """
    runs = checkpoint(_find_hot_runs(observations, thresholds))
    earliest_run = F.min("node")
    return (
        with_component(runs, "node", _build_adjacency_edges(runs))
        .groupBy("component")
        .agg(
            earliest_run["start_date"].alias("start_date"),
            earliest_run["south"].cast("int").alias("start_lat"),
            earliest_run["west"].cast("int").alias("start_lon"),
            F.max("end_date").alias("end_date"),
            F.sum("day_count").alias("cell_days"),
            F.count_distinct(*DEGREE_CELL).alias("cell_count"),
            F.max("peak_temp").alias("peak_temp"),
        )
        .drop("component")
    )
