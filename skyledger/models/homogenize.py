"""Detect and correct changepoints (lasting level shifts) from station moves and new instruments.

Nearby stations have similar weather, so the difference between a station and its neighbours is
flat unless something changed on site. Each iteration finds the most significant changepoint in
every city's difference series and aligns all segments with the level of the last one. The search
is iterative because a series can have several changepoints and corrected neighbours are a better
reference. Each iteration marks at least one new changepoint; the search ends when none is found.

A larger network needs more iterations, but the later ones affect few cities. Only the first
iteration compares all cities; later ones recompute only those whose result could change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import MONTHS, YEARS_PER_DECADE, count_days
from skyledger.functions.decimals import exact_mean
from skyledger.models.network import with_anomaly
from skyledger.models.settling import passes
from skyledger.operators.relational import top_n_per_group
from skyledger.operators.rollup import MONTH_KEY, YEAR_KEY
from skyledger.operators.sifting import split_by_bloom_filter
from skyledger.session import session_settings
from skyledger.sizing import limit_task_size
from skyledger.sources.scratch import checkpoint, run_with_row_count, materialize
from skyledger.spatial.neighbours import nearest_stations


@dataclass(frozen=True)
class ChangepointSettings:
    """Parameters for neighbour comparison and changepoint detection."""

    neighbours: int = 5
    # Minimum observed days, and minimum neighbours with data, for a month to be compared.
    min_month_days: int = 20
    min_neighbours: int = 2
    # Minimum compared months on each side, shift magnitude and t statistic for a changepoint.
    min_segment_months: int = 6
    min_step: float = 0.4
    min_strength: float = 6.0


DEFAULT_CHANGEPOINT_SETTINGS = ChangepointSettings()

# Allows DataFrames partitioned by city to be joined on city and period without another shuffle.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def _neighbour_differences(
    monthly: DataFrame, pairs: DataFrame, settings: ChangepointSettings
) -> DataFrame:
    """Compute each city's median seasonally adjusted difference from its neighbours per month.

    Each series is shuffled to its neighbours as one row and exploded only after repartitioning.
    """
    temp = (F.col("avg_temp") + F.col("adjustment")).alias("temp")
    series = monthly.filter("is_comparable").select(
        "city", "period", "month", "is_step", temp
    )
    packed = F.collect_list(F.struct("period", "temp")).alias("packed")
    neighbours = series.groupBy(F.col("city").alias("neighbour")).agg(packed)
    neighbours = neighbours.select(
        "neighbour", "packed.period", F.col("packed.temp").alias("other_temp")
    )
    pairwise_differences = (
        pairs.join(neighbours, "neighbour")
        .repartition("city")
        .select("city", "neighbour", F.inline(F.arrays_zip("period", "other_temp")))
        .join(series.repartition("city"), ["city", "period"])
        .withColumn("gap", F.col("temp") - F.col("other_temp"))
    )
    return (
        with_anomaly(pairwise_differences, ["city", "neighbour"], "gap")
        .groupBy("city", "period", "is_step")
        .agg(F.median("anomaly").alias("departure"), F.count("*").alias("neighbours"))
        .filter(F.col("neighbours") >= settings.min_neighbours)
    )


def _find_strongest_changepoints(
    differences: DataFrame, settings: ChangepointSettings
) -> DataFrame:
    """Return each city's new changepoint with the highest t statistic, if any meets the thresholds."""
    city_window = Window.partitionBy("city")
    preceding_window = city_window.orderBy("period").rowsBetween(
        Window.unboundedPreceding, -1
    )
    departure = F.col("departure")
    n = F.col("n")
    k = F.col("k")
    shift = (F.col("total") - F.col("head")) / (n - k) - F.col("head") / k
    explained_ss = F.col("step") ** 2 * k * (n - k) / n
    residual_var = F.greatest((F.col("scatter") - explained_ss) / (n - 2), F.lit(1e-6))
    candidates = (
        differences.select(
            "city",
            "is_step",
            F.col("period").alias("step_period"),
            F.count("*").over(city_window).alias("n"),
            F.sum(departure).over(city_window).alias("total"),
            (
                F.var_pop(departure).over(city_window) * F.count("*").over(city_window)
            ).alias("scatter"),
            F.count("*").over(preceding_window).alias("k"),
            F.sum(departure).over(preceding_window).alias("head"),
        )
        .filter(~F.col("is_step"))
        .withColumn(
            "step",
            F.when(F.least(k, n - k) >= max(settings.min_segment_months, 2), shift),
        )
        .withColumn(
            "strength",
            F.when(F.col("step").isNotNull(), F.sqrt(explained_ss / residual_var)),
        )
        .filter(
            (F.abs("step") >= settings.min_step)
            & (F.col("strength") >= settings.min_strength)
        )
    )
    strongest = top_n_per_group(
        candidates, ["city"], [F.desc("strength"), "step_period"], 1
    )
    return strongest.select("city", "step_period", "strength")


def _defer_weaker_changepoints(changepoints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Defer a changepoint to a later iteration if a neighbour's stronger one could be its cause."""
    nearby = pairs.join(
        changepoints.select("city", "strength").toDF("neighbour", "rival"), "neighbour"
    )
    neighbour_max = nearby.groupBy("city").agg(F.max("rival").alias("rival"))
    is_strongest = F.col("rival").isNull() | (F.col("strength") >= F.col("rival"))
    return (
        changepoints.join(neighbour_max, "city", "left")
        .filter(is_strongest)
        .select("city", "step_period")
    )


def _update_adjustments(
    monthly: DataFrame, differences: DataFrame, new_changepoints: DataFrame
) -> DataFrame:
    """Mark new changepoints and re-estimate all of a city's shifts, since each biases the others.

    ``has_changed`` flags the months that were updated.
    """
    city_window = Window.partitionBy("city")
    is_step = F.col("is_step") | F.col("period").eqNullSafe(F.col("step_period"))
    shift = F.coalesce(
        F.max_by("level", "period").over(city_window) - F.col("level"), F.lit(0.0)
    )
    state = F.struct("is_step", "adjustment")
    return (
        monthly.repartition("city")
        .join(
            differences.drop("is_step").repartition("city"), ["city", "period"], "left"
        )
        .join(new_changepoints, "city", "left")
        .withColumn("earlier_state", state)
        .withColumn("is_step", is_step)
        .withColumn(
            "stretch", F.count_if("is_step").over(city_window.orderBy("period"))
        )
        .withColumn(
            "level", F.avg("departure").over(Window.partitionBy("city", "stretch"))
        )
        .withColumn("adjustment", F.round(F.col("adjustment") + shift, 2))
        .withColumn("has_changed", state != F.col("earlier_state"))
        .select(*monthly.columns)
    )


def _pairs_to_recompute(
    pairs: DataFrame, monthly: DataFrame, changepoints: DataFrame
) -> DataFrame:
    """Return all pairs for cities with a change, a changed neighbour or a deferred changepoint.

    Every other city has the same differences as before, which produced neither a changepoint nor
    a shift, so Bloom filter false positives are harmless.
    """
    changed = monthly.filter("has_changed").select("city")
    affected_pairs, _ = split_by_bloom_filter(pairs, changed, [F.col("neighbour")])
    active_pairs, _ = split_by_bloom_filter(
        pairs,
        changed.union(affected_pairs.select("city")).union(changepoints.select("city")),
    )
    return active_pairs


def homogenize_temp_series(
    observations: DataFrame,
    stations: DataFrame,
    settings: ChangepointSettings = DEFAULT_CHANGEPOINT_SETTINGS,
) -> DataFrame:
    """Return each city's monthly mean temperature, ``adjustment`` and ``adjusted_temp``.

    ``is_step`` marks the first month at a new level. A city's final segment is not adjusted, nor
    are cities that are missing from ``stations`` or whose series is too short.
    """
    monthly = materialize(
        observations.groupBy(*MONTH_KEY)
        .agg(
            exact_mean("temp_avg").alias("avg_temp"),
            (count_days(F.col("date")) >= settings.min_month_days).alias(
                "is_comparable"
            ),
        )
        .withColumn("period", F.col("year") * 12 + F.col("month"))
        .withColumns({"adjustment": F.lit(0.0), "is_step": F.lit(False)})
        .withColumn("has_changed", F.lit(False))
    )
    month_counts = monthly.filter("is_comparable").groupBy("city").count()
    eligible_cities = month_counts.filter(
        F.col("count") >= 4 * settings.min_segment_months
    )
    network = stations.join(eligible_cities, "city", "left_semi")
    pairs = materialize(
        nearest_stations(network, settings.neighbours).select("city", "neighbour")
    )

    active_pairs = pairs
    active_months = monthly
    inactive_months = monthly.limit(0)
    with limit_task_size(monthly), session_settings(
        monthly.sparkSession, _COPARTITIONED_JOIN_CONF
    ):
        for _ in passes("the search for steps"):
            differences = materialize(
                _neighbour_differences(active_months, active_pairs, settings)
            )
            changepoints, changepoint_count = run_with_row_count(
                checkpoint, _find_strongest_changepoints(differences, settings)
            )
            if not changepoint_count:
                break
            updated = _update_adjustments(
                active_months,
                differences,
                _defer_weaker_changepoints(changepoints, active_pairs),
            )
            monthly = materialize(
                updated.union(inactive_months.withColumn("has_changed", F.lit(False)))
            )
            active_pairs = materialize(
                _pairs_to_recompute(pairs, monthly, changepoints)
            )
            cities = active_pairs.select(
                F.explode(F.array("city", "neighbour")).alias("city")
            )
            active_months, inactive_months = split_by_bloom_filter(monthly, cities)

    adjusted_temp = (F.col("avg_temp") + F.col("adjustment")).alias("adjusted_temp")
    return monthly.select(
        *MONTH_KEY, "avg_temp", "adjustment", adjusted_temp, "is_step"
    )


def adjusted_warming_rates(homogenized: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute each city's least-squares warming rate per decade before and after adjustment.

    Only years with all twelve months are included, and months are weighted equally.
    """
    slope_columns = {
        "raw_slope_per_decade": "avg_temp",
        "adjusted_slope_per_decade": "adjusted_temp",
    }
    return (
        homogenized.groupBy(*YEAR_KEY)
        .agg(
            F.count("*").alias("months"),
            *[F.avg(temp_col).alias(temp_col) for temp_col in slope_columns.values()],
        )
        .filter(F.col("months") == len(MONTHS))
        .groupBy("city")
        .agg(
            F.count("*").cast("int").alias("year_count"),
            *[
                (F.regr_slope(temp_col, "year") * YEARS_PER_DECADE).alias(slope_col)
                for slope_col, temp_col in slope_columns.items()
            ],
        )
        .filter(F.col("year_count") >= min_years)
    )
