"""Extreme-weather days, spells and records. Each operator takes clean observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import consecutive_run_id
from skyledger.functions.decimals import from_tenths, tenths
from skyledger.operators.daily import city_days, city_series
from skyledger.operators.relational import alias_columns
from skyledger.rules import DEFAULT_EXTREME_THRESHOLDS, WET_DAY_MM, ExtremeThresholds


def run_span_aggregates() -> list[Column]:
    """Build aggregates for a run's start date, end date and length. Assumes one row per date."""
    return [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").cast("int").alias("day_count"),
    ]


def _filter_extreme_rows(
    observations: DataFrame, extremes: ExtremeThresholds
) -> DataFrame:
    is_heat, is_cold, is_heavy_rain = extremes.flags().values()
    return observations.filter(is_heat | is_cold | is_heavy_rain)


def extreme_day_flags(
    observations: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Return the rows counted as extreme weather, with a flag for each kind."""
    flags = {f"is_{kind}": flag for kind, flag in extremes.flags().items()}
    return _filter_extreme_rows(observations, extremes).select(
        "city", "date", "temp_max", "temp_min", "precipitation", *alias_columns(flags)
    )


def explode_extreme_kinds(
    observations: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> DataFrame:
    """Explode each extreme row into one row per matching ``kind``: heat, cold or heavy_rain."""
    kinds = F.array(*[F.when(flag, kind) for kind, flag in extremes.flags().items()])
    exploded = _filter_extreme_rows(observations, extremes).withColumn(
        "kind", F.explode(kinds)
    )
    return exploded.filter(F.col("kind").isNotNull())


def extreme_spells(
    observations: DataFrame,
    min_days: int = 3,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> DataFrame:
    """Find heat waves and cold spells with their peak temperature. A missing date ends a spell."""
    peak = F.when(F.col("kind") == "heat", F.max("high")).otherwise(F.min("low"))
    return (
        explode_extreme_kinds(observations, extremes)
        .filter(F.col("kind").isin("heat", "cold"))
        .groupBy("city", "kind", "date")
        .agg(F.max("temp_max").alias("high"), F.min("temp_min").alias("low"))
        .withColumn("run", consecutive_run_id(["city", "kind"]))
        .groupBy("city", "kind", "run")
        .agg(*run_span_aggregates(), peak.alias("peak_temp"))
        .filter(F.col("day_count") >= min_days)
        .drop("run")
    )


def longest_dry_spells(
    observations: DataFrame, wet_threshold_mm: float = WET_DAY_MM
) -> DataFrame:
    """Find the longest run of dry dates per city and year, breaking ties by latest start date."""
    run_keys = ["city", "year", "is_dry"]
    dry_spell = F.when(F.col("is_dry"), F.struct("day_count", "start_date", "end_date"))
    return (
        city_days(observations)
        .withColumns(
            {"year": F.year("date"), "is_dry": F.col("rain") < wet_threshold_mm}
        )
        .withColumn("run", consecutive_run_id(run_keys))
        .groupBy(*run_keys, "run")
        .agg(*run_span_aggregates())
        .groupBy("city", "year")
        .agg(F.max(dry_spell).alias("longest"))
        .select("city", "year", "longest.*")
        .fillna({"day_count": 0})
    )


def max_rolling_precipitation(observations: DataFrame, days: int = 5) -> DataFrame:
    """Find the maximum precipitation over ``days`` consecutive dates, per city and end year."""
    city_window = Window.partitionBy("city").orderBy("date")
    rolling_total = F.sum(tenths(F.col("precipitation"))).over(
        city_window.rowsBetween(1 - days, 0)
    )
    span_days = F.datediff("date", F.lag("date", days - 1).over(city_window)) + 1
    return (
        city_series(observations, precipitation=F.max)
        .select(
            "city",
            "date",
            from_tenths(rolling_total).alias("precipitation"),
            span_days.alias("span"),
        )
        .filter(F.col("span") == days)
        .groupBy("city", F.year("date").alias("year"))
        .agg(
            F.max(F.struct("precipitation", F.col("date").alias("end_date"))).alias(
                "wettest"
            )
        )
        .select("city", "year", "wettest.*")
    )


def record_breaking_days(observations: DataFrame) -> DataFrame:
    """Find dates that break the city's previous record high or low for that calendar month.

    The first year with data for a city and month only establishes the baseline.
    """
    month_window = Window.partitionBy("city", F.month("date")).orderBy("date")
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_record_candidate(kind: str, is_record: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            F.col(kind).alias("record_temp"),
            F.col(f"standing_{kind}").alias("previous_record"),
            is_record.alias("is_record"),
        )

    record_candidates = F.array(
        build_record_candidate("high", F.col("high") > F.col("standing_high")),
        build_record_candidate("low", F.col("low") < F.col("standing_low")),
    )
    return (
        city_days(observations)
        .withColumns(
            {
                "standing_high": F.max("high").over(preceding_window),
                "standing_low": F.min("low").over(preceding_window),
                "first_date": F.min("date").over(preceding_window),
            }
        )
        .filter(F.year("date") > F.year("first_date"))
        .select("city", "date", F.inline(record_candidates))
        .filter("is_record")
        .drop("is_record")
    )


def relative_extreme_days(observations: DataFrame, tail_percent: int = 10) -> DataFrame:
    """Count the dates in the warm or cold tail of their calendar month, per city and year.

    The thresholds are the nearest-rank percentiles of the city's highs and lows for that month
    over all years. Each collected array holds at most 31 entries per year.
    """

    def get_percentile(field: str, percent: int) -> Column:
        rank = F.ceil(F.size("days") * percent / 100).cast("int")
        return F.element_at(F.sort_array(f"days.{field}"), F.greatest(rank, F.lit(1)))

    return (
        city_days(observations)
        .groupBy("city", F.month("date"))
        .agg(
            F.collect_list(F.struct(F.year("date").alias("year"), "high", "low")).alias(
                "days"
            )
        )
        .withColumns(
            {
                "warm_limit": get_percentile("high", 100 - tail_percent),
                "cold_limit": get_percentile("low", tail_percent),
            }
        )
        .select("city", "warm_limit", "cold_limit", F.inline("days"))
        .groupBy("city", "year")
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.count_if(F.col("high") > F.col("warm_limit"))
            .cast("int")
            .alias("warm_days"),
            F.count_if(F.col("low") < F.col("cold_limit"))
            .cast("int")
            .alias("cold_nights"),
        )
    )
