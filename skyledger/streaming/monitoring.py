"""Streaming jobs that monitor the feed for extreme weather, rain episodes and reporting gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.dates import consecutive_run_id
from skyledger.functions.decimals import exact_sum
from skyledger.operators.cleaning import clean_observations
from skyledger.operators.relational import with_global_aggregates
from skyledger.operators.spells import explode_extreme_kinds, run_span_aggregates
from skyledger.rules import (
    DEFAULT_EXTREME_THRESHOLDS,
    VALID_RANGES,
    WET_DAY_MM,
    ExtremeThresholds,
    Ranges,
)
from skyledger.schemas import DATE, DOUBLE, INT, TEXT, TIMESTAMP, build_schema
from skyledger.sources.scratch import checkpoint
from skyledger.streaming.job import StreamJob, deduplicate_within_batches

ALERTS_SCHEMA = build_schema(city=TEXT, date=DATE, kind=TEXT, lat=DOUBLE, lon=DOUBLE)
EPISODES_SCHEMA = build_schema(
    city=TEXT,
    start_date=DATE,
    end_date=DATE,
    day_count=INT,
    precipitation=DOUBLE,
    days=ArrayType(build_schema(date=DATE, amount=DOUBLE)),
)
SILENCES_SCHEMA = build_schema(
    city=TEXT, first_seen=TIMESTAMP, last_seen=TIMESTAMP, resumed_at=TIMESTAMP
)

_MICROSECONDS_PER_HOUR = 3_600_000_000


class ExtremeAlerts(StreamJob):
    """Emits one alert per city, date and kind, in the batch where it is first detected."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        stations: DataFrame,
        ranges: Ranges = VALID_RANGES,
        extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
    ) -> None:
        super().__init__(spark, location, ranges)
        self.stations = stations
        self.extremes = extremes
        self.table = self._table("alerts", ALERTS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        alert_key = ["city", "date", "kind"]
        events = explode_extreme_kinds(
            clean_observations(stream, self.ranges), self.extremes
        )
        return deduplicate_within_batches(
            events.select(*alert_key), alert_key
        ).dropDuplicates()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(self.stations.join(batch, "city", "right"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class RainEpisodes(StreamJob):
    """Tracks runs of consecutive wet days per city, using each day's maximum valid precipitation.

    Each batch recomputes only the episodes that contain or are adjacent to its dates, so
    late-arriving data can extend an episode or merge two.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ranges: Ranges = VALID_RANGES,
        wet_mm: float = WET_DAY_MM,
    ) -> None:
        super().__init__(spark, location, ranges)
        self.wet_mm = wet_mm
        self.table = self._keyed_table(
            "rain_episodes", EPISODES_SCHEMA, ["city", "start_date"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        wet_readings = clean_observations(stream, self.ranges).filter(
            F.col("precipitation") >= self.wet_mm
        )
        return wet_readings.groupBy("city", "date").agg(
            F.max("precipitation").alias("amount")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.table.read()
        overlaps_or_adjacent = batch["date"].between(
            F.date_sub("start_date", 1), F.date_add("end_date", 1)
        )
        affected = existing.join(
            batch,
            (existing["city"] == batch["city"]) & overlaps_or_adjacent,
            "left_semi",
        )
        recomputed = (
            affected.select(
                "city", F.col("start_date").alias("old_start"), F.inline("days")
            )
            .unionByName(batch, allowMissingColumns=True)
            .repartition("city")
            .groupBy("city", "date")
            .agg(F.max("amount").alias("amount"), F.max("old_start").alias("old_start"))
            .withColumn("run", consecutive_run_id(["city"]))
            .groupBy("city", "run")
            .agg(
                *run_span_aggregates(),
                exact_sum("amount").alias("precipitation"),
                F.collect_list(F.struct("date", "amount")).alias("days"),
                F.collect_set("old_start").alias("old_starts"),
            )
        )
        stale_start = F.explode(
            F.array_remove("old_starts", F.col("start_date"))
        ).alias("start_date")
        self.table.merge(recomputed, recomputed.select("city", stale_start), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("days")


class SilentStations(StreamJob):
    """Detects gaps longer than ``max_hours`` in which a city sent no rows, valid or invalid.

    The table stores one row per activity session and the gap that follows it. Each batch updates
    only the cities it contains. A city's last gap is open-ended and grows as other cities advance
    the feed time, so durations are computed at read time.
    """

    copies_batches = False

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ranges: Ranges = VALID_RANGES,
        max_hours: int = 48,
    ) -> None:
        super().__init__(spark, location, ranges)
        self.longest_pause = max_hours * _MICROSECONDS_PER_HOUR
        self.table = self._keyed_table(
            "silences", SILENCES_SCHEMA, ["city", "first_seen"]
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A reportable gap cannot fit inside one time bucket, so pre-aggregate by city and bucket.
        bucket = F.floor(F.unix_micros("received_at") / self.longest_pause).alias(
            "period"
        )
        bounds = F.min("received_at").alias("first_seen"), F.max("received_at").alias(
            "last_seen"
        )
        incoming = checkpoint(batch.groupBy("city", bucket).agg(*bounds).drop("period"))
        affected = self.table.read().join(incoming, "city", "left_semi")
        previous = affected.withColumn(
            "old", F.struct("first_seen", "last_seen", "resumed_at")
        )
        sessions = checkpoint(
            self._join_up(previous.unionByName(incoming, allowMissingColumns=True))
        )

        current_values = F.struct("first_seen", "last_seen", "resumed_at")
        stale_start = F.explode(F.array_remove("old.first_seen", F.col("first_seen")))
        self.table.merge(
            sessions.filter(~F.array_contains("old", current_values)),
            sessions.select("city", stale_start.alias("first_seen")),
            batch_id,
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge activity intervals into sessions, collecting the existing rows each covers in ``old``."""
        city_window = Window.partitionBy("city").orderBy("first_seen")
        previous_end = F.max("last_seen").over(
            city_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("first_seen") - F.unix_micros(previous_end)
        return (
            intervals.withColumn("opens", gap_micros > self.longest_pause)
            .withColumn("stretch", F.count_if("opens").over(city_window))
            .groupBy("city", "stretch")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.collect_list("old").alias("old"),
            )
            .withColumn("resumed_at", F.lead("first_seen").over(city_window))
        )

    def result(self) -> DataFrame:
        gap_micros = F.unix_micros(
            F.coalesce("resumed_at", "feed_time")
        ) - F.unix_micros("last_seen")
        gap_hours = (gap_micros / _MICROSECONDS_PER_HOUR).alias("silent_hours")
        return (
            with_global_aggregates(self.table.read(), feed_time=F.max("last_seen"))
            .filter(gap_micros > self.longest_pause)
            .select("city", "last_seen", "resumed_at", gap_hours)
        )
