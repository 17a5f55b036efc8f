"""Streaming jobs that upsert into keyed result tables. Each batch writes only the keys it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from skyledger.operators.cleaning import clean_observations, is_clean
from skyledger.operators.corrections import UPDATE_ORDER, get_latest_updates
from skyledger.operators.pruning import month_range_predicate
from skyledger.operators.relational import last_per_key
from skyledger.operators.rollup import (
    MONTH_KEY,
    RECORD_COLUMNS,
    YEAR_KEY,
    rollup,
    aggregate_totals,
)
from skyledger.operators.summaries import (
    EXTREME_DAY_COLUMNS,
    rounded_mean,
    rounded_total,
)
from skyledger.rules import (
    DEFAULT_EXTREME_THRESHOLDS,
    VALID_RANGES,
    ExtremeThresholds,
    Ranges,
)
from skyledger.schemas import (
    DATE,
    DOUBLE,
    FEED_SCHEMA,
    INT,
    LONG,
    OBSERVATIONS_SCHEMA,
    READING_KEY,
    TEXT,
    build_schema,
)
from skyledger.sources.formats import empty_dataframe
from skyledger.sources.scratch import checkpoint
from skyledger.streaming.job import StreamJob

_MONTH_KEY_SCHEMA = build_schema(city=TEXT, year=INT, month=INT)
_READINGS_SCHEMA = build_schema(
    _MONTH_KEY_SCHEMA,
    lat=DOUBLE,
    lon=DOUBLE,
    date=DATE,
    temp_avg=DOUBLE,
    precipitation=DOUBLE,
    is_clean=BooleanType(),
)
MONTHLY_SUMMARY_SCHEMA = build_schema(
    _MONTH_KEY_SCHEMA, row_count=LONG, avg_temp=DOUBLE, precipitation=DOUBLE
)


class LatestConditions(StreamJob):
    """Keeps each city's latest valid update by date, ignoring older dates and invalid corrections."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, ranges: Ranges = VALID_RANGES
    ) -> None:
        super().__init__(spark, location, ranges)
        self.table = self._keyed_table("latest_conditions", FEED_SCHEMA, ["city"])

    def transform(self, stream: DataFrame) -> DataFrame:
        clean = clean_observations(stream, self.ranges)
        return last_per_key(clean, ["city"], ["date", *UPDATE_ORDER])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class AnnualResults(StreamJob):
    """Incrementally maintains means, totals, record values and extreme-day counts per city and year.

    The table stores running totals alongside the derived metrics, and each batch's rollup is
    merged into those totals.
    """

    input_schema = OBSERVATIONS_SCHEMA
    copies_batches = False

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        ranges: Ranges = VALID_RANGES,
        extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
    ) -> None:
        super().__init__(spark, location, ranges)
        self.extremes = extremes
        self.figures = {
            "avg_temp": rounded_mean("temp_sum"),
            "avg_humidity": rounded_mean("humidity_sum"),
            "total_precipitation": rounded_total("precipitation_sum"),
        }
        empty_result = self.reduce(
            empty_dataframe(spark, OBSERVATIONS_SCHEMA)
        ).withColumns(self.figures)
        self.table = self._keyed_table(
            "annual_results", empty_result.schema, YEAR_KEY, ["year"]
        )

    def reduce(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch's valid rows into totals per city and year."""
        return rollup(clean_observations(batch, self.ranges), YEAR_KEY, self.extremes)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(self.reduce(batch))
        (years,) = batch_totals.agg(F.collect_set("year")).first()
        existing = (
            self.table.read().filter(F.col("year").isin(years)).drop(*self.figures)
        )
        affected = existing.join(batch_totals, list(YEAR_KEY), "left_semi")
        merged = rollup(affected.unionByName(batch_totals), YEAR_KEY)
        self.table.merge(merged.withColumns(self.figures), batch_id=batch_id)

    def result(self) -> DataFrame:
        output_columns = [
            *YEAR_KEY,
            *self.figures,
            *RECORD_COLUMNS,
            *EXTREME_DAY_COLUMNS,
        ]
        return (
            self.table.read()
            .select(*output_columns)
            .withColumnsRenamed(EXTREME_DAY_COLUMNS)
        )


class MonthlySummary(StreamJob):
    """Maintains monthly temperature and precipitation, with corrections replacing earlier readings.

    An invalid correction retracts the reading, and a month with no readings is deleted. State holds
    the latest version of each reading. Each batch upserts its readings and recomputes the affected
    months for each city, without reading other months.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, location: str, ranges: Ranges = VALID_RANGES
    ) -> None:
        super().__init__(spark, location, ranges)
        self.readings = self._keyed_table(
            "standing_readings", _READINGS_SCHEMA, READING_KEY, ["date"]
        )
        self.table = self._keyed_table(
            "monthly_summary", MONTHLY_SUMMARY_SCHEMA, MONTH_KEY
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        validated = stream.withColumn("is_clean", is_clean(stream, self.ranges))
        return get_latest_updates(
            validated.select(*_READINGS_SCHEMA.names, *UPDATE_ORDER)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        keys = list(MONTH_KEY)
        self.readings.merge(batch, batch_id=batch_id)
        affected_keys = batch.select(*keys).distinct()
        valid_readings = self.readings.read().filter(
            month_range_predicate(batch) & F.col("is_clean")
        )
        affected_readings = valid_readings.join(affected_keys, keys, "left_semi")
        totals = aggregate_totals(
            affected_readings, keys, "temp_sum", "precipitation_sum"
        )
        metrics = {
            "avg_temp": rounded_mean("temp_sum"),
            "precipitation": rounded_total("precipitation_sum"),
        }
        summary = checkpoint(
            totals.withColumns(metrics).join(affected_keys, keys, "right")
        )
        has_readings = F.col("row_count").isNotNull()
        self.table.merge(
            summary.filter(has_readings), summary.filter(~has_readings), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()
