"""Streaming ingestion and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.cleaning import first_failed_field
from skyledger.operators.normalize import normalize_observations
from skyledger.operators.payloads import malformed_payloads, with_verdict
from skyledger.plans.load import REJECTED_PAYLOADS_SCHEMA
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.schemas import (
    FEED_SCHEMA,
    INT,
    LONG,
    OBSERVATIONS_SCHEMA,
    PAYLOADS_SCHEMA,
    TEXT,
    build_schema,
)
from skyledger.session import run_concurrently
from skyledger.sources.scratch import checkpoint
from skyledger.sources.tables import Table
from skyledger.streaming.job import StreamJob, deduplicate_within_batches

INGESTED_DAYS_SCHEMA = build_schema(
    build_schema(payload_id=LONG, seq=INT), OBSERVATIONS_SCHEMA
)


def _append_all(
    spark: SparkSession, batch_id: int, *outputs: tuple[Table, DataFrame]
) -> None:
    def append(index: int) -> None:
        table, df = outputs[index]
        table.append(df, batch_id)

    run_concurrently(spark, append, range(len(outputs)))


class PayloadIngest(StreamJob):
    """Stateless job that flattens, normalises and validates incoming payloads."""

    input_schema = PAYLOADS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        stations: DataFrame,
        ranges: Ranges = VALID_RANGES,
    ) -> None:
        super().__init__(spark, location, ranges)
        self.stations = stations
        self.clean_days = self._table("clean_days", INGESTED_DAYS_SCHEMA)
        self.rejected_days = self._table(
            "rejected_days", build_schema(INGESTED_DAYS_SCHEMA, failed_field=TEXT)
        )
        self.malformed = self._table("malformed_payloads", REJECTED_PAYLOADS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_verdict(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        daily_df = normalize_observations(batch, self.stations)
        validated = checkpoint(
            daily_df.withColumn(
                "failed_field", first_failed_field(daily_df, self.ranges)
            )
        )
        is_clean = F.col("failed_field").isNull()
        _append_all(
            self.spark,
            batch_id,
            (self.clean_days, validated.filter(is_clean)),
            (self.rejected_days, validated.filter(~is_clean)),
            (self.malformed, malformed_payloads(batch)),
        )

    def result(self) -> DataFrame:
        return self.clean_days.read()


class CleanFeed(StreamJob):
    """Deduplicates updates by ``update_id`` and routes each to the clean or quarantine table."""

    def __init__(
        self, spark: SparkSession, location: str, ranges: Ranges = VALID_RANGES
    ) -> None:
        super().__init__(spark, location, ranges)
        self.clean = self._table("clean", FEED_SCHEMA)
        self.quarantine = self._table(
            "quarantine", build_schema(FEED_SCHEMA, failed_field=TEXT)
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        updates = deduplicate_within_batches(stream, ["update_id"]).dropDuplicates(
            ["update_id"]
        )
        return updates.withColumn(
            "failed_field", first_failed_field(updates, self.ranges)
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_clean = F.col("failed_field").isNull()
        _append_all(
            self.spark,
            batch_id,
            (self.clean, batch.filter(is_clean)),
            (self.quarantine, batch.filter(~is_clean)),
        )

    def result(self) -> DataFrame:
        """Return the union of both tables, with each row's table name in ``destination``."""
        clean = self.clean.read().withColumn("destination", F.lit("clean"))
        quarantined = self.quarantine.read().withColumn(
            "destination", F.lit("quarantine")
        )
        return clean.unionByName(quarantined, allowMissingColumns=True)
