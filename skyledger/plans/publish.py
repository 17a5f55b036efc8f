"""Publish job: write the clean observations to shared storage as Parquet, partitioned by year."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.decimals import exact_sum
from skyledger.operators.csv_lines import (
    select_malformed_lines,
    select_valid_rows,
    cast_csv_fields,
)
from skyledger.plans.layout import OutputLayout
from skyledger.plans.load import quarantine_records
from skyledger.schemas import OBSERVATIONS_SCHEMA, TEXT, build_schema
from skyledger.sources.csv_files import read_csv_fields
from skyledger.sources.datasets import Dataset
from skyledger.sources.formats import PARQUET_BY_YEAR
from skyledger.sources.scratch import run_with_row_count

logger = logging.getLogger(__name__)

REJECTED_ROWS_SCHEMA = build_schema(line=TEXT, problem=TEXT)

RowCounter = Callable[[DataFrame], int]


class PublishError(RuntimeError):
    """Raised when the number of rows read back differs from the number written."""


@dataclass(frozen=True)
class PublishReport:
    """The verified row count, the locations of replaced versions, and the rejected row count."""

    row_count: int
    retired: list[str]
    rejected_rows: int = 0


def published_dataset(spark: SparkSession, location: str) -> Dataset:
    """Return the dataset of published observations at ``location``."""
    return Dataset(spark, location, OBSERVATIONS_SCHEMA, PARQUET_BY_YEAR)


def _verify_row_count(
    count_rows: RowCounter | None, read_back: DataFrame, sent_rows: int
) -> None:
    actual_count = count_rows(read_back) if count_rows else read_back.count()
    if actual_count != sent_rows:
        raise PublishError(f"wrote {sent_rows} rows but read {actual_count} back")


def publish_dataset(
    clean_df: DataFrame, location: str, count_rows: RowCounter | None = None
) -> PublishReport:
    """Overwrite the whole dataset, including year partitions absent from ``clean_df``, or raise.

    Readers see the previous version until the new one's row count is verified. Callers that
    already need to scan the new files can pass ``count_rows`` to count them in the same pass.
    """
    dataset = published_dataset(clean_df.sparkSession, location)
    row_count = dataset.replace(clean_df, check=partial(_verify_row_count, count_rows))
    report = PublishReport(row_count, dataset.retired())
    logger.info("published %d rows to %s", report.row_count, location)
    return report


def publish_clean_csv(
    spark: SparkSession, layout: OutputLayout, count_rows: RowCounter | None = None
) -> PublishReport:
    """Publish the clean CSV. If it is missing, fail and leave the previous version in place.

    Cleaning validates only some fields, so rows with other malformed fields are quarantined here.
    """
    try:
        typed_df = cast_csv_fields(read_csv_fields(spark, layout.clean))
    except FileNotFoundError as error:
        raise FileNotFoundError(f"{error}; run the clean job first") from None
    report, total_count = run_with_row_count(
        lambda df: publish_dataset(select_valid_rows(df), layout.published, count_rows),
        typed_df,
    )
    malformed_df = select_malformed_lines(
        typed_df if total_count > report.row_count else typed_df.limit(0)
    )
    rejected_count = quarantine_records(
        malformed_df, Dataset(spark, layout.rejected_rows, REJECTED_ROWS_SCHEMA)
    )
    return replace(report, rejected_rows=rejected_count)


def build_monthly_manifest(observations: DataFrame) -> DataFrame:
    """Compute counts, date ranges and checksums per month for reconciling copies of a dataset."""
    return observations.groupBy("year", "month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("city").alias("city_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        exact_sum("temp_avg").alias("temp_sum"),
        exact_sum("precipitation").alias("precipitation_sum"),
    )
