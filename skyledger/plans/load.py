"""Load jobs: parse landed data into typed rows and quarantine malformed records."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.csv_lines import (
    select_malformed_lines,
    select_valid_rows,
    parse_csv_lines,
)
from skyledger.operators.payloads import (
    USABLE,
    flatten_daily_payloads,
    malformed_payloads,
)
from skyledger.operators.responses import parse_responses
from skyledger.schemas import PAYLOADS_SCHEMA, RESPONSES_SCHEMA, TEXT, build_schema
from skyledger.sources.csv_files import read_csv_lines
from skyledger.sources.datasets import Dataset
from skyledger.sources.scratch import materialize

logger = logging.getLogger(__name__)

REJECTED_PAYLOADS_SCHEMA = build_schema(PAYLOADS_SCHEMA, verdict=TEXT)
REJECTED_RESPONSES_SCHEMA = build_schema(RESPONSES_SCHEMA, verdict=TEXT)
REJECTED_LINES_SCHEMA = build_schema(file_name=TEXT, line=TEXT, problem=TEXT)


class MalformedInputError(ValueError):
    """Raised when a load in strict mode encounters malformed records."""


@dataclass(frozen=True)
class LoadResult:
    """The loaded rows and the number of quarantined input records."""

    rows: DataFrame
    rejected_count: int


def quarantine_records(
    rejected_df: DataFrame, table: Dataset, strict: bool = False
) -> int:
    """Overwrite ``table`` with the rejected records and count them. If ``strict``, raise on any."""
    rejected_count = table.replace(rejected_df)
    if rejected_count:
        message = (
            f"{rejected_count} unreadable records were set aside in {table.location}"
        )
        if strict:
            raise MalformedInputError(message)
        logger.warning(message)
    return rejected_count


def load_payloads(
    payloads: DataFrame, rejected_location: str, strict: bool = False
) -> LoadResult:
    """Flatten usable payloads to one row per day. Payloads without days are skipped silently."""
    rejected_table = Dataset(
        payloads.sparkSession, rejected_location, REJECTED_PAYLOADS_SCHEMA
    )
    rejected_count = quarantine_records(
        malformed_payloads(payloads), rejected_table, strict
    )
    return LoadResult(flatten_daily_payloads(payloads), rejected_count)


def load_response_payloads(
    responses: DataFrame, rejected_location: str, strict: bool = False
) -> LoadResult:
    """Load valid responses with their ``daily`` arrays. Each body is parsed only once."""
    is_valid = F.col("verdict") == USABLE
    parsed_df = materialize(
        parse_responses(responses).withColumn("body", F.when(~is_valid, F.col("body")))
    )
    rejected_table = Dataset(
        responses.sparkSession, rejected_location, REJECTED_RESPONSES_SCHEMA
    )
    return LoadResult(
        parsed_df.filter(is_valid),
        quarantine_records(parsed_df.filter(~is_valid), rejected_table, strict),
    )


def load_responses(
    responses: DataFrame, rejected_location: str, strict: bool = False
) -> LoadResult:
    """Flatten valid responses to one row per day."""
    valid_responses = load_response_payloads(responses, rejected_location, strict)
    return LoadResult(
        flatten_daily_payloads(valid_responses.rows, id_column="response_id"),
        valid_responses.rejected_count,
    )


def load_published_csv(
    spark: SparkSession, location: str, rejected_location: str, strict: bool = False
) -> LoadResult:
    """Load typed observations from the CSV files at ``location``. Each line is parsed only once."""
    malformed_line = F.when(F.col("problem").isNotNull(), F.col("line"))
    parsed_df = materialize(
        parse_csv_lines(read_csv_lines(spark, location)).withColumn(
            "line", malformed_line
        )
    )
    rejected_table = Dataset(spark, rejected_location, REJECTED_LINES_SCHEMA)
    return LoadResult(
        select_valid_rows(parsed_df),
        quarantine_records(select_malformed_lines(parsed_df), rejected_table, strict),
    )
