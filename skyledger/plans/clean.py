"""Clean job: keep the raw rows whose measures are valid, and write them as CSV."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import clean_observations
from skyledger.plans.collect import CollectReport, collect_observations
from skyledger.plans.corrections import apply_stored_corrections
from skyledger.plans.layout import OutputLayout
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.sources.csv_files import (
    is_compressed,
    read_csv_fields,
    write_observations_csv,
)
from skyledger.sources.scratch import run_with_row_count

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanReport:
    """Row counts from one run of the clean job."""

    total_rows: int
    removed_rows: int
    kept_rows: int


@dataclass(frozen=True)
class IngestReport:
    """Reports from the collect and clean stages."""

    collected: CollectReport
    cleaned: CleanReport


def write_clean_csv(
    raw_df: DataFrame,
    location: str,
    ranges: Ranges = VALID_RANGES,
    compress: bool | None = None,
) -> CleanReport:
    """Overwrite the clean CSV with the valid rows of ``raw_df``, counting rows in the same pass.

    String-typed rows are written verbatim. ``compress`` controls gzip compression and defaults
    to the compression of the files being replaced.
    """
    valid_count, total_count = run_with_row_count(
        lambda df: write_observations_csv(
            clean_observations(df, ranges), location, compress
        ),
        raw_df,
    )
    report = CleanReport(total_count, total_count - valid_count, valid_count)
    logger.info("cleaned into %s: %s", location, report)
    return report


def collect_and_clean(
    stations: DataFrame,
    payloads: DataFrame,
    layout: OutputLayout,
    initial: DataFrame | None = None,
    ranges: Ranges = VALID_RANGES,
    compress: bool = True,
) -> IngestReport:
    """Collect pending stations, then rebuild the clean CSV from the full, corrected raw table.

    The clean CSV is rebuilt even if nothing was collected, to recover from a run interrupted
    between the two writes. Its compression matches the raw table, including uncompressed CSV
    written by another tool. ``compress`` only applies when the raw table is first created.
    """
    spark = stations.sparkSession
    collect_report = collect_observations(
        stations, payloads, layout, initial, compress=compress
    )
    raw_df = read_csv_fields(spark, layout.raw)
    corrected_df = apply_stored_corrections(raw_df, layout.corrections)
    clean_report = write_clean_csv(
        corrected_df, layout.clean, ranges, is_compressed(spark, layout.raw)
    )
    return IngestReport(collect_report, clean_report)
