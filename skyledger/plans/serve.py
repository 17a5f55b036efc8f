"""Serve job: keep the SQL result tables in sync with the corrected observations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.operators.cleaning import clean_observations
from skyledger.plans.analyse import AnalysisReport, analyse
from skyledger.plans.corrections import apply_stored_corrections
from skyledger.plans.layout import OutputLayout
from skyledger.plans.store import StoreReport, expose_result_tables, store_result_tables
from skyledger.rules import (
    DEFAULT_EXTREME_THRESHOLDS,
    VALID_RANGES,
    ExtremeThresholds,
    Ranges,
)


@dataclass(frozen=True)
class ServeReport:
    """The analysis report and the current row count of each table."""

    analysed: AnalysisReport
    stored: StoreReport


def serve_results(
    raw_df: DataFrame,
    layout: OutputLayout,
    database: str | None = None,
    ranges: Ranges = VALID_RANGES,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> ServeReport:
    """Apply stored corrections to ``raw_df``, clean it, and overwrite the JSON results and tables.

    Corrections are applied before cleaning, so an invalid correction drops its reading, and keys
    with no clean rows are deleted from the tables. The tables are registered as views in
    ``database``, or as temporary views if no database is given.
    """
    spark = raw_df.sparkSession
    clean_df = clean_observations(
        apply_stored_corrections(raw_df, layout.corrections), ranges
    )
    analysis_report = analyse(clean_df, layout.results, extremes=extremes)
    store_report = store_result_tables(
        spark, layout.results, layout.tables, drop_stale=True
    )
    expose_result_tables(spark, layout.tables, database)
    return ServeReport(analysis_report, store_report)
