"""Analysis job: compute the results from one scan of the observations and save them as JSON."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.csv_lines import parse_csv_lines
from skyledger.operators.rollup import MONTH_KEY, YEAR_KEY, monthly_rollup, rollup
from skyledger.plans.load import REJECTED_LINES_SCHEMA, quarantine_records
from skyledger.results import RESULT_SPECS
from skyledger.rules import DEFAULT_EXTREME_THRESHOLDS, ExtremeThresholds
from skyledger.schemas import LONG, build_schema
from skyledger.sources.csv_files import read_csv_lines
from skyledger.sources.datasets import Dataset
from skyledger.sources.filesystem import join_path
from skyledger.sources.json_results import export_result_files, write_results_json
from skyledger.sources.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisReport:
    """The number of observations analysed and of records saved per result."""

    input_rows: int
    records: dict[str, int]


class MaterializedRollup(NamedTuple):
    """A materialized rollup and its input row count."""

    totals: DataFrame
    input_rows: int


def write_monthly_rollup(
    observations: DataFrame,
    location: str,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> Dataset:
    """Overwrite the monthly rollup table, which can also be used as input to ``analyse``."""
    rollup_df = monthly_rollup(observations, extremes)
    table = Dataset(observations.sparkSession, location, rollup_df.schema)
    table.replace(rollup_df)
    return table


def _materialize_rollup(
    rollup_df: DataFrame, count_filter: Column
) -> tuple[DataFrame, int]:
    """Materialize a rollup and count the input rows matching ``count_filter`` in the same pass."""
    metrics = Observation()
    row_count = F.zeroifnull(F.sum(F.when(count_filter, F.col("row_count"))))
    return (
        materialize(rollup_df.observe(metrics, row_count.alias("rows"))),
        metrics.get["rows"],
    )


def materialize_monthly_rollup(
    observations: DataFrame, extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS
) -> MaterializedRollup:
    """Eagerly compute the monthly rollup for a later call to ``analyse``."""
    return MaterializedRollup(
        *_materialize_rollup(monthly_rollup(observations, extremes), F.lit(True))
    )


def _save_results(
    rollup_df: DataFrame, input_rows: int, location: str, result_names: Collection[str]
) -> AnalysisReport:
    record_counts = write_results_json(
        {name: RESULT_SPECS[name].compute(rollup_df) for name in result_names}, location
    )
    report = AnalysisReport(input_rows, record_counts)
    logger.info("saved results to %s: %s", location, report)
    return report


def analyse(
    observations: DataFrame | MaterializedRollup,
    location: str,
    result_names: Collection[str] = tuple(RESULT_SPECS),
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> AnalysisReport:
    """Compute and save the named results (all ten by default). Assumes clean observations.

    Also accepts the output of ``materialize_monthly_rollup``, in which case the thresholds
    used to build that rollup apply and ``extremes`` is ignored.
    """
    if isinstance(observations, MaterializedRollup):
        return _save_results(*observations, location, result_names)
    use_yearly_grain = all(
        set(RESULT_SPECS[name].keys) <= set(YEAR_KEY) for name in result_names
    )
    rollup_df = rollup(
        observations, YEAR_KEY if use_yearly_grain else MONTH_KEY, extremes
    )
    return _save_results(
        *_materialize_rollup(rollup_df, F.lit(True)), location, result_names
    )


def export_results(
    observations: DataFrame,
    folder: str,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> AnalysisReport:
    """Like ``analyse``, but write each result as a single JSON array file, ``<name>.json``."""
    rollup_df, input_rows = _materialize_rollup(
        monthly_rollup(observations, extremes), F.lit(True)
    )
    results = {name: spec.compute(rollup_df) for name, spec in RESULT_SPECS.items()}
    report = AnalysisReport(input_rows, export_result_files(results, folder))
    logger.info("exported results to %s: %s", folder, report)
    return report


def run_all_analyses(
    spark: SparkSession,
    csv_location: str,
    location: str,
    strict: bool = False,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
) -> AnalysisReport:
    """Analyse published CSV files in one pass over their lines.

    Each distinct malformed line forms its own group in the rollup. It is quarantined in
    ``rejected_lines`` alongside the results, with its occurrence count as ``row_count``.
    """
    is_valid = F.col("problem").isNull()
    rejection_columns = {
        name: F.when(~is_valid, F.col(name)) for name in REJECTED_LINES_SCHEMA.names
    }
    parsed_df = parse_csv_lines(read_csv_lines(spark, csv_location)).withColumns(
        rejection_columns
    )
    rollup_df, input_rows = _materialize_rollup(
        rollup(parsed_df, [*MONTH_KEY, *rejection_columns], extremes), is_valid
    )
    schema = build_schema(REJECTED_LINES_SCHEMA, row_count=LONG)
    rejected_table = Dataset(spark, join_path(location, "rejected_lines"), schema)
    quarantine_records(rollup_df.filter(~is_valid), rejected_table, strict)
    return _save_results(rollup_df.filter(is_valid), input_rows, location, RESULT_SPECS)
