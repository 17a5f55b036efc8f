"""End-to-end pipeline: collect, clean, publish, analyse and store."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.decimals import exact_sum
from skyledger.operators.csv_lines import select_valid_rows, cast_csv_fields
from skyledger.operators.exports import checksum_value
from skyledger.plans.analyse import (
    AnalysisReport,
    MaterializedRollup,
    analyse,
    materialize_monthly_rollup,
)
from skyledger.plans.clean import IngestReport, collect_and_clean
from skyledger.plans.layout import OutputLayout
from skyledger.plans.publish import PublishReport, publish_clean_csv, published_dataset
from skyledger.plans.store import StoreReport, read_result_tables, store_result_tables
from skyledger.rules import (
    DEFAULT_EXTREME_THRESHOLDS,
    VALID_RANGES,
    ExtremeThresholds,
    Ranges,
)
from skyledger.sources.csv_files import csv_table, read_csv_fields
from skyledger.sources.json_results import read_results_json

logger = logging.getLogger(__name__)

Report = TypeVar("Report")


@dataclass(frozen=True)
class RunReport:
    """Per-stage reports. A failed optional stage has a warning instead of a report."""

    ingested: IngestReport
    published: PublishReport | None
    analysed: AnalysisReport
    stored: StoreReport | None
    warnings: list[str]


def run_pipeline(
    stations: DataFrame,
    payloads: DataFrame,
    layout: OutputLayout,
    initial: DataFrame | None = None,
    ranges: Ranges = VALID_RANGES,
    extremes: ExtremeThresholds = DEFAULT_EXTREME_THRESHOLDS,
    drop_stale: bool = False,
    compress: bool = True,
) -> RunReport:
    """Run the stages in order. Reruns are idempotent, even after an interruption at any point.

    The JSON results are the primary output, so failures in collect, clean or analyse raise.
    Publish and store only write additional copies, so their failures become warnings. If
    publishing fails, the analysis falls back to the clean CSV. ``drop_stale`` deletes keys that
    no longer have a result from the stored tables. ``compress`` gzips a new raw table and its
    clean copy, which account for nearly all of a run's output when uncompressed.
    """
    spark = stations.sparkSession
    warnings: list[str] = []
    published_rollup: MaterializedRollup | None = None

    def run_optional_stage(stage: str, action: Callable[[], Report]) -> Report | None:
        try:
            return action()
        except Exception as error:
            logger.warning(
                "%s failed; the run goes on without it", stage, exc_info=True
            )
            warnings.append(f"{stage} failed: {error}")
            return None

    def aggregate_and_count(published_df: DataFrame) -> int:
        """Build the analysis rollup and count the published rows for verification in one scan."""
        nonlocal published_rollup
        published_rollup = materialize_monthly_rollup(published_df, extremes)
        return published_rollup.input_rows

    ingest_report = collect_and_clean(
        stations, payloads, layout, initial, ranges, compress
    )
    publish_report = run_optional_stage(
        "publish", lambda: publish_clean_csv(spark, layout, aggregate_and_count)
    )
    if publish_report:
        source = published_rollup
    else:
        source = select_valid_rows(
            cast_csv_fields(read_csv_fields(spark, layout.clean))
        )
    analysis_report = analyse(source, layout.results, extremes=extremes)
    store_report = run_optional_stage(
        "store",
        lambda: store_result_tables(spark, layout.results, layout.tables, drop_stale),
    )
    return RunReport(
        ingest_report, publish_report, analysis_report, store_report, warnings
    )


def audit_outputs(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Return the row count, city count and checksum of each pipeline output, even if empty."""
    stages = {
        "raw": {"observations": csv_table(spark, layout.raw).read()},
        "clean": {"observations": csv_table(spark, layout.clean).read()},
        "published": {
            "observations": published_dataset(spark, layout.published).read()
        },
        "saved": read_results_json(spark, layout.results),
        "stored": read_result_tables(spark, layout.tables),
    }
    labels, labelled_dfs = [], []
    for stage, datasets in stages.items():
        for name, df in datasets.items():
            label_columns = [F.lit(stage).alias("stage"), F.lit(name).alias("dataset")]
            labels.append(F.struct(*label_columns))
            labelled_dfs.append(
                df.select(*label_columns, "city", checksum_value(df).alias("amount"))
            )
    stats_df = (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("stage", "dataset")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("city").alias("city_count"),
            exact_sum("amount").alias("check_sum"),
        )
    )
    return (
        spark.tvf.inline(F.array(*labels))
        .join(stats_df, ["stage", "dataset"], "left")
        .fillna(0)
    )
