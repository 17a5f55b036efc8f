"""Data quality job: keep one valid reading per site and day, and quarantine the rest."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.vetting import KEPT, REJECTION_VERDICTS, validate_observations
from skyledger.plans.layout import OutputLayout
from skyledger.rules import VALID_RANGES, Ranges
from skyledger.schemas import OBSERVATIONS_SCHEMA, TEXT, build_schema
from skyledger.sizing import limit_task_size
from skyledger.sources.datasets import Dataset

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationReport:
    """Row counts per validation verdict."""

    verdicts: dict[str, int]


def validated_dataset(spark: SparkSession, layout: OutputLayout) -> Dataset:
    """Return the dataset of readings that passed every check."""
    return Dataset(spark, layout.vetted, OBSERVATIONS_SCHEMA)


def quarantine_dataset(spark: SparkSession, layout: OutputLayout) -> Dataset:
    """Return the dataset of rejected rows, with all original columns plus ``verdict``."""
    return Dataset(
        spark, layout.quarantine, build_schema(OBSERVATIONS_SCHEMA, verdict=TEXT)
    )


def build_validated_dataset(
    raw_df: DataFrame, layout: OutputLayout, ranges: Ranges = VALID_RANGES
) -> ValidationReport:
    """Split all rows of ``raw_df`` into the validated and quarantine datasets, overwriting both."""
    spark = raw_df.sparkSession
    verdict = F.col("verdict")
    metrics = Observation()
    rejection_counts = [
        F.count_if(verdict == name).alias(name) for name in REJECTION_VERDICTS
    ]
    with limit_task_size(raw_df):
        validation_df = validate_observations(raw_df, ranges)
        # This write must run first: it is the only one that scans ``raw_df``, which may itself
        # read from the two datasets being overwritten.
        valid_count = validated_dataset(spark, layout).replace(
            validation_df.filter(verdict == KEPT)
        )
        rejected_df = validation_df.filter(verdict != KEPT).observe(
            metrics, *rejection_counts
        )
        quarantine_dataset(spark, layout).replace(rejected_df)
    report = ValidationReport({KEPT: valid_count, **metrics.get})
    logger.info("vetted into %s: %s", layout.vetted, report)
    return report
