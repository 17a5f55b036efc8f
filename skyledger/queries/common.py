"""Input helpers shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.cleaning import clean_observations
from skyledger.sources.csv_files import write_csv_lines
from skyledger.sources.inputs import read_input
from skyledger.sources.scratch import new_scratch_folder


def read_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the observations that pass the default validation rules."""
    return clean_observations(read_input(spark, data_dir, "observations"))


def unpack_csv_archive(spark: SparkSession, data_dir: str) -> str:
    """Write the archived CSV lines out as files and return their folder."""
    folder = new_scratch_folder(spark, "csv")
    write_csv_lines(read_input(spark, data_dir, "csv_lines"), folder)
    return folder
