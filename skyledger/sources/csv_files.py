"""Read and write observation CSV files, including those produced by other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.csv_lines import select_valid_rows, parse_csv_lines
from skyledger.schemas import OBSERVATION_TEXT_SCHEMA, OBSERVATIONS_SCHEMA
from skyledger.sources.datasets import Dataset, resolve_data_paths, require_data_paths
from skyledger.sources.filesystem import join_path, exists
from skyledger.sources.formats import CSV, GZIP_CSV


def is_compressed(spark: SparkSession, location: str) -> bool:
    """Return whether the CSV table at ``location`` is a folder containing gzip files."""
    return any(
        exists(spark, join_path(path, "[^_.]*.csv.gz"))
        for path in resolve_data_paths(spark, location)
    )


def csv_table(
    spark: SparkSession,
    location: str,
    as_text: bool = False,
    compress: bool | None = None,
) -> Dataset:
    """Return the observation CSV table at ``location``, with all-string columns if ``as_text``.

    ``compress`` controls whether new files are gzipped. By default they are gzipped only if the
    table already contains gzip files, so it stays compatible with existing readers.
    """
    if compress is None:
        compress = is_compressed(spark, location)
    schema = OBSERVATION_TEXT_SCHEMA if as_text else OBSERVATIONS_SCHEMA
    return Dataset(spark, location, schema, GZIP_CSV if compress else CSV)


def write_observations_csv(
    observations: DataFrame, location: str, compress: bool | None = None
) -> int:
    """Overwrite the CSV table at ``location`` and return its row count."""
    return csv_table(observations.sparkSession, location, compress=compress).replace(
        observations
    )


def read_csv_fields(spark: SparkSession, location: str) -> DataFrame:
    """Read all 15 fields as strings from the CSV files at ``location``, which must exist."""
    return CSV.read(
        spark,
        OBSERVATION_TEXT_SCHEMA,
        require_data_paths(spark, location, "observation CSV"),
    )


def read_csv_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read each line of the UTF-8 files at ``location`` into ``file_name`` and ``line`` columns."""
    lines = spark.read.text(require_data_paths(spark, location, "observation CSV"))
    return lines.select("_metadata.file_name", F.col("value").alias("line"))


def write_csv_lines(lines: DataFrame, location: str) -> None:
    """Write a table of archived lines back out as text files in a new folder."""
    lines.select("line").write.text(location)


def read_observations_csv(
    spark: SparkSession, location: str, strict: bool = True
) -> DataFrame:
    """Read typed observations from published CSV files, failing on malformed lines if ``strict``."""
    return select_valid_rows(parse_csv_lines(read_csv_lines(spark, location)), strict)
