"""Readers for input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.filesystem import join_path, exists

INPUT_SCHEMAS = {
    "stations": schemas.STATIONS_SCHEMA,
    "observations": schemas.OBSERVATIONS_SCHEMA,
    "observation_feed": schemas.FEED_SCHEMA,
    "payloads": schemas.PAYLOADS_SCHEMA,
    "responses": schemas.RESPONSES_SCHEMA,
    "dirty_csv": schemas.OBSERVATION_TEXT_SCHEMA,
    "csv_lines": schemas.CSV_LINES_SCHEMA,
    "lookup_requests": schemas.LOOKUP_REQUESTS_SCHEMA,
}


def input_location(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return join_path(data_dir, f"{table}.parquet")


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        input_location(data_dir, table)
    )


def find_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame | None:
    """Read an input table, or return None if it does not exist."""
    table_exists = exists(spark, input_location(data_dir, table))
    return read_input(spark, data_dir, table) if table_exists else None


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_input(spark, data_dir, table) for table in tables]
