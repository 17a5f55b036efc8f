"""Test data builders and result comparison helpers."""

from __future__ import annotations

import datetime
import json
import math
import re
from collections.abc import Iterable
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.queries.sql import render_sql
from skyledger.schemas import OBSERVATIONS_SCHEMA
from skyledger.sources import filesystem
from skyledger.sources.inputs import INPUT_SCHEMAS, input_location

START_TIME = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def day(iso_date: str, offset_days: int = 0) -> datetime.date:
    return datetime.date.fromisoformat(iso_date) + datetime.timedelta(days=offset_days)


def timestamp_at_hour(offset_hours: float) -> datetime.datetime:
    return START_TIME + datetime.timedelta(hours=offset_hours)


def observation(city="A", date="2024-01-01", **values) -> dict:
    """Build an observation with valid defaults, overridden by ``values``."""
    date = day(date) if isinstance(date, str) else date
    return {
        "city": city,
        "date": date,
        "year": date.year,
        "month": date.month,
        "temp_avg": 10.0,
        "temp_max": 15.0,
        "temp_min": 5.0,
        "humidity": 50.0,
        "precipitation": 0.0,
        "wind_speed": 3.0,
        "wind_direction": "北",
        "pressure": 1000.0,
        "weather": "晴",
        "lat": 30.0,
        "lon": 110.0,
        **values,
    }


def update(
    update_id: int, received_hour: float, city="A", date="2026-01-01", **values
) -> dict:
    reading = observation(city, date, **values)
    return {
        "update_id": update_id,
        "received_at": timestamp_at_hour(received_hour),
        **reading,
    }


def station(city: str, lat: float = 30.0, lon: float = 110.0) -> dict:
    return {"city": city, "lat": lat, "lon": lon}


def daily(*dates: str | None, **overrides) -> dict:
    """Build daily arrays for ``dates`` with valid defaults, then apply ``overrides``."""
    defaults = {
        "temperature_2m_max": 15.0,
        "temperature_2m_min": 5.0,
        "temperature_2m_mean": 10.0,
        "precipitation_sum": 0.0,
        "windspeed_10m_max": 36.0,
        "relative_humidity_2m_mean": 50.0,
        "surface_pressure_mean": 1000.0,
        "weathercode": 0,
    }
    default_arrays = {name: [value] * len(dates) for name, value in defaults.items()}
    return {"time": list(dates), **default_arrays, **overrides}


def make_payload(payload_id: int, city: str, arrays: dict | None) -> dict:
    return {
        "payload_id": payload_id,
        "city": city,
        "fetched_at": START_TIME,
        "daily": arrays,
    }


def response(response_id: int, city: str, body: dict | str | None, status=200) -> dict:
    return {
        "response_id": response_id,
        "city": city,
        "fetched_at": timestamp_at_hour(response_id),
        "attempt": 1,
        "http_status": status,
        "body": json.dumps({"daily": body}) if isinstance(body, dict) else body,
    }


def make_arrow_table(rows: Iterable[dict], schema) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows: Iterable[dict], schema=OBSERVATIONS_SCHEMA) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_location(str(folder), name),
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(input_location(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def clean_rows(data_dir: str) -> pd.DataFrame:
    """Compute the cleaned observations with DuckDB, independently of Spark."""
    return run_sql(data_dir, render_sql("clean_rows")).to_pandas(date_as_object=False)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]


def assert_rows_equal(actual, expected, tolerance: float = 0.0) -> None:
    """Assert rows match in any order. Floats must match exactly unless ``tolerance`` is given."""
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit(*locations: str):
    """Return a patch that fails commits under ``locations`` after the data files are written."""

    def inject_failure(commit_fn):
        def commit_or_fail(spark, *paths: str) -> None:
            target_path = re.sub(r"/_([^/]+)\.work/", r"/\1/", paths[-1])
            if target_path.startswith(tuple(f"{location}/" for location in locations)):
                raise Stopped(target_path)
            commit_fn(spark, *paths)

        return commit_or_fail

    patches = {
        name: inject_failure(getattr(filesystem, name))
        for name in ("create_marker", "move")
    }
    return mock.patch.multiple(filesystem, **patches)


def fail_after_renames(max_renames: int):
    """Return a patch that allows ``max_renames`` file or directory renames, then fails the next."""
    original_move = filesystem.move
    remaining_renames = iter(range(max_renames))

    def move_or_fail(*args) -> None:
        if next(remaining_renames, None) is None:
            raise Stopped
        original_move(*args)

    return mock.patch.object(filesystem, "move", move_or_fail)


def find_connected_components(nodes: Iterable, get_neighbours) -> list[set]:
    """Find connected components by flood fill. ``get_neighbours(node)`` returns adjacent nodes."""
    unvisited, components = set(nodes), []
    while unvisited:
        frontier = [unvisited.pop()]
        components.append(set(frontier))
        while frontier:
            discovered = unvisited.intersection(get_neighbours(frontier.pop()))
            unvisited -= discovered
            components[-1] |= discovered
            frontier += discovered
    return components
