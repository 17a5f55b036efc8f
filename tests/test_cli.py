"""End-to-end CLI tests, from ingesting landed files to querying results."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.schemas import FEED_SCHEMA
from skyledger.streaming.results import LatestConditions
from tests.support import (
    make_arrow_table,
    daily,
    observation,
    make_payload,
    station,
    collect_tuples,
    update,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        stations=[station("Low"), station("High")],
        observations=[observation("Low", temp_avg=21.5)],
        observation_feed=[update(1, 0, "Low")],
        payloads=[
            make_payload(1, "High", daily("2024-01-01", surface_pressure_mean=[650.0]))
        ],
    )


@pytest.fixture
def call(capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_pipeline_jobs_run_individually(call, data_dir, tmp_path):
    root_args = ("--root", tmp_path)
    initial_args = ("--initial", f"{data_dir}/observations.parquet")
    assert (
        json.loads(call("collect", "--data", data_dir, *root_args, *initial_args))[
            "total_rows"
        ]
        == 2
    )
    call("backfill", "--data", data_dir, *root_args)
    assert json.loads(call("clean", *root_args))["kept_rows"] == 1
    assert (
        json.loads(call("clean", *root_args, "--range", "pressure=500:"))["kept_rows"]
        == 2
    )
    assert json.loads(call("publish", *root_args))["row_count"] == 2
    assert json.loads(call("analyse", *root_args))["records"]["temp_trend"] == 2
    assert json.loads(call("store", *root_args))["written"]["wind_stats"] == 2

    output = call("show", "city_avg_temp", *root_args, "--city", "Low")
    assert "21.5" in output and "High" not in output
    assert "High" in call("show", "overview", *root_args)
    assert (
        json.loads(call("export", *root_args, "--to", tmp_path / "site"))["wind_stats"]
        == 2
    )


def test_merge_upserts_feed_into_separate_table(call, data_dir, tmp_path):
    report = json.loads(call("merge", "--data", data_dir, "--table", tmp_path))
    assert report == {"inserted_keys": 1, "replaced_keys": 0}


def test_correction_is_visible_in_catalog_table_after_next_run(
    spark, call, data_dir, tmp_path
):
    # Synthetic rows: a non-numeric reading with a unit suffix, and a latitude without the ".0".
    rows = [
        observation("Low", "2026-01-02", temp_avg="2.5F"),
        observation("Low", "2026-01-01"),
    ]
    rows[1] |= {"temp_avg": 21.5, "lat": 30}
    lines = [
        ",".join(map(str, fields)) for fields in (rows[0], *map(dict.values, rows))
    ]
    (tmp_path / "old.csv").write_text("\n".join(lines), encoding="utf-8")
    path_args = ("--data", data_dir, "--root", tmp_path)

    call("run", *path_args, "--initial", tmp_path / "old.csv", "--database", "served")
    assert collect_tuples(spark.table("served.city_avg_temp")) == [("Low", 2026, 21.5)]
    call("correct", *path_args)
    call("run", *path_args)
    assert collect_tuples(spark.table("served.city_avg_temp")) == [("Low", 2026, 10.0)]


def test_query_exports_result_to_parquet(call, data_dir, tmp_path):
    call(
        "query",
        "pending_stations",
        "--data",
        data_dir,
        "--output",
        tmp_path / "pending",
    )
    assert pq.read_table(tmp_path / "pending").to_pylist() == [station("High")]


def test_stream_processes_available_data_and_stops(spark, call, tmp_path):
    pq.write_to_dataset(
        make_arrow_table([update(1, 0)], FEED_SCHEMA), tmp_path / "landing"
    )
    call(
        "stream",
        "latest-conditions",
        "--landing",
        tmp_path / "landing",
        "--table",
        tmp_path,
    )
    assert LatestConditions(spark, str(tmp_path)).result().count() == 1


@pytest.mark.parametrize("command", ["clean", "publish", "analyse"])
def test_job_fails_and_logs_path_when_input_is_missing(command, tmp_path, caplog):
    assert main([command, "--root", str(tmp_path)]) == 1
    assert f"at {tmp_path}" in caplog.text
