"""Test batch job reports, idempotent reruns and failure recovery."""

from __future__ import annotations

import csv
import json
import math
from collections import Counter
from pathlib import Path

import pytest

from skyledger.operators.corrections import annual_results
from skyledger.plans import (
    analyse,
    clean,
    collect,
    corrections,
    load,
    publish,
    run,
    store,
    vet,
)
from skyledger.plans.layout import OutputLayout
from skyledger.results import RESULT_SPECS, STORED_RESULT_NAMES
from skyledger.schemas import (
    FEED_SCHEMA,
    PAYLOADS_SCHEMA,
    RESPONSES_SCHEMA,
    STATIONS_SCHEMA,
)
from skyledger.sources.csv_files import csv_table, write_observations_csv
from skyledger.sources.datasets import Dataset
from skyledger.sources.inputs import read_inputs
from tests.support import (
    Stopped,
    assert_rows_equal,
    daily,
    day,
    frame,
    observation,
    make_payload,
    response,
    station,
    fail_after_renames,
    fail_before_commit,
    collect_tuples,
    update,
)


@pytest.fixture
def layout(tmp_path):
    return OutputLayout.under(str(tmp_path))


@pytest.fixture(scope="module")
def stations(spark):
    return frame(spark, map(station, "ABC"), STATIONS_SCHEMA)


@pytest.fixture(scope="module")
def payloads(spark):
    two_days = daily("2024-01-01", "2024-01-02", relative_humidity_2m_mean=[50.0, None])
    rows = [
        make_payload(1, "A", two_days),
        make_payload(2, "B", daily("yesterday")),
        make_payload(3, "B", two_days),
        make_payload(4, "B", daily("2024-01-03")),
        make_payload(5, "C", None),
    ]
    return frame(spark, rows, PAYLOADS_SCHEMA)


@pytest.fixture(scope="module")
def initial(spark):
    return frame(spark, [observation("A")])


def read_raw_cities(spark, layout) -> str:
    return "".join(
        sorted(row.city for row in csv_table(spark, layout.raw).read().collect())
    )


def write_plain_csv(path: Path, rows: list[dict]) -> None:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [rows[0].keys(), *(row.values() for row in rows)]
        )


def read_plain_csv(folder: str) -> list[tuple]:
    texts = [file.read_text(encoding="utf-8") for file in Path(folder).glob("[!_.]*")]
    rows = [row for text in texts for row in csv.DictReader(text.splitlines())]
    return sorted((row["city"], row["temp_avg"]) for row in rows)


@pytest.mark.parametrize("name", ["", "older.csv"], ids=["a file", "a folder"])
def test_migrates_plain_csv_at_raw_path(layout, stations, payloads, name):
    legacy_rows = [observation("A", temp_avg="2.5F")] * 2 + [
        observation("Retired", temp_avg=" +7")
    ]
    write_plain_csv(Path(layout.raw) / name, legacy_rows)
    reports = [
        clean.collect_and_clean(stations, payloads, layout).collected for _ in range(2)
    ]
    assert [(report.collected_rows, report.total_rows) for report in reports] == [
        (2, 5),
        (0, 5),
    ]
    valid_rows = [("B", "10.0"), ("Retired", " +7")]
    assert read_plain_csv(layout.raw) == [
        ("A", "2.5F"),
        ("A", "2.5F"),
        ("B", "10.0"),
        *valid_rows,
    ]
    assert read_plain_csv(layout.clean) == valid_rows


def test_rerun_without_new_rows_completes_interrupted_move(
    spark, layout, stations, payloads
):
    with fail_after_renames(1), pytest.raises(Stopped):
        csv_table(spark, layout.raw).append(frame(spark, map(observation, "AB")))
    assert collect.collect_observations(stations, payloads, layout).collected_rows == 0
    assert read_plain_csv(layout.raw) == [("A", "10.0"), ("B", "10.0")]


def test_collection_is_idempotent(spark, layout, stations, payloads, initial):
    first_report = collect.collect_observations(stations, payloads, layout, initial)
    files = sorted(Path(layout.raw).iterdir())
    second_report = collect.collect_observations(stations, payloads, layout, initial)
    assert first_report == collect.CollectReport(1, 2, 3, 1, existing_rows=1)
    assert second_report == collect.CollectReport(0, 0, 3, 1, existing_rows=3)
    assert sorted(Path(layout.raw).iterdir()) == files
    rejected_df = Dataset(
        spark, layout.rejected_payloads, load.REJECTED_PAYLOADS_SCHEMA
    ).read()
    assert collect_tuples(rejected_df.select("payload_id", "verdict")) == [
        (2, "bad_date")
    ]


def test_collection_retry_does_not_lose_or_duplicate_rows(
    spark, layout, stations, payloads
):
    with fail_before_commit(layout.raw), pytest.raises(Stopped):
        collect.collect_observations(stations, payloads, layout)
    assert read_raw_cities(spark, layout) == ""
    status_df = collect.collection_status(stations, layout)
    assert {row.outcome for row in status_df.collect()} == {"pending"}
    collect.collect_observations(stations, payloads, layout)
    assert read_raw_cities(spark, layout) == "AABB"


def test_pipeline_handles_extreme_dates_and_numbers(spark, layout):
    arrays = daily(
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        precipitation_sum=[1e300, 0.0, 0.0],
        windspeed_10m_max=[0.0, math.inf, -1e30],
    )
    stations = frame(spark, [station("A")], STATIONS_SCHEMA)
    report = run.run_pipeline(
        stations, frame(spark, [make_payload(1, "A", arrays)], PAYLOADS_SCHEMA), layout
    )
    assert report.warnings == [] and report.stored.written["city_avg_temp"] == 3
    dates_df = publish.published_dataset(spark, layout.published).read().select("date")
    assert_rows_equal(dates_df, [(day(date_str),) for date_str in arrays["time"]])


def test_strict_collection_raises_on_malformed_payload(
    spark, layout, stations, payloads
):
    with pytest.raises(load.MalformedInputError):
        collect.collect_observations(stations, payloads, layout, strict=True)
    assert read_raw_cities(spark, layout) == ""


def test_rerun_retries_only_stations_without_rows(spark, layout, stations):
    early = [
        response(1, "A", daily("2024-01-01", temperature_2m_max=[None])),
        response(5, "A", daily("2024-01-01")),
        response(6, "B", None, status=None),
    ]
    late = [
        response(2, "A", daily("2024-01-02")),
        response(7, "B", daily("2024-01-01", "2024-01-01")),
    ]
    collect.collect_responses(
        stations, frame(spark, early, RESPONSES_SCHEMA), layout, run="first"
    )
    for run_id in ("second", "third"):
        collect.collect_responses(
            stations, frame(spark, early + late, RESPONSES_SCHEMA), layout, run=run_id
        )
    assert_rows_equal(
        collect.collection_status(stations, layout),
        [("A", "first", 5, 1), ("B", "second", 7, 2), ("C", "pending", None, 0)],
    )


def test_backfill_adds_missing_days_once(spark, layout, stations, payloads, initial):
    raw_table = csv_table(spark, layout.raw)
    raw_table.replace(initial)
    assert collect.backfill_missing_days(stations, payloads, raw_table).count() == 4
    assert collect.backfill_missing_days(stations, payloads, raw_table).count() == 0
    assert read_raw_cities(spark, layout) == "AABBB"


def test_rerun_recovers_from_failed_clean_commit(
    spark, layout, stations, payloads, initial
):
    with fail_before_commit(layout.clean), pytest.raises(Stopped):
        clean.collect_and_clean(stations, payloads, layout, initial)
    report = clean.collect_and_clean(stations, payloads, layout, initial)
    assert (report.collected.collected_rows, report.cleaned) == (
        0,
        clean.CleanReport(3, 1, 2),
    )
    assert csv_table(spark, layout.clean).read().count() == 2


def test_publish_overwrites_all_year_partitions(spark, layout, initial):
    publish.publish_dataset(
        frame(spark, [observation("old", "2019-05-05")]), layout.published
    )
    write_observations_csv(initial, layout.clean)
    report = publish.publish_clean_csv(spark, layout)
    assert (report.row_count, len(report.retired)) == (1, 1)
    assert_rows_equal(
        spark.read.parquet(layout.published).select(*initial.columns), initial
    )
    assert [folder.name for folder in Path(layout.published).glob("year=*")] == [
        "year=2024"
    ]


def test_publish_quarantines_rows_with_unparseable_fields(spark, layout):
    rows = [
        observation(),
        observation(temp_max="2.5F"),
        {**observation(), "date": "2024-02-30"},
    ]
    write_plain_csv(Path(layout.clean), rows)
    report = publish.publish_clean_csv(spark, layout)
    assert (report.row_count, report.rejected_rows) == (1, 2)
    rejected_df = spark.read.parquet(layout.rejected_rows).select("problem")
    assert_rows_equal(rejected_df, [("bad_temp_max",), ("bad_date",)])


def test_publish_raises_on_missing_clean_input(spark, layout):
    with pytest.raises(FileNotFoundError, match="run the clean job first"):
        publish.publish_clean_csv(spark, layout)


def test_publish_aborts_on_row_count_mismatch(spark, layout, initial, monkeypatch):
    publish.publish_dataset(initial, layout.published)
    with monkeypatch.context() as patch, pytest.raises(publish.PublishError):
        patch.setattr(type(initial), "count", lambda df: 1)
        publish.publish_dataset(initial.union(initial), layout.published)
    assert_rows_equal(
        publish.published_dataset(spark, layout.published).read(), initial
    )


def test_analysis_quarantines_malformed_lines_or_raises_if_strict(spark, layout):
    write_observations_csv(
        frame(spark, [observation(), observation(pressure=None)]), layout.clean
    )
    report = analyse.run_all_analyses(spark, layout.clean, layout.results)
    assert report == analyse.AnalysisReport(1, dict.fromkeys(RESULT_SPECS, 1))
    rejected_row = spark.read.parquet(f"{layout.results}/rejected_lines").first()
    assert rejected_row.problem == "bad_pressure" and rejected_row.line.startswith(
        "A,2024-01-01"
    )
    with pytest.raises(load.MalformedInputError):
        analyse.run_all_analyses(spark, layout.clean, layout.results, strict=True)


def test_store_upserts_last_row_per_key_and_skips_missing_results(spark, tmp_path):
    def run_store_job(name: str, *rows: tuple) -> store.StoreReport:
        results_dir = tmp_path / f"results-{len(list(tmp_path.iterdir()))}"
        results_dir.mkdir()
        records = [dict(zip(RESULT_SPECS[name].schema.names, row)) for row in rows]
        (results_dir / f"{name}.json").write_text(json.dumps(records, indent=2))
        return store.store_result_tables(
            spark, str(results_dir), str(tmp_path / "tables")
        )

    run_store_job("city_avg_temp", ("A", 2024, 1.0), ("B", 2024, 1.0))
    report = run_store_job(
        "city_avg_temp", ("A", 2024, 9.0), ("C", 2024, 3.0), ("A", 2024, 2.0)
    )
    run_store_job("city_humidity", ("A", 2024, 50.0))
    assert report == store.StoreReport(
        {"city_avg_temp": 2}, list(STORED_RESULT_NAMES[1:])
    )
    assert {folder.name for folder in tmp_path.glob("tables/[!_]*")} == set(
        STORED_RESULT_NAMES
    )
    assert_rows_equal(
        store.read_result_tables(spark, str(tmp_path / "tables"))["city_avg_temp"],
        [("A", 2024, 2.0), ("B", 2024, 1.0), ("C", 2024, 3.0)],
    )
    store.expose_result_tables(spark, str(tmp_path / "tables"), "stored")
    assert collect_tuples(spark.table("stored.city_humidity")) == [("A", 2024, 50.0)]
    assert spark.table("stored.wind_stats").schema == RESULT_SPECS["wind_stats"].schema
    run_store_job("city_humidity", ("A", 2024, 60.0))
    assert collect_tuples(spark.table("stored.city_humidity")) == [("A", 2024, 60.0)]


def test_pipeline_only_warns_when_publish_and_store_fail(
    spark, layout, stations, payloads
):
    with fail_before_commit(layout.published, layout.tables):
        report = run.run_pipeline(stations, payloads, layout)
    assert (report.published, report.stored, len(report.warnings)) == (None, None, 2)
    assert report.analysed == analyse.AnalysisReport(2, dict.fromkeys(RESULT_SPECS, 2))

    assert run.run_pipeline(stations, payloads, layout).warnings == []
    counts = {
        (row.stage, row.row_count) for row in run.audit_outputs(spark, layout).collect()
    }
    assert counts == {
        ("raw", 4),
        ("clean", 2),
        ("published", 2),
        ("saved", 2),
        ("stored", 2),
    }


@pytest.mark.parametrize("output", ["raw", "clean", "results"])
def test_pipeline_aborts_when_required_stage_fails(
    layout, stations, payloads, tmp_path, output
):
    with fail_before_commit(getattr(layout, output)), pytest.raises(Stopped):
        run.run_pipeline(stations, payloads, layout)
    assert not (tmp_path / "tables").exists()


def test_upsert_handles_out_of_order_batches_and_failed_commit(spark, tmp_path):
    table_path = str(tmp_path)
    initial_df = frame(
        spark, [observation("A", "2026-01-01")] * 2 + [observation("B")] * 2
    )
    newer_df = frame(
        spark, [update(2, 5, humidity=None), update(3, 5, "C")], FEED_SCHEMA
    )
    older_df = frame(spark, [update(9, 1, humidity=1.0)], FEED_SCHEMA)
    report = corrections.upsert_observations(newer_df, table_path, initial_df)
    assert report == corrections.UpsertReport(inserted_keys=1, replaced_keys=1)
    with fail_before_commit(table_path), pytest.raises(Stopped):
        corrections.upsert_observations(
            frame(spark, [update(10, 9, "D")], FEED_SCHEMA), table_path
        )
    corrections.upsert_observations(older_df, table_path, initial_df)
    merged_df = corrections.corrected_observations_table(spark, table_path).read()
    assert_rows_equal(
        merged_df.select("city", "humidity", "update_id"),
        [("A", None, 2), ("B", 50.0, None), ("B", 50.0, None), ("C", 50.0, 3)],
    )
    files = corrections.corrected_observations_table(spark, table_path).files
    assert [files.read([version]).count() for version in files.versions()] == [4, 1]


def test_incremental_refresh_matches_full_recomputation(spark, awkward_dir, tmp_path):
    feed_df, raw_df = read_inputs(
        spark, awkward_dir, "observation_feed", "observations"
    )
    results_table = corrections.annual_results_table(spark, str(tmp_path / "annual"))
    results_table.merge(annual_results(raw_df))
    report_df = corrections.refresh_changed_results(results_table, raw_df, feed_df)
    assert {row.outcome for row in report_df.collect()} >= {
        "inserted",
        "updated",
        "deleted",
    }

    corrections.upsert_observations(feed_df, str(tmp_path / "merged"), raw_df)
    merged_df = corrections.corrected_observations_table(
        spark, str(tmp_path / "merged")
    ).read()
    assert_rows_equal(results_table.read(), annual_results(merged_df))
    written_df = results_table.files.read(results_table.files.versions()[1:])
    assert written_df.count() == report_df.filter("outcome != 'unchanged'").count()


def test_validation_assigns_first_matching_status(spark, layout):
    stuck_rows = [
        observation("stuck", day("2024-03-01", n), lat=50.0) for n in range(5)
    ]
    cases = [
        (observation("range", humidity=None, temp_max=1.0), "out_of_range"),
        (observation("twice", temp_max=9.9), "implausible"),
        (observation("twice"), "kept"),
        (observation("twice"), "copy"),
        (observation("warm", temp_avg=16.1, temp_max=20.0), "outlier"),
        (observation("mild", temp_avg=16.0, temp_max=20.0), "kept"),
        *[
            (observation("torn", weather=label), "conflict")
            for label in ("晴", "晴", "雾")
        ],
        *zip(stuck_rows, ["kept", "stuck", "stuck", "stuck", "stuck"]),
    ]
    report = vet.build_validated_dataset(
        frame(spark, [row for row, _ in cases]), layout
    )
    assert report.verdicts == Counter(status for _, status in cases)
    valid_rows = [tuple(row.values()) for row, status in cases if status == "kept"]
    quarantined_rows = [
        (*row.values(), status) for row, status in cases if status != "kept"
    ]
    assert_rows_equal(spark.read.parquet(layout.vetted), valid_rows)
    assert_rows_equal(spark.read.parquet(layout.quarantine), quarantined_rows)
