"""Tests that collection computes validation results and counts without extra scans."""

from skyledger.plans.clean import CleanReport, IngestReport, collect_and_clean
from skyledger.plans.collect import CollectReport, collect_observations
from skyledger.plans.layout import OutputLayout
from skyledger.schemas import PAYLOADS_SCHEMA, STATIONS_SCHEMA
from skyledger.sources.csv_files import csv_table
from skyledger.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    daily,
    day,
    frame,
    observation,
    make_payload,
    station,
)
from tests.volume.traffic import traffic


def test_payloads_are_scanned_once_for_validation_and_once_for_loading(spark, tmp_path):
    rows = [
        make_payload(payload_id, "A", daily("2024-01-01")) for payload_id in range(100)
    ]
    payloads = materialize(frame(spark, rows, PAYLOADS_SCHEMA))
    stations = [station("A")]
    layout = OutputLayout.under(str(tmp_path))
    with traffic(spark) as metrics:
        report = collect_observations(
            frame(spark, stations, STATIONS_SCHEMA), payloads, layout
        )
    assert report == CollectReport(1, 1, 1, 0, existing_rows=0)
    assert metrics.scanned_rows < 2.5 * 100


def test_duplicate_ids_and_null_keys_are_loaded_and_counted(spark, tmp_path):
    valid = daily("2024-01-02")
    invalid = daily("yesterday")
    rows = [
        *[make_payload(1, "A", arrays) for arrays in (valid, valid, invalid)],
        make_payload(2, "A", daily("2024-01-03")),
        make_payload(None, "B", valid),
        make_payload(3, None, valid),
        make_payload(4, "C", None),
        make_payload(5, "", valid),
    ]
    stations = frame(spark, map(station, ["A", "B", "C", "", None]), STATIONS_SCHEMA)
    layout = OutputLayout.under(str(tmp_path))
    existing_df = frame(spark, [observation(None)] * 2)
    report = collect_and_clean(
        stations, frame(spark, rows, PAYLOADS_SCHEMA), layout, existing_df
    )
    assert report == IngestReport(
        CollectReport(2, 2, 4, 1, existing_rows=2), CleanReport(4, 0, 4)
    )
    assert_rows_equal(
        csv_table(spark, layout.clean).read().select("city", "date"),
        [("A", day("2024-01-02")), (None, day("2024-01-01"))] * 2,
    )
    rejected_df = spark.read.parquet(layout.rejected_payloads)
    assert_rows_equal(
        rejected_df.select("payload_id", "daily", "verdict"), [(1, invalid, "bad_date")]
    )


def test_empty_inputs_are_counted_as_zero(spark, tmp_path):
    stations = frame(spark, [], STATIONS_SCHEMA)
    payloads = frame(spark, [], PAYLOADS_SCHEMA)
    report = collect_observations(stations, payloads, OutputLayout.under(str(tmp_path)))
    assert report == CollectReport(0, 0, 0, 0, existing_rows=0)
