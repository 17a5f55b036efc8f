"""A run aggregates the published rows once, for both verification and all results."""

import math
from collections import Counter

import pytest

from skyledger.operators.rollup import monthly_rollup
from skyledger.plans.layout import OutputLayout
from skyledger.plans.publish import published_dataset
from skyledger.plans.run import run_pipeline
from skyledger.results import RESULT_SPECS
from skyledger.rules import ExtremeThresholds
from skyledger.schemas import PAYLOADS_SCHEMA, STATIONS_SCHEMA
from skyledger.sources.formats import PARQUET_BY_YEAR, FileFormat
from skyledger.sources.json_results import read_results_json
from skyledger.sources.scratch import materialize
from tests.support import assert_rows_equal, frame, observation, collect_tuples
from tests.volume.traffic import network, traffic


@pytest.fixture
def no_news(spark):
    return frame(spark, [], STATIONS_SCHEMA), frame(spark, [], PAYLOADS_SCHEMA)


def test_pipeline_scans_published_files_once(spark, tmp_path, no_news):
    df = network(spark, cities=2, days=730)
    layout = OutputLayout.under(str(tmp_path))
    with traffic(spark) as metrics:
        report = run_pipeline(
            *no_news, layout, df, extremes=ExtremeThresholds(heat=14.0)
        )
    assert report.published.row_count == report.analysed.input_rows == 1460
    assert metrics.scanned_rows < 6 * 1460
    saved_df = read_results_json(spark, layout.results, ["extreme_weather"])[
        "extreme_weather"
    ]
    assert_rows_equal(saved_df, [("S0", 365.0, 0.0, 0.0), ("S1", 365.0, 0.0, 0.0)])


def test_incomplete_output_is_neither_published_nor_analysed(
    spark, tmp_path, no_news, monkeypatch
):
    original_read = FileFormat.read

    def read_with_missing_year(self, *args):
        df = original_read(self, *args)
        return df.filter("year = 2024") if self is PARQUET_BY_YEAR else df

    monkeypatch.setattr(FileFormat, "read", read_with_missing_year)
    input_df = frame(
        spark, [observation(date="2023-01-01"), observation(date="2024-01-01")]
    )
    layout = OutputLayout.under(str(tmp_path))
    report = run_pipeline(*no_news, layout, input_df)
    assert report.warnings == ["publish failed: wrote 2 rows but read 1 back"]
    assert not published_dataset(spark, layout.published).exists()
    assert report.analysed.input_rows == report.analysed.records["city_avg_temp"] == 2


def test_edge_case_rows_are_all_verified_and_analysed(spark, tmp_path, no_news):
    edge_cases = [
        *[observation(None), observation(""), observation(temp_avg=10.25)] * 2,
        observation(year=None, month=None),
        observation(date="2023-01-01", temp_min=math.nan, wind_speed=math.inf),
        observation(date="2023-02-01", temp_min=6.0, temp_max=None),
        {**dict.fromkeys(observation()), "city": "blank"},
    ]
    layout = OutputLayout.under(str(tmp_path))
    report = run_pipeline(*no_news, layout, frame(spark, edge_cases))
    assert report.published.row_count == report.analysed.input_rows == 8
    monthly_df = materialize(
        monthly_rollup(published_dataset(spark, layout.published).read())
    )
    for name, saved_df in read_results_json(spark, layout.results).items():
        expected_df = RESULT_SPECS[name].compute(monthly_df)
        assert Counter(map(repr, collect_tuples(saved_df))) == Counter(
            map(repr, collect_tuples(expected_df))
        ), name
