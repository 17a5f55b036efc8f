"""Test the ten result tables, the dashboard and the exports against hand-calculated values."""

from __future__ import annotations

import json

import pytest

from skyledger.operators import dashboard, exports, summaries
from skyledger.operators.rollup import monthly_rollup
from skyledger.queries.common import read_clean_observations
from skyledger.queries.dashboard import result_bundle
from skyledger.results import RESULT_KEY_SCHEMA, RESULT_SPECS
from skyledger.rules import ExtremeThresholds
from skyledger.sources.formats import empty_dataframe
from tests.support import assert_rows_equal, day, frame, observation, collect_tuples

FIELDS = ("temp_avg", "temp_max", "temp_min", "humidity", "precipitation", "wind_speed")
# Covers threshold boundaries, tied extremes, a missing year, a single-year city and rounding ties.
DAILY_OBSERVATIONS = [
    ("A", "2020-01-15", -5.0, 0.0, -10.0, 40.0, 0.0, 2.0),
    ("A", "2020-07-15", 30.0, 35.0, 25.0, 80.0, 50.0, 4.0),
    ("A", "2020-12-15", -8.0, -2.0, -10.1, 30.0, 1.2, 3.0),
    ("A", "2022-07-01", 31.0, 36.0, 26.0, 70.0, 50.1, 6.0),
    ("A", "2022-07-02", 29.0, 36.0, 24.0, 75.0, 0.0, 0.0),
    ("B", "2021-04-01", 10.2, 15.0, 5.0, 50.0, 0.1, 1.0),
    ("B", "2021-04-02", 10.3, 16.0, 5.0, 51.0, 0.2, 1.5),
]
EXPECTED_RESULTS = {
    "city_avg_temp": [("A", 2020, 5.7), ("A", 2022, 30.0), ("B", 2021, 10.2)],
    "city_temp_extremes": [
        ("A", 36.0, day("2022-07-02"), -10.1, day("2020-12-15")),
        ("B", 16.0, day("2021-04-02"), 5.0, day("2021-04-02")),
    ],
    "monthly_precipitation": [
        ("A", 2020, 1, 0.0),
        ("A", 2020, 7, 50.0),
        ("A", 2020, 12, 1.2),
        ("A", 2022, 7, 50.1),
        ("B", 2021, 4, 0.3),
    ],
    "seasonal_comparison": [
        ("A", 2020, "冬", -6.5, 1.2),
        ("A", 2020, "夏", 30.0, 50.0),
        ("A", 2022, "夏", 30.0, 50.1),
        ("B", 2021, "春", 10.2, 0.3),
    ],
    "extreme_weather": [("A", 1.0, 0.5, 0.5), ("B", 0.0, 0.0, 0.0)],
    "city_humidity": [("A", 2020, 50.0), ("A", 2022, 72.5), ("B", 2021, 50.5)],
    "wind_stats": [("A", 3.0, 6.0, 0.0), ("B", 1.2, 1.5, 1.0)],
    "temp_trend": [
        ("A", [(2020, 5.7, 0.0), (2022, 30.0, 24.3)], 24.3, 5.7, 30.0),
        ("B", [(2021, 10.2, 0.0)], 0.0, 10.2, 10.2),
    ],
    "precipitation_trend": [
        ("A", [(2020, 51.2, 0.0), (2022, 50.1, -1.1)], -1.1, 51.2, 50.1),
        ("B", [(2021, 0.3, 0.0)], 0.0, 0.3, 0.3),
    ],
    "annual_extreme_trend": [
        ("A", [(2020, 0, 1, 0), (2022, 2, 0, 1)]),
        ("B", [(2021, 0, 0, 0)]),
    ],
}


@pytest.fixture(scope="module")
def observations(spark):
    rows = [
        observation(city, date, **dict(zip(FIELDS, values)))
        for city, date, *values in DAILY_OBSERVATIONS
    ]
    return frame(spark, rows)


@pytest.mark.parametrize("through_rollup", [False, True])
@pytest.mark.parametrize("name", RESULT_SPECS)
def test_result_has_expected_rows_and_declared_schema(
    observations, name, through_rollup
):
    source_df = monthly_rollup(observations) if through_rollup else observations
    result_df = RESULT_SPECS[name].compute(source_df)
    assert exports.sort_by_keys(result_df).collect() == EXPECTED_RESULTS[name]
    assert result_df.schema.simpleString() == RESULT_SPECS[name].schema.simpleString()


def test_extreme_day_thresholds_are_configurable(observations):
    actual = summaries.yearly_extreme_days(
        observations, ExtremeThresholds(heat=15, cold=5.5, heavy_rain=1)
    )
    assert_rows_equal(
        actual, [("A", 2020, 1, 2, 2), ("A", 2022, 2, 0, 1), ("B", 2021, 1, 2, 0)]
    )


@pytest.mark.parametrize(
    "record, runner_up", [(35.00002, 35.00001), (9e36, 1e20), (0.1, 0.07)]
)
def test_temp_extremes_are_exact_for_close_and_large_values(spark, record, runner_up):
    values = [record, record, record, runner_up, -3.0]
    rows = [
        observation(date=day("1969-12-30", offset), temp_max=value, temp_min=-value)
        for offset, value in enumerate(values)
    ]
    latest_date = day("1970-01-01")
    for ordered_rows in (rows, rows[::-1]):
        actual = summaries.city_temp_extremes(frame(spark, ordered_rows).coalesce(1))
        assert_rows_equal(actual, [("A", record, latest_date, -record, latest_date)])


def test_extreme_wind_speed_does_not_overflow(spark):
    df = frame(spark, [observation(wind_speed=4e30), observation(wind_speed=0.0)])
    assert_rows_equal(
        summaries.wind_stats(df), [("A", 2e30, 4e30, 0.0)], tolerance=1e-12
    )


def test_dashboard_lookups_filter_by_key(observations):
    yearly_df = summaries.city_avg_temp(observations)
    assert (
        collect_tuples(dashboard.avg_temp_for_city(yearly_df, "A"))
        == EXPECTED_RESULTS["city_avg_temp"][:2]
    )
    assert collect_tuples(dashboard.avg_temp_for_city(yearly_df, "a")) == []
    monthly_df = summaries.monthly_precipitation(observations)
    city_year_df = dashboard.precipitation_for_city_year(monthly_df, "A", 2022)
    assert collect_tuples(city_year_df) == [("A", 2022, 7, 50.1)]
    seasonal_df = summaries.seasonal_comparison(observations)
    assert (
        collect_tuples(dashboard.seasons_for_city(seasonal_df, "A"))
        == EXPECTED_RESULTS["seasonal_comparison"][:3]
    )


def test_overview_uses_latest_year_across_all_cities(observations):
    inputs = {
        name: RESULT_SPECS[name].compute(observations)
        for name in dashboard.OVERVIEW_RESULTS
    }
    overview_df = dashboard.overview(**inputs)
    actual = overview_df.select("city", "latest_year", "city_count", "latest_avg_temp")
    assert_rows_equal(actual, [("A", 2022, 2, 30.0), ("B", 2022, 2, None)])


def test_overview_keeps_other_results_when_one_is_empty(spark, observations):
    actual = dashboard.overview(
        empty_dataframe(spark, RESULT_SPECS["city_avg_temp"].schema),
        summaries.city_temp_extremes(observations),
        summaries.extreme_weather(observations),
    ).select("city", "latest_year", "city_count", "max_temp")
    assert_rows_equal(actual, [("A", 2024, 0, 36.0), ("B", 2024, 0, 16.0)])


def test_bundle_contains_all_records_in_key_order(spark, awkward_dir):
    clean_df = read_clean_observations(spark, awkward_dir)
    datasets = {
        name: RESULT_SPECS[name].compute(clean_df).toArrow().to_pylist()
        for name in RESULT_SPECS
    }
    for name, key in {"cities": "city", "years": "year"}.items():
        datasets[name] = [
            {key: value} for value in {row[key] for row in datasets["city_avg_temp"]}
        ]

    def get_key_values(record: dict) -> list:
        return [record.get(key) for key in RESULT_KEY_SCHEMA.names]

    expected = [
        (
            name,
            seq,
            *get_key_values(record),
            json.dumps(record, sort_keys=True, default=str),
        )
        for name, records in datasets.items()
        for seq, record in enumerate(sorted(records, key=get_key_values), start=1)
    ]
    actual = [
        (*columns, json.dumps(json.loads(doc), sort_keys=True))
        for *columns, doc in collect_tuples(result_bundle(spark, awkward_dir))
    ]
    assert_rows_equal(actual, expected)
