"""Boundary tests for each query rule, with hand-calculated expected results."""

from __future__ import annotations

import math

import pytest

from skyledger.queries.catalogue import discover_queries
from tests.support import (
    assert_rows_equal,
    daily,
    day,
    timestamp_at_hour,
    observation,
    make_payload,
    response,
    station,
    collect_tuples,
    update,
    write_tables,
)

QUERIES = discover_queries()
DEGREES_PER_KM = math.degrees(1 / 6371)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given observations and other tables."""

    def run_query(name: str, observations=(), **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, observations=observations, **tables)
        )

    return run_query


def series(start: str, city: str = "A", **measures: list) -> list[dict]:
    """Build one observation per day from ``start``, skipping days whose value is None."""
    ((name, values),) = measures.items()
    days = enumerate(values)
    return [
        observation(city, day(start, n), **{name: v}) for n, v in days if v is not None
    ]


def make_daily_observations(
    city: str, year: int, num_days: int = 300, **overrides
) -> list[dict]:
    return [
        observation(city, day(f"{year}-01-01", n), **overrides) for n in range(num_days)
    ]


DASHBOARD_ROWS = [
    observation("b", "2022-01-01"),
    observation("𠮷", "2024-01-01", temp_avg=1.0),
    observation("Ａ", "2024-01-01", temp_avg=2.0),
    observation("Z", "2021-01-02"),
    observation("Z", "2021-01-01", temp_avg=12.0),
    observation("Z", "2021-01-01", temp_avg=11.0),
    observation("Z", "2021-01-01", temp_avg=11.0),
    observation("Unclean", "2025-01-01", humidity=None),
]


def test_list_cities_returns_distinct_cities_in_code_point_order(query):
    assert collect_tuples(query("list_cities", DASHBOARD_ROWS)) == [
        ("Z",),
        ("b",),
        ("Ａ",),
        ("𠮷",),
    ]


def test_list_years_excludes_years_with_only_invalid_rows(query):
    assert collect_tuples(query("list_years", DASHBOARD_ROWS)) == [
        (2021,),
        (2022,),
        (2024,),
    ]


def test_latest_year_is_computed_across_all_cities(query):
    assert_rows_equal(
        query("latest_year_temps", DASHBOARD_ROWS),
        [("𠮷", 2024, 1.0), ("Ａ", 2024, 2.0)],
    )


def test_preview_orders_by_all_columns_and_keeps_duplicates(query):
    actual = query("preview_published", DASHBOARD_ROWS).select(
        "seq", "city", "temp_avg"
    )
    assert_rows_equal(
        actual, [(1, "Z", 11.0), (2, "Z", 11.0), (3, "Z", 12.0), (4, "Z", 10.0)]
    )


def test_ingest_summary_counts_invalid_and_duplicate_rows(query):
    rows = [
        observation(),
        observation(humidity=None),
        observation(date="2025-01-01"),
        observation("a"),
    ]
    first, last = day("2024-01-01"), day("2025-01-01")
    expected = [("A", 3, 2, first, last, 4, 2), ("a", 1, 1, first, first, 4, 2)]
    assert_rows_equal(query("ingest_summary", rows), expected)


def test_extreme_day_thresholds_are_exclusive(query):
    rows = [
        observation("on", temp_max=35.0, temp_min=-10.0, precipitation=50.0),
        observation("both", temp_max=35.1, temp_min=-10.1),
        *[observation("wet", precipitation=50.1)] * 2,
    ]
    actual = query("extreme_day_flags", rows).select(
        "city", "is_heat", "is_cold", "is_heavy_rain"
    )
    assert_rows_equal(
        actual, [("both", True, True, False), *[("wet", False, False, True)] * 2]
    )


def test_rolling_mean_spans_thirty_calendar_days_and_weights_days_equally(query):
    rows = series("2023-12-20", temp_avg=[1.0, *[None] * 28, 6.0, 10.0])
    actual = query(
        "rolling_temp_mean", [*rows, observation(date="2023-12-20", temp_avg=3.0)]
    )
    assert_rows_equal(
        actual.drop("city", "date"), [(2.0, 1, 2.0), (6.0, 2, 4.0), (10.0, 2, 8.0)]
    )


def test_only_gaps_of_up_to_three_days_are_interpolated(query):
    rows = series("2024-01-01", temp_avg=[0.0, *[None] * 3, 8.0, *[None] * 4, 9.0])
    expected = [
        (0.0, False),
        (2.0, True),
        (4.0, True),
        (6.0, True),
        (8.0, False),
        (9.0, False),
    ]
    assert_rows_equal(query("fill_short_gaps", rows).drop("city", "date"), expected)


def test_degree_days_count_each_date_once(query):
    rows = [
        *series("2024-01-01", temp_avg=[10.0, 18.0, 20.5]),
        observation(temp_avg=20.0),
    ]
    assert_rows_equal(query("degree_days", rows), [("A", 2024, 3, 3.0, 2.5)])


def test_extreme_spell_spans_year_boundary_and_requires_three_days(query):
    rows = series(
        "2023-12-30", temp_max=[36.0, 38.0, 35.1, 35.0, 40.0, 40.0, None, 40.0]
    )
    expected = [("A", "heat", day("2023-12-30"), day("2024-01-01"), 3, 38.0)]
    assert_rows_equal(query("extreme_spells", rows), expected)


def test_dry_spells_split_at_year_boundary_and_break_ties_by_latest_date(query):
    rows = series("2023-12-31", precipitation=[0.0, 0.0, 0.0, 1.0, 0.9, 0.0, None, 0.0])
    assert_rows_equal(
        query(
            "longest_dry_spells",
            [*rows, observation("B"), observation("B", precipitation=1.0)],
        ),
        [
            ("A", 2023, 1, day("2023-12-31"), day("2023-12-31")),
            ("A", 2024, 2, day("2024-01-04"), day("2024-01-05")),
            ("B", 2024, 0, None, None),
        ],
    )


def test_wettest_five_days_use_end_date_year_and_break_ties_by_latest_date(query):
    rows = series(
        "2023-12-28", precipitation=[0.1, 0.2, 0.0, 0.0, 0.0, 0.1, 0.0, None, 90.0]
    )
    assert_rows_equal(
        query("wettest_five_days", rows * 2), [("A", 2024, 0.3, day("2024-01-02"))]
    )


def test_record_breaking_days_exclude_ties_and_first_year(query):
    rows = series("2023-01-01", temp_max=[15.0, 20.0])
    rows += series("2024-01-30", temp_max=[20.0, 20.1, 30.0])
    assert_rows_equal(
        query("record_breaking_days", rows),
        [("A", day("2024-01-31"), "high", 20.1, 20.0)],
    )


def test_percentile_thresholds_round_rank_up(query):
    rows = [
        observation(city, day("2024-01-01", n), temp_max=20.0 + n, temp_min=float(-n))
        for city, num_days in {"ten": 10, "eleven": 11}.items()
        for n in range(num_days)
    ]
    expected = [("ten", 2024, 10, 1, 0), ("eleven", 2024, 11, 1, 1)]
    assert_rows_equal(query("relative_extreme_days", rows), expected)


def test_rankings_require_300_distinct_dates_and_break_ties_by_name(query):
    rows = (
        make_daily_observations("b", 2024)
        + make_daily_observations("C", 2024)
        + make_daily_observations("A", 2024, temp_avg=9.9)
    )
    rows += make_daily_observations("short", 2024, 299, temp_avg=30.0) * 2
    actual = query("yearly_city_rankings", rows).orderBy("category", "place")
    assert "".join(row[3] for row in collect_tuples(actual)) == "ACb" + "CbA" + "ACb"


def test_warming_rates_account_for_gaps_between_years(query):
    temps = {2020: 10.0, 2021: 11.0, 2023: 10.6}
    rows = [
        row
        for year, temp in temps.items()
        for row in make_daily_observations("A", year, temp_avg=temp)
    ]
    rows += (
        make_daily_observations("A", 2022, 299, temp_avg=40.0)
        + make_daily_observations("B", 2020)
        + make_daily_observations("B", 2021)
    )
    # The three pairwise slopes are 1, 0.2 and -0.2 per year.
    assert_rows_equal(
        query("warming_rates", rows), [("A", 3, 10 / 7, 2.0)], tolerance=1e-9
    )


JANUARY_ROWS = [
    observation(date="2023-01-01", temp_avg=10.0, precipitation=0.2),
    *[observation(date="2024-01-01", temp_avg=11.0, precipitation=0.1)] * 3,
]


def test_normals_pool_rows_but_average_precipitation_per_year_and_round_half_even(
    query,
):
    assert_rows_equal(
        query("monthly_normals", JANUARY_ROWS),
        [("A", 1, 2, 10.8, 15.0, 5.0, 50.0, 0.2)],
    )


def test_anomalies_are_relative_to_rounded_normal(query):
    expected = [("A", 2023, 1, 10.0, 10.8, -0.8), ("A", 2024, 1, 11.0, 10.8, 0.2)]
    assert_rows_equal(query("monthly_temp_anomalies", JANUARY_ROWS), expected)


def test_recleaning_reports_only_years_with_recovered_rows(query):
    rows = [
        observation("mixed", pressure=900.0),
        observation("mixed", pressure=899.9, temp_avg=12.0),
        observation("high", pressure=500.0),
        observation("high", pressure=499.9),
        observation("low"),
    ]
    expected = [("mixed", 2024, 1, 2, 10.0, 11.0), ("high", 2024, 0, 1, None, 10.0)]
    assert_rows_equal(query("highland_recleaning", rows), expected)


def test_completeness_covers_every_year_of_every_listed_station(query):
    rows = [*series("2024-12-30", pressure=[1000.0, 1.0]) * 2, observation("unlisted")]
    empty_years = [
        ("A", year, 365 + (year == 2020), 0, 0, 0.0)
        for year in (2020, 2021, 2022, 2023, 2025)
    ]
    actual = query("station_completeness", rows, stations=[station("A")])
    assert_rows_equal(actual, [*empty_years, ("A", 2024, 366, 2, 1, 1 / 366)])


def test_coverage_gaps_are_bounded_by_clean_dates_and_count_rejected_dates(query):
    rows = series("2023-12-29", pressure=[1.0, 1000.0, None, 1.0, None, 1000.0, 1.0])
    expected = [("A", day("2023-12-31"), day("2024-01-02"), 3, 1)]
    assert_rows_equal(query("coverage_gaps", rows * 2), expected)


def test_duplicate_days_distinguish_exact_duplicates_conflicts_and_other_sites(query):
    rows = [observation("copy", humidity=None)] * 2
    rows += [observation("site"), observation("site", lat=31.0)]
    rows += [observation("conflict", temp_avg=temp) for temp in (10.1, 10.1, 10.3)]
    actual = query("duplicate_days", rows).drop("lat", "lon", "date")
    assert_rows_equal(actual, [("copy", 2, 1, 0.0), ("conflict", 3, 2, 0.2)])


def test_plausibility_bounds_are_inclusive(query):
    rows = [
        observation("fine", temp_max=55.0, temp_min=-50.0, wind_speed=75.0),
        observation("fine", temp_max=10.0, temp_min=10.0, wind_speed=0.0),
        observation("order", temp_min=10.1),
        observation("extreme", temp_max=55.1),
        observation("wind", wind_speed=-0.1),
    ]
    assert_rows_equal(
        query("implausible_rows", rows).select(
            "city", "bad_order", "bad_extreme", "bad_wind"
        ),
        [
            ("order", True, False, False),
            ("extreme", False, True, False),
            ("wind", False, False, True),
        ],
    )


def test_stuck_sensor_run_requires_five_consecutive_days(query):
    rows = series("2023-12-29", temp_avg=[*[7.0] * 5, *[8.0] * 4, None, 8.0])
    expected = [("A", 30.0, 110.0, day("2023-12-29"), day("2024-01-02"), 5, 7.0)]
    assert_rows_equal(query("stuck_sensor_runs", rows), expected)


def test_grid_rollup_floors_coordinates_and_weights_cities_equally(query):
    rows = [
        *map(observation, "AAAC"),
        observation("B", temp_avg=20.0, precipitation=2.0),
    ]
    stations = [station("A", -0.5, 4.9), station("B", -5.0, 0.0)]
    assert_rows_equal(
        query("grid_climate_rollup", rows, stations=stations),
        [
            (2024, "cell", -1, 4, 1, 10.0, 0.0),
            (2024, "cell", -5, 0, 1, 20.0, 2.0),
            (2024, "block", -5, 0, 2, 15.0, 1.0),
            (2024, "all", -90, -180, 2, 15.0, 1.0),
        ],
    )


def test_grid_point_uses_only_stations_within_100_km(query):
    distances = {"half way": 50.0, "just in": 99.9999, "just out": 100.0001}
    stations = [
        station(city, km * DEGREES_PER_KM, 0.0) for city, km in distances.items()
    ]
    rows = [
        row
        for n, city in enumerate(distances)
        for row in make_daily_observations(city, 2024, temp_avg=10.0 * n)
    ]
    actual = query("temperature_map", rows, stations=stations).filter(
        "grid_lat = 0 AND grid_lon = 0"
    )
    assert_rows_equal(actual, [(2024, 0.0, 0.0, 2, 2.0)], tolerance=1e-5)


def test_correlation_requires_thirty_paired_daily_changes(query):
    rows = [
        row
        for city, num_days, scale in [
            ("A", 31, 1.0),
            ("B", 31, -2.0),
            ("C", 30, 1.0),
            ("D", 30, 1.0),
        ]
        for row in series(
            "2024-01-01", city, temp_avg=[scale * (n % 3) for n in range(num_days)]
        )
    ]
    stations = [
        station("A"),
        station("B", 30.9),
        station("C", 31.0),
        station("D", 31.0),
    ]
    actual = query("neighbour_correlation", rows, stations=stations)
    assert_rows_equal(actual, [("A", 30, -1.0), ("B", 30, -1.0)], tolerance=1e-9)


def test_regions_transitively_connect_stations_within_25_km(query):
    offsets_km = {"c": 0.0, "B": 24.999, "a": 49.998, "apart": 74.999}
    stations = [station(city, km * DEGREES_PER_KM) for city, km in offsets_km.items()]
    expected = [("c", "B", 3), ("B", "B", 3), ("a", "B", 3), ("apart", "apart", 1)]
    assert_rows_equal(query("station_regions", stations=stations), expected)


def test_versions_are_ordered_by_received_at_then_update_id(query):
    feed = [
        update(9, 1, temp_avg=10.1),
        *[update(3, 2, temp_avg=10.4)] * 2,
        update(2, 2, temp_avg=10.3),
    ]
    actual = query("observation_history", observation_feed=feed)
    assert_rows_equal(
        actual.select("update_id", "version_no", "valid_to", "temp_change"),
        [
            (9, 1, timestamp_at_hour(2), None),
            (2, 2, timestamp_at_hour(2), 0.2),
            (3, 3, None, 0.1),
        ],
    )


def test_payload_audit_assigns_first_matching_verdict(query):
    cases = [
        (None, "no_daily", 0, None),
        (daily(weathercode=None), "no_dates", 0, None),
        (
            daily("never", weathercode=None, precipitation_sum=[]),
            "missing_array",
            1,
            None,
        ),
        (daily("never", precipitation_sum=[]), "short_array", 1, None),
        (daily("2023-02-29"), "bad_date", 1, None),
        (
            daily(*["2024-02-29"] * 3, temperature_2m_min=[1.0, None, 1.0, 1.0]),
            "usable",
            3,
            2,
        ),
    ]
    actual = query(
        "payload_audit",
        payloads=[make_payload(n, "A", case[0]) for n, case in enumerate(cases)],
    )
    assert_rows_equal(actual, [(n, "A", *case[1:]) for n, case in enumerate(cases)])


def test_label_counts_group_codes_by_label_and_ignore_extra_elements(query):
    payloads = [
        make_payload(
            1, "A", daily(*["2024-01-01"] * 5, weathercode=[0, 1, 1, None, 4, 95])
        )
    ]
    actual = query("weather_label_counts", payloads=payloads)
    assert_rows_equal(actual, [("A", "晴", 3, 0.6), ("A", "未知", 2, 0.4)])


def test_each_fetch_has_one_outcome(query):
    valid = daily("2024-01-01")
    attempts = [
        (valid, 200),
        (valid, 200),
        ("<html>", 200),
        (valid, 429),
        (None, 503),
        (None, None),
    ]
    responses = [response(n, "A", *attempt) for n, attempt in enumerate(attempts)]
    assert_rows_equal(
        query("fetch_outcomes", responses=responses),
        [("A", 6, 2, 1, 1, 1, 1, timestamp_at_hour(1))],
    )


def test_unanswered_lookups_include_reason_and_suggestion(query):
    lookups = [
        ("city_avg_temp", "A", None),
        ("monthly_precipitation", "A", 2024),
        ("monthly_precipitation", "A", 2019),
        *[("city_avg_temp", " a", None)] * 2,
        ("seasonal_comparison", "B", None),
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": timestamp_at_hour(n),
            "route": route,
            "city": city,
            "year": year,
        }
        for n, (route, city, year) in enumerate(lookups)
    ]
    assert_rows_equal(
        query("unanswered_lookups", [observation()], lookup_requests=requests),
        [
            ("monthly_precipitation", "A", 2019, 1, "no_year", None),
            ("city_avg_temp", " a", None, 2, "unknown_city", "A"),
            ("seasonal_comparison", "B", None, 1, "unknown_city", None),
        ],
    )
