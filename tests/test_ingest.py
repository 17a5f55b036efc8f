"""Tests for payload, response and CSV parsing, and cleaning. All malformed inputs are synthetic."""

from __future__ import annotations

import hashlib
import json
import math

import pytest
from pyspark.errors import PySparkException

from skyledger.operators import cleaning, csv_lines, normalize, payloads
from skyledger.operators.responses import parse_responses
from skyledger.rules import HIGHLAND_RANGES, Bounds
from skyledger.schemas import (
    PAYLOADS_SCHEMA,
    RESPONSES_SCHEMA,
    STATIONS_SCHEMA,
    TEXT,
    build_schema,
)
from tests.support import (
    daily,
    day,
    frame,
    observation,
    make_payload,
    response,
    station,
    collect_tuples,
)

TWO_DAYS = ("2024-01-01", "2024-01-02")
RESPONSE_BODY = json.dumps({"daily": daily(*TWO_DAYS), "elevation": 12})
CSV_LINE = "A,2024-01-01,2024,1,10.0,15.0,5.0,50.0,0.0,3.0,北,1000.0,晴,30.0,110.0"


def get_response_verdicts(spark, bodies, status=200):
    rows = [
        response(response_id, "A", body, status)
        for response_id, body in enumerate(bodies)
    ]
    return [
        row.verdict
        for row in parse_responses(frame(spark, rows, RESPONSES_SCHEMA)).collect()
    ]


def parse_lines(spark, lines):
    lines_df = frame(spark, [{"line": line} for line in lines], build_schema(line=TEXT))
    return csv_lines.parse_csv_lines(lines_df)


def test_flattening_preserves_null_positions_and_ignores_extra_elements(spark):
    arrays = daily(*TWO_DAYS, precipitation_sum=[None, 2.25, 9.0])
    daily_df = payloads.flatten_daily_payloads(
        frame(spark, [make_payload(1, "A", arrays)], PAYLOADS_SCHEMA)
    )
    assert collect_tuples(daily_df.select("seq", "date", "precipitation_sum")) == [
        (1, day("2024-01-01"), None),
        (2, day("2024-01-02"), 2.25),
    ]


@pytest.mark.parametrize(
    "verdict, arrays",
    [
        ("missing_array", daily(*TWO_DAYS, weathercode=None)),
        ("short_array", daily(*TWO_DAYS, weathercode=[0])),
        ("bad_date", daily("2024-01-01T00:00")),
    ],
)
def test_strict_flattening_fails_on_malformed_payload(spark, verdict, arrays):
    payloads_df = frame(spark, [make_payload(1, "A", arrays)], PAYLOADS_SCHEMA)
    assert payloads.flatten_daily_payloads(payloads_df).collect() == []
    with pytest.raises(PySparkException, match=f"malformed payload for A: {verdict}"):
        payloads.flatten_daily_payloads(payloads_df, strict=True).collect()


def test_strict_flattening_skips_payloads_without_days(spark):
    rows = [
        make_payload(1, "A", None),
        make_payload(2, "A", daily()),
        make_payload(3, "A", daily(*TWO_DAYS)),
    ]
    assert (
        payloads.flatten_daily_payloads(
            frame(spark, rows, PAYLOADS_SCHEMA), strict=True
        ).count()
        == 2
    )


def test_normalize_fills_defaults_and_drops_days_with_null_temperature(spark):
    nulls = [None, None]
    arrays = daily(
        *TWO_DAYS,
        temperature_2m_min=[0.35, None],
        precipitation_sum=nulls,
        windspeed_10m_max=nulls,
        relative_humidity_2m_mean=nulls,
        weathercode=nulls,
    )
    payloads_df = frame(
        spark,
        [make_payload(1, "A", arrays), make_payload(2, "a", arrays)],
        PAYLOADS_SCHEMA,
    )
    normalized_df = normalize.normalize_observations(
        payloads_df, frame(spark, [station("A", 1.5)], STATIONS_SCHEMA)
    )
    result_df = normalized_df.select(
        "temp_min", "precipitation", "wind_speed", "humidity", "weather", "lat"
    )
    assert collect_tuples(result_df) == [(0.4, 0.0, 0.0, None, "未知", 1.5)]


def test_body_truncated_at_any_offset_is_rejected(spark):
    truncated_bodies = [RESPONSE_BODY[:end] for end in range(1, len(RESPONSE_BODY))]
    assert set(get_response_verdicts(spark, truncated_bodies)) == {"bad_json"}


def test_body_must_be_single_standard_json_object_with_numeric_arrays(spark):
    bodies = [
        "<html>Back shortly.</html>",
        f"[{RESPONSE_BODY}]",
        *[
            RESPONSE_BODY + suffix
            for suffix in ("x", "}", "]}", RESPONSE_BODY, f",{RESPONSE_BODY}")
        ],
        RESPONSE_BODY + ',{"end_of_body":true}]} <html>',
        RESPONSE_BODY
        + f',{{"end_of_body":"{hashlib.sha256(RESPONSE_BODY.encode()).hexdigest()}"}}]}}',
        RESPONSE_BODY.replace('"', "'"),
        *[
            RESPONSE_BODY.replace("15.0", value, 1)
            for value in ('"15.0"', "NaN", '"NaN"', "true", "[1]")
        ],
        RESPONSE_BODY.replace("[0, 0]", "[0, 1.5]"),
    ]
    assert get_response_verdicts(spark, bodies) == ["bad_json"] * len(bodies)


def test_body_parsing_ignores_formatting_but_is_case_sensitive(spark):
    indented_body = json.dumps(json.loads(RESPONSE_BODY), indent=2, sort_keys=True)
    bodies = [
        RESPONSE_BODY,
        f"\n {indented_body}\n",
        RESPONSE_BODY.replace("daily", "Daily"),
        "",
        None,
    ]
    expected = ["usable", "usable", "no_daily", "empty_body", "empty_body"]
    assert get_response_verdicts(spark, bodies) == expected


def test_body_parsing_ignores_extra_fields(spark):
    extra_fields = [
        {"end_of_body": "x"},
        {"end_of_body": [{}]},
        {"unreadable": 1, "items": None},
    ]
    bodies = [json.dumps(json.loads(RESPONSE_BODY) | fields) for fields in extra_fields]
    assert get_response_verdicts(spark, bodies) == ["usable"] * len(extra_fields)


def test_failed_request_is_rejected_despite_valid_body(spark):
    assert get_response_verdicts(spark, [RESPONSE_BODY], 429) == ["http_error"]
    assert get_response_verdicts(spark, [RESPONSE_BODY], None) == ["timeout"]


def test_csv_parsing_reports_reason_for_each_malformed_line(spark):
    expected_errors = {
        CSV_LINE + ',surplus,"a,b"': None,
        CSV_LINE + "," * 50_000: None,
        "#" + CSV_LINE: None,
        "\x00" + CSV_LINE: None,
        " ": "bad_date",
        CSV_LINE.replace("50.0", " 5e1 "): None,
        CSV_LINE.replace("晴", ""): None,
        CSV_LINE.replace("110.0", '"110.0'): "unclosed_quote",
        CSV_LINE + ',"open ""note""': "unclosed_quote",
        CSV_LINE.replace("A", '""'): "bad_city",
        CSV_LINE.replace("01-01", "02-30"): "bad_date",
        CSV_LINE.replace(",2024,", ",2024.0,"): "bad_year",
        CSV_LINE.replace("15.0", "1e999"): "bad_temp_max",
        CSV_LINE.replace("3.0", "3.1f"): "bad_wind_speed",
        CSV_LINE.removesuffix(",110.0"): "bad_lon",
    }
    parsed_df = parse_lines(
        spark, [csv_lines.HEADER, "", None, *expected_errors, csv_lines.HEADER]
    )
    assert dict(collect_tuples(parsed_df.select("line", "problem"))) == expected_errors


def test_csv_text_fields_preserve_quotes_whitespace_and_long_values(spark):
    expected_cities = {
        '"a, ""b"""': 'a, "b"',
        " c\\ ": " c\\ ",
        '"' + 'd""' * 50000 + '"': 'd"' * 50000,
    }
    parsed_df = parse_lines(
        spark, [CSV_LINE.replace("A", raw_field) for raw_field in expected_cities]
    )
    assert [
        row.city for row in csv_lines.select_valid_rows(parsed_df).collect()
    ] == list(expected_cities.values())


def test_strict_csv_parsing_fails_on_malformed_line(spark):
    with pytest.raises(PySparkException, match="damaged CSV line"):
        csv_lines.select_valid_rows(
            parse_lines(spark, [CSV_LINE, CSV_LINE[:20]]), strict=True
        ).count()


def test_bounds_are_inclusive_and_only_finite_values_pass(spark):
    valid_values = {
        "temp_avg": [-50.0, 55.0],
        "humidity": [0.0, 100.0],
        "pressure": [900.0, 1100.0],
    }
    invalid_values = {
        "temp_avg": [55.1, math.nan],
        "humidity": [100.1, None],
        "precipitation": [-0.1, math.nan, math.inf, -math.inf],
        "pressure": [899.9],
    }
    rows = [
        observation(city, **{field: value})
        for city, cases in {"kept": valid_values, "removed": invalid_values}.items()
        for field, values in cases.items()
        for value in values
    ]
    raw_df = frame(spark, rows)
    assert (
        collect_tuples(cleaning.clean_observations(raw_df).select("city"))
        == [("kept",)] * 6
    )
    assert cleaning.clean_observations(raw_df, HIGHLAND_RANGES).count() == 7
    assert collect_tuples(cleaning.cleaning_report(raw_df)) == [(15, 6, 9, 2, 2, 4, 1)]
    reasons_df = cleaning.rejection_reasons(raw_df).filter(
        "city = 'removed' AND field = 'precipitation'"
    )
    assert collect_tuples(reasons_df) == [("removed", "precipitation", 9, 1, 2, 1, 0)]


def test_bounds_rejects_empty_range():
    with pytest.raises(ValueError, match="holds no value"):
        Bounds(2, 1)
