"""Test column expressions against Python's decimal, date and regular expression behaviour."""

from __future__ import annotations

import math
import random
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal
from functools import partial

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import dates, decimals, parsing, weather
from skyledger.schemas import DATE, DOUBLE, INT, TEXT, build_schema
from tests.support import assert_rows_equal, day, frame, collect_tuples


def apply(spark, column_fn, values, data_type):
    df = frame(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [
        result for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
    ]


def round_to_tenth(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.1"), ROUND_HALF_EVEN))


def test_rounding_matches_decimal_half_even(spark):
    values = [number / 100 for number in range(-12000, 12000)] + [
        0.2500000000001,
        1004.35,
        1e15,
    ]
    expected = [round_to_tenth(Decimal(repr(value))) for value in values]
    assert apply(spark, decimals.rounded, values, DOUBLE) == expected


def test_rounding_preserves_nulls_and_large_values_and_avoids_negative_zero(spark):
    zero, tie, null_value, large_value = apply(
        spark, decimals.rounded, [-0.04, -0.05, None, 1e300], DOUBLE
    )
    assert (math.copysign(1, zero), math.copysign(1, tie), null_value, large_value) == (
        1,
        1,
        None,
        1e300,
    )


def test_wind_conversion_rounds_exact_quotient(spark):
    values = [number / 100 for number in range(20000)]
    expected = [
        round_to_tenth(Decimal(repr(value)) / Decimal("3.6")) for value in values
    ]
    assert apply(spark, weather.metres_per_second, values, DOUBLE) == expected


@settings(max_examples=8, deadline=None, database=None)
@given(seed=st.integers(), places=st.integers(1, 4))
def test_sums_and_means_are_exact(spark, seed, places):
    rng = random.Random(seed)
    groups = {
        key: [
            Decimal(rng.randint(-999, 999)).scaleb(-places)
            for _ in range(rng.choice([1, 2, 4]))
        ]
        for key in range(500)
    }
    rows = [
        {"key": key, "value": float(v)}
        for key, values in groups.items()
        for v in values
    ]
    result_df = (
        frame(spark, rows, build_schema(key=INT, value=DOUBLE))
        .groupBy("key")
        .agg(
            decimals.rounded_mean("value"),
            decimals.rounded_ratio(decimals.exact_sum("value"), F.lit(1)),
        )
    )
    expected = [
        (key, round_to_tenth(sum(v) / len(v)), round_to_tenth(sum(v)))
        for key, v in groups.items()
    ]
    assert_rows_equal(result_df, expected)


def test_parse_decimal_accepts_only_decimal_literals(spark):
    valid_cases = {"+.5": 0.5, "7.": 7.0, "1e1": 10.0, " -2.5\t": -2.5, "1E-1\n": 0.1}
    invalid_inputs = [
        None,
        "",
        " ",
        "1 2",
        *". e1 1e +-5 NaN inf 2,5 2.5F 0x1p3 ５".split(),
    ]
    actual = apply(spark, parsing.parse_decimal, [*valid_cases, *invalid_inputs], TEXT)
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_integer_rejects_decimal_points_and_exponents(spark):
    inputs = [" +7 ", "-1", "7.0", "1e1", "99999999999", ""]
    assert apply(spark, parsing.parse_integer, inputs, TEXT) == [
        7,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_parse_date_requires_strict_format_and_valid_calendar_date(spark):
    invalid_inputs = [
        "2023-02-29",
        "2024-2-09",
        "2024",
        " 2024-02-09",
        "2024-02-09\n",
        "0000-01-01",
        None,
    ]
    actual = apply(spark, parsing.parse_date, ["2024-02-29", *invalid_inputs], TEXT)
    assert actual == [day("2024-02-29"), *[None] * len(invalid_inputs)]


def test_season_maps_december_through_february_to_winter(spark):
    assert (
        "".join(apply(spark, dates.season, range(1, 13), INT))
        == "冬冬春春春夏夏夏秋秋秋冬"
    )


def test_count_days_counts_distinct_dates_in_leap_year(spark):
    values = [day("2024-01-01", offset) for offset in range(366)] * 2 + [None]
    assert apply(spark, dates.count_days, values, DATE) == [366]


def test_unmapped_and_null_weather_codes_are_labelled_unknown(spark):
    labels = apply(spark, weather.weather_label, [0, 67, 99, 4, -1, None], INT)
    assert labels == ["晴", "冻雨", "强雷阵雨冰雹", "未知", "未知", "未知"]


def test_synthetic_wind_directions_are_uniformly_distributed(spark):
    values = [day("2020-01-01", offset) for offset in range(4000)]
    directions = apply(
        spark, partial(weather.synthetic_wind_direction, F.lit("A")), values, DATE
    )
    counts = Counter(directions)
    assert set(counts) == set(weather.COMPASS_POINTS)
    assert all(400 < count < 600 for count in counts.values())
