"""Validation joins check results back only to the rows that they may affect."""

from collections import Counter

from skyledger.operators.vetting import validate_observations
from skyledger.plans.layout import OutputLayout
from skyledger.plans.vet import (
    build_validated_dataset,
    quarantine_dataset,
    validated_dataset,
)
from skyledger.sources.scratch import materialize
from tests.support import assert_rows_equal, day, frame, observation, collect_tuples
from tests.volume.traffic import network, traffic


def test_verdict_assignment_does_not_shuffle_valid_rows(spark):
    stuck_rows = [
        observation("stuck", day("2024-03-01", n), lat=50.0) for n in range(5)
    ]
    faulty_rows = [
        *stuck_rows,
        stuck_rows[0],
        observation("warm", temp_avg=25.0, temp_max=30.0),
    ]
    df = materialize(
        network(spark, cities=10, days=1000).union(frame(spark, faulty_rows))
    )
    with traffic(spark) as metrics:
        verdict_counts = validate_observations(df).groupBy("verdict").count().toArrow()
    assert_rows_equal(
        verdict_counts, [("kept", 10_001), ("stuck", 4), ("copy", 1), ("outlier", 1)]
    )
    assert metrics.shuffled_rows < 5.5 * 10_000


def test_verdict_assignment_rescans_only_suspect_rows(spark, tmp_path):
    faulty_df = frame(spark, [observation(), observation(), observation(humidity=None)])
    df = materialize(network(spark, cities=10, days=1000).union(faulty_df))
    with traffic(spark) as metrics:
        report = build_validated_dataset(df, OutputLayout.under(str(tmp_path)))
    assert Counter(report.verdicts) == Counter(kept=10_001, copy=1, out_of_range=1)
    assert metrics.scanned_rows < 5.5 * 10_000


def test_edge_case_keys_and_conflicting_readings_get_per_row_verdicts(spark):
    def make_row(temp: float, city="mixed", **overrides) -> dict:
        return observation(
            city, temp_avg=temp, temp_min=-20.0, temp_max=40.0, **overrides
        )

    def make_stuck_rows(city: str | None, lat: float) -> list[dict]:
        return [observation(city, day("2024-03-01", n), lat=lat) for n in range(5)]

    stuck_rows = make_stuck_rows("stuck", 50.0)
    null_key_rows = [
        observation(None),
        observation(lat=None),
        {**observation(), "date": None},
    ]
    cases = [
        *[
            (row, "kept")
            for row in [
                *null_key_rows * 2,
                *make_stuck_rows(None, 60.0),
                make_row(30.0, None),
            ]
        ],
        # These neighbouring stations keep the grid cell's median at 10 degrees.
        *[(make_row(10.0, city), "kept") for city in "BCD"],
        *[(make_row(temp), "outlier") for temp in (-5.0, 3.9, 16.1, 16.1, 30.0)],
        *[(make_row(temp), "conflict") for temp in (4.0, 16.0)],
        (make_row(30.0, wind_speed=None), "implausible"),
        (make_row(30.0, pressure=None), "out_of_range"),
        *zip(
            [make_row(10.0, ""), make_row(10.0, ""), make_row(25.0, "")],
            ["kept", "copy", "outlier"],
        ),
        *zip(stuck_rows, ["kept", "stuck", "stuck", "stuck", "stuck"]),
        (stuck_rows[0], "copy"),
        ({**stuck_rows[2], "temp_avg": 9.0}, "stuck"),
        (dict.fromkeys(observation()), "out_of_range"),
    ]
    validated_df = validate_observations(frame(spark, [row for row, _ in cases]))
    assert Counter(collect_tuples(validated_df)) == Counter(
        (*row.values(), verdict) for row, verdict in cases
    )


def test_validated_and_quarantine_datasets_can_be_revalidated_in_place(spark, tmp_path):
    layout = OutputLayout.under(str(tmp_path))
    rows = [
        observation(),
        observation(),
        observation("B"),
        observation("C", humidity=None),
    ]
    first_report = build_validated_dataset(frame(spark, rows), layout)
    rejected_df = quarantine_dataset(spark, layout).read().drop("verdict")
    combined_df = validated_dataset(spark, layout).read().union(rejected_df)
    assert build_validated_dataset(combined_df, layout) == first_report
