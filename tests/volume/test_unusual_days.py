"""Non-skewed cities are scored with one shuffle, and skew handling gives the same scores."""

import math

from pyspark.sql import functions as F

from skyledger.models import unusual_days
from skyledger.sources.scratch import materialize
from tests.support import assert_rows_equal, frame, observation
from tests.volume.traffic import network, traffic


def test_non_skewed_cities_are_shuffled_once(spark):
    df = network(spark, cities=10, days=1000)
    with traffic(spark, broadcast_limit="4k") as metrics:
        assert unusual_days.unusual_day_scores(df).toArrow().num_rows == 10_000
    assert metrics.shuffled_rows < 1.1 * 10_000


def test_skew_handling_does_not_change_scores(spark, monkeypatch):
    edge_cases = [
        observation("S0", "2023-01-09", temp_avg=30.0),
        observation("S0", "2023-02-09", wind_speed=999.9),
        *[
            observation("S1", f"2023-01-{day:02}", lon=111.0)
            for day in (1, 4, 5, 9, 10)
        ],
        observation("S2", "2023-03-01", temp_max=math.nan),
        observation("S3", "2023-03-01", wind_speed=None),
        observation("alone"),
    ]
    df = materialize(network(spark, cities=4, days=400).union(frame(spark, edge_cases)))
    scores = unusual_days.unusual_day_scores(df).toArrow()
    monkeypatch.setattr(unusual_days, "_CITY_ROWS", 0)
    skew_handled_df = unusual_days.unusual_day_scores(df)
    nan_safe_columns = {"score": F.nanvl("score", F.lit(-1.0))}
    assert scores.num_rows == 1610
    baseline_df = spark.createDataFrame(scores).withColumns(nan_safe_columns)
    assert_rows_equal(baseline_df, skew_handled_df.withColumns(nan_safe_columns))
