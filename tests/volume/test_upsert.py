"""An upsert shuffles only the rows that it may replace."""

import math

from skyledger.operators import relational, sifting
from skyledger.plans import corrections
from tests.support import assert_rows_equal, frame, observation
from tests.volume.traffic import make_corrections_feed, network, traffic


def test_unaffected_rows_are_not_shuffled(spark, tmp_path):
    df = network(spark, cities=10, days=1000)
    feed_df = make_corrections_feed(df)
    with traffic(spark) as metrics:
        report = corrections.upsert_observations(feed_df, str(tmp_path), df)
    assert report == corrections.UpsertReport(inserted_keys=0, replaced_keys=10)
    assert (
        corrections.corrected_observations_table(spark, str(tmp_path)).read().count()
        == 10_000
    )
    assert metrics.shuffled_rows < 500


def test_prefilter_matches_null_nan_and_signed_zero_join_keys(spark):
    existing_rows = [
        observation("old", lat=lat) for lat in (None, math.nan, -0.0, 1.0, 1.0)
    ]
    updates = [observation("new", lat=lat) for lat in (None, -math.nan, 0.0)]
    merged_df = relational.upsert_few(
        frame(spark, existing_rows), frame(spark, updates), ["lat"]
    )
    assert_rows_equal(merged_df.select("city"), [("new",)] * 3 + [("old",)] * 2)


def test_saturated_bloom_filter_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(sifting, "_WORDS", 2)
    merged_df = relational.upsert_few(spark.range(500), spark.range(450, 550), ["id"])
    assert_rows_equal(merged_df, spark.range(550))
