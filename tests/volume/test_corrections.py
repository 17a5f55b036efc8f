"""Tests that applying stored corrections shuffles only the rows they might replace."""

from skyledger.operators.corrections import apply_corrections
from tests.volume.traffic import make_corrections_feed, network, traffic


def test_uncorrected_readings_are_not_shuffled(spark):
    df = network(spark, cities=10, days=1000)
    feed = make_corrections_feed(df)
    with traffic(spark) as metrics:
        temps = apply_corrections(df, feed).toArrow()["temp_avg"].to_pylist()
    assert (len(temps), temps.count(14.0)) == (10_000, 10)
    assert metrics.shuffled_rows < 500
