"""Tests that each daily series is shuffled as a unit when joined to neighbouring stations."""

from skyledger.models.reconstruction import reconstruct_daily_temps
from tests.volume.traffic import network, get_distinct_stations, traffic


def test_daily_rows_are_not_shuffled_once_per_neighbour(spark):
    df = network(spark, cities=10, days=1200)
    stations = get_distinct_stations(df)
    with traffic(spark) as metrics:
        assert reconstruct_daily_temps(df, stations).toArrow().num_rows == 10 * 31
    assert metrics.shuffled_rows < 2.5 * 12_000
