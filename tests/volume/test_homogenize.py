"""Tests that each monthly series is shuffled as a unit, and only while it can affect the result."""

from pyspark.sql import functions as F

from skyledger.models.homogenize import homogenize_temp_series
from tests.support import assert_rows_equal
from tests.volume.traffic import network, get_distinct_stations, traffic


def test_monthly_rows_are_not_shuffled_once_per_neighbour(spark):
    df = network(spark, cities=10, days=3653)
    stations = get_distinct_stations(df)
    with traffic(spark) as metrics:
        assert homogenize_temp_series(df, stations).toArrow().num_rows == 1200
    assert metrics.shuffled_rows < 6 * 1200


def test_later_iterations_do_not_shuffle_converged_cities(spark):
    df = network(spark, cities=100, days=3653)
    stations = get_distinct_stations(df)
    steps_by_year = {2025: 3.0, 2028: 5.0, 2031: 4.0}
    offset = sum(
        F.when(F.col("year") >= year, step).otherwise(0.0)
        for year, step in steps_by_year.items()
    )
    shifted_temp = F.col("temp_avg") + F.when(F.col("city") == "S0", offset).otherwise(
        0.0
    )
    with traffic(spark) as metrics:
        series = homogenize_temp_series(
            df.withColumn("temp_avg", shifted_temp), stations
        )
    detected_steps = series.filter("is_step").select("city", "year", "month")
    assert_rows_equal(detected_steps, [("S0", year, 1) for year in steps_by_year])
    assert series.count() == 12_000
    assert metrics.shuffled_rows < 8 * 12_000
