"""Maximum rolling precipitation scales to more cities by increasing task count, not task size."""

from skyledger import sizing
from skyledger.operators.spells import max_rolling_precipitation
from tests.volume.traffic import network, traffic


def test_task_size_does_not_grow_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 8 << 10)
    df = network(spark, cities=200, days=365)
    with traffic(spark) as metrics:
        assert max_rolling_precipitation(df).toArrow().num_rows == 200
    assert (
        metrics.largest_task_rows
        < 2.5 * 200 * 365 / sizing.estimate_partition_count(df)
    )
    assert sizing.estimate_partition_count(
        df.union(df)
    ) > 1.5 * sizing.estimate_partition_count(df)
