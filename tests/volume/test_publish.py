"""Tests that publishing writes rows directly to their year partitions."""

from skyledger.plans.publish import publish_dataset, published_dataset
from tests.support import assert_rows_equal, frame, observation
from tests.volume.traffic import network, traffic


def test_partitioned_write_avoids_in_memory_sort_by_year(spark, tmp_path):
    df = network(spark, cities=4, days=1000)
    dataset = published_dataset(spark, str(tmp_path))
    with traffic(spark) as metrics:
        dataset.replace(df)
    assert metrics.peak_memory == 0
    assert_rows_equal(dataset.read(), df)


def test_task_can_write_more_year_partitions_than_max_open_files(spark, tmp_path):
    df = frame(
        spark, [observation(date=f"{year}-01-01") for year in range(1950, 2020)] * 2
    )
    assert publish_dataset(df.coalesce(1), str(tmp_path)).row_count == 140
    assert_rows_equal(published_dataset(spark, str(tmp_path)).read(), df)
