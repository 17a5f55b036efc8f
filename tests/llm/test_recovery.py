"""Tests that operators with materialized intermediates recover from losing executor state."""

from __future__ import annotations

import pytest

from skyledger.llm import queries
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "query", [queries.simhash_components, queries.deduplicated_passages]
)
def test_result_is_unchanged_after_losing_shuffle_files_and_cached_blocks(
    spark, small_dir, query
):
    result_df = query(spark, small_dir)
    expected = result_df.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(result_df.toArrow(), expected)
