"""Tests for the physical plan properties that let the jobs scale to a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.models import imputation, unusual_days
from skyledger.operators import (
    collection,
    corrections,
    dashboard,
    normalize,
    relational,
    sensor_checks,
    summaries,
)
from skyledger.operators.payloads import filter_usable_payloads
from skyledger.plans.publish import publish_dataset, published_dataset
from skyledger.queries import climate, quality, results, spatial
from skyledger.queries.common import read_clean_observations
from skyledger.results import RESULT_SPECS
from skyledger.schemas import FEED_SCHEMA, STATIONS_SCHEMA
from skyledger.session import session_settings
from skyledger.sources.inputs import read_inputs
from skyledger.sources.scratch import checkpoint, materialize
from skyledger.spatial import grids
from skyledger.streaming.job import deduplicate_within_batches
from skyledger.streaming.results import AnnualResults
from tests.support import assert_rows_equal, day, frame, observation, station, update

# Simulate large inputs: nothing can be broadcast and a hot key exceeds the AQE skew threshold.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(rows) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            rows.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", RESULT_SPECS)
def test_result_uses_single_filtered_scan_and_aggregates_before_shuffle(
    spark, small_dir, plan_of, name
):
    plan = plan_of(getattr(results, name)(spark, small_dir))
    before_first_shuffle = plan.rsplit("Exchange", 1)[1]
    assert plan.count("FileScan") == 1
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )
    assert "GreaterThanOrEqual(pressure,900.0)" in plan
    assert not re.search("Python|Pandas|Join|SinglePartition|weather:string", plan)


def test_lookup_filters_are_pushed_down_to_published_dataset(
    spark, small_dir, tmp_path, plan_of
):
    publish_dataset(read_clean_observations(spark, small_dir), str(tmp_path))
    monthly = summaries.monthly_precipitation(
        published_dataset(spark, str(tmp_path)).read()
    )
    plan = plan_of(dashboard.precipitation_for_city_year(monthly, "A", 2023))
    assert (
        re.search(r"PartitionFilters: \[[^\]]*= 2023", plan)
        and "EqualTo(city,A)" in plan
    )


def test_rankings_apply_partial_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(climate.yearly_city_rankings(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)


def test_stations_are_broadcast_only_below_threshold(spark, small_dir, plan_of):
    inputs = read_inputs(spark, small_dir, "payloads", "stations")
    assert "BroadcastHashJoin" in plan_of(normalize.normalize_observations(*inputs))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert "Broadcast" not in plan_of(normalize.normalize_observations(*inputs))


def test_sample_applies_partial_group_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(climate.stratified_day_sample(spark, small_dir))
    limit_subplan = re.search(r"WindowGroupLimit .* 30, Partial(?s:.*?)FileScan", plan)[
        0
    ]
    assert "Exchange" not in limit_subplan


def test_full_rows_are_compared_only_for_duplicate_keys(spark, small_dir, plan_of):
    plan = plan_of(quality.duplicate_days(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(.*weather.*\n.*Aggregate.*\n.*LeftSemi", plan
    )


def test_earliest_payload_selection_avoids_sort_and_shuffle(spark, small_dir, plan_of):
    payloads, stations = read_inputs(spark, small_dir, "payloads", "stations")
    plan = plan_of(
        collection.select_earliest_payloads(filter_usable_payloads(payloads), stations)
    )
    assert not re.search("Sort|hashpartitioning", plan)


def test_backfill_reads_only_candidate_months_and_cities(spark, small_dir, plan_of):
    (raw,) = read_inputs(spark, small_dir, "observations")
    days = frame(
        spark,
        [observation("A", date) for date in ("2023-12-31", "2024-01-05", "2024-06-09")],
    )
    plan = plan_of(
        collection.missing_days(days.selectExpr("*", "1 payload_id", "1 seq"), raw)
    )
    assert (
        "GreaterThanOrEqual(date,2023-12-01),LessThanOrEqual(date,2024-01-31)" in plan
    )
    assert (
        "GreaterThanOrEqual(date,2024-06-01),LessThanOrEqual(date,2024-06-30)" in plan
    )
    assert "LeftSemi" in plan


def test_observation_batch_uses_hash_aggregation(spark, small_dir, tmp_path, plan_of):
    (raw,) = read_inputs(spark, small_dir, "observations")
    totals = AnnualResults(spark, str(tmp_path)).reduce(raw)
    before_first_shuffle = plan_of(totals).rsplit("Exchange", 1)[1]
    assert (
        "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle
    )


def make_skewed_df(spark, **overrides):
    """Build a skewed DataFrame whose rows all default to the same city and date."""
    defaults = {name: F.lit(value) for name, value in observation().items()}
    return spark.range(0, 40_000, numPartitions=8).withColumns(
        {**defaults, **overrides}
    )


def test_request_join_splits_skewed_city_partition(spark, plan_of):
    requests = checkpoint(
        make_skewed_df(spark, request_id=F.col("id"), route=F.lit("city_avg_temp"))
    )
    result = summaries.city_avg_temp(frame(spark, [observation()]))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        answers = dashboard.answer_requests(requests, "city_avg_temp", result)
        assert answers.toArrow().num_rows == 40_000
        assert "skew=true" in plan_of(answers)


def test_station_join_splits_skewed_city_partition(spark, plan_of):
    skewed_df = checkpoint(make_skewed_df(spark).select("id", "city"))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        joined_df = normalize.attach_coordinates(
            skewed_df, frame(spark, [station("A")], STATIONS_SCHEMA)
        )
        assert joined_df.toArrow().num_rows == 40_000
        assert "skew=true" in plan_of(joined_df)


def test_median_join_splits_skewed_cell_partition(spark, plan_of):
    skewed_df = checkpoint(make_skewed_df(spark, temp_avg=F.col("id") % 200 / 10))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        outliers = sensor_checks.neighbour_outliers(skewed_df)
        assert outliers.toArrow().num_rows == 16_000
        assert "skew=true" in plan_of(outliers)


def _run_changed_results(rows):
    feed = frame(rows.sparkSession, [update(1, 0, date="2024-01-02")], FEED_SCHEMA)
    return corrections.changed_results(corrections.annual_results(rows), rows, feed)


def _run_neighbour_correlation(rows):
    cities = rows.withColumn("city", F.col("temp_avg").cast("string"))
    days = cities.union(cities.withColumn("date", F.date_add("date", 1)))
    return grids.neighbour_correlation(
        days, cities.select("city", "lat", "lon"), min_days=1
    )


@pytest.mark.parametrize(
    "operator",
    [
        unusual_days.unusual_day_scores,
        imputation.impute_humidity,
        _run_changed_results,
        _run_neighbour_correlation,
    ],
)
def test_statistics_join_splits_skewed_group_partition(spark, plan_of, operator):
    date = F.when(F.col("id") < 100, day("2024-01-01")).otherwise(day("2024-01-15"))
    skewed_df = materialize(
        make_skewed_df(spark, temp_avg=F.col("id") / 1000, date=date).drop("id")
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        result = operator(skewed_df)
        assert result.toArrow().num_rows
        assert "skew=true" in plan_of(result)


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    df = spark.range(5000).withColumn("key", F.greatest(F.col("id") % 10, F.lit(6)))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = relational.with_row_number(df, ["key"], ["id"], "seq")
        hot_key_partitions = (
            numbered_df.where("key = 6").select(F.spark_partition_id(), "seq").toArrow()
        )
    expected_row_number = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    assert_rows_equal(numbered_df, df.withColumn("seq", expected_row_number))
    assert len(hot_key_partitions.column(0).unique()) > 1


def test_versions_are_deduplicated_within_input_partition(spark):
    rows = [update(i % 50, i % 50 // 2) for i in range(500)] + [update(99, 0, "B")]
    deduplicated_df = deduplicate_within_batches(
        frame(spark, rows, FEED_SCHEMA).coalesce(1),
        ["city"],
        ["received_at", "update_id"],
    )
    assert_rows_equal(
        deduplicated_df.select("city", "update_id"), [("A", 49), ("B", 99)]
    )


@pytest.mark.parametrize(
    "query", [spatial.nearest_stations, spatial.regional_heat_events]
)
def test_result_survives_loss_of_shuffle_outputs_and_cached_blocks(
    spark, small_dir, query
):
    result = query(spark, small_dir)
    expected = result.toArrow()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_rows_equal(result.toArrow(), expected)
