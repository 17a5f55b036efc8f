"""Test sigma clipping, sketches and sampling against exact reference computations."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import estimates, normals
from skyledger.queries import climate
from skyledger.queries.common import read_clean_observations
from tests.support import (
    assert_rows_equal,
    clean_rows,
    day,
    frame,
    observation,
    to_pandas,
    collect_tuples,
    write_tables,
)


def clip(temps) -> list[int]:
    values = [round(temp * 10) for temp in temps]
    while True:
        n, total, sum_sq = (
            len(values),
            sum(values),
            sum(value * value for value in values),
        )
        inliers = [
            value
            for value in values
            if (n * value - total) ** 2 <= 9 * (n * sum_sq - total**2)
        ]
        if inliers == values:
            return values
        values = inliers


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_clipped_normals_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for key, temps in clean_rows(data_dir).groupby(["city", "month"])["temp_avg"]:
        inliers = np.array(clip(temps)) / 10
        expected.append(
            (
                *key,
                len(inliers),
                len(temps) - len(inliers),
                inliers.mean(),
                inliers.std(),
            )
        )
    assert_rows_equal(
        climate.clipped_normals(spark, data_dir), expected, tolerance=1e-9
    )


def test_clipping_keeps_boundary_values_and_iterates_to_convergence(spark):
    temps_by_city = {
        "on the limit": [0.1] * 9 + [7.1],
        "constant": [0.1] * 7,
        "one per pass": [0.0] * 12 + [0.1, 0.5, 2.5, 12.5, 55.0],
    }
    rows = [
        observation(city, temp_avg=temp)
        for city, temps in temps_by_city.items()
        for temp in temps
    ]
    assert_rows_equal(
        normals.clipped_normals(frame(spark, rows)),
        [
            ("on the limit", 1, 10, 0, 0.8, 2.1),
            ("constant", 1, 7, 0, 0.1, 0.0),
            ("one per pass", 1, 12, 5, 0.0, 0.0),
        ],
    )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, sample_dir):
    rows_by_city = dict(list(clean_rows(sample_dir).groupby("city")))
    repartitioned_df = read_clean_observations(spark, sample_dir).repartition(7)
    actual = collect_tuples(estimates.approx_percentiles_by_measure(repartitioned_df))
    assert len(actual) == 3 * len(rows_by_city)
    for city, measure, row_count, *percentiles in actual:
        values = rows_by_city[city][measure].to_numpy()
        assert row_count == len(values) and percentiles == sorted(percentiles)
        for quantile, value in zip(estimates.PERCENTILES.values(), percentiles):
            assert value in values
            assert (values < value).sum() <= (quantile + 0.005) * row_count + 1
            assert (values <= value).sum() >= (quantile - 0.005) * row_count - 1


def test_affected_city_counts_are_exact_within_sketch_capacity(spark, sample_dir):
    rows = clean_rows(sample_dir)
    predicates = {
        "heat": "temp_max > 35",
        "cold": "temp_min < -10",
        "heavy_rain": "precipitation > 50",
    }
    expected = [
        (event_type, period, len(cities), cities.nunique())
        for event_type, predicate in predicates.items()
        for period_format in ("%Y-%m", "%Y", "all")
        for period, cities in rows.query(predicate).groupby(
            rows["date"].dt.strftime(period_format)
        )["city"]
    ]
    assert_rows_equal(climate.approx_affected_cities(spark, sample_dir), expected)


def test_high_cardinality_city_estimate_is_accurate_and_ignores_duplicates(spark):
    literal_cols = {
        name: F.lit(value) for name, value in observation(temp_max=40.0).items()
    }
    observations_df = spark.range(200_000).withColumns(
        {**literal_cols, "city": F.col("id").cast("string")}
    )
    baseline_estimates, estimates_with_duplicates = (
        {
            row.city_estimate
            for row in estimates.approx_affected_cities(input_df).collect()
        }
        for input_df in (
            observations_df.coalesce(1),
            observations_df.union(observations_df).repartition(5),
        )
    )
    assert (
        baseline_estimates == estimates_with_duplicates
        and baseline_estimates.pop() == pytest.approx(200_000, rel=0.03)
    )


def test_stratified_sample_is_representative_subset_regardless_of_partitioning(
    spark, sample_dir
):
    rows = clean_rows(sample_dir)
    columns = list(estimates.SAMPLE_COLUMNS)
    sample_df = climate.stratified_day_sample(spark, sample_dir)
    sample_pdf = to_pandas(sample_df)
    strata = rows.groupby(["city", "year"])
    sample_strata = sample_pdf.groupby(["city", "year"])
    assert sample_strata.size().equals(strata.size().clip(upper=30))
    assert np.allclose(sample_strata["weight"].sum(), strata.size())
    assert Counter(map(tuple, sample_pdf[columns].values)) <= Counter(
        map(tuple, rows[columns].values)
    )

    n, k = strata.size(), sample_strata.size()
    standard_error = np.sqrt(
        (n**2 * (1 - k / n) * strata["temp_avg"].var() / k).sum()
    ) / len(rows)
    estimated_mean = np.average(sample_pdf["temp_avg"], weights=sample_pdf["weight"])
    assert abs(estimated_mean - rows["temp_avg"].mean()) < 4 * standard_error
    repartitioned_df = read_clean_observations(spark, sample_dir).repartition(5)
    assert_rows_equal(estimates.stratified_day_sample(repartitioned_df), sample_df)


def test_duplicate_rows_are_sampled_individually(spark, tmp_path):
    dates = [day("2024-01-01")] * 40 + [
        day("2024-02-01", offset) for offset in range(80)
    ]
    rows = [observation(f"C{city}", date) for city in range(200) for date in dates]
    sample_pdf = to_pandas(
        climate.stratified_day_sample(spark, write_tables(tmp_path, observations=rows))
    )
    duplicate_counts = (
        (sample_pdf["date"].dt.month == 1).groupby(sample_pdf["city"]).sum()
    )
    assert duplicate_counts.mean() == pytest.approx(10, abs=0.6)
    assert duplicate_counts.std() == pytest.approx(2.25, abs=0.5)
