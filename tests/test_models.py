"""Test the models against reference implementations, holdout data and injected anomalies."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.models import (
    analogues,
    forecasts,
    homogenize,
    imputation,
    unusual_days,
    zones,
)
from skyledger.models.reconstruction import reconstruct_daily_temps
from skyledger.models.return_levels import rain_return_levels
from skyledger.models.settling import ConvergenceError, passes
from skyledger.queries import models
from skyledger.queries.common import read_clean_observations
from skyledger.schemas import DOUBLE, STATIONS_SCHEMA, TEXT, build_schema
from skyledger.sources.inputs import read_input
from tests.support import (
    assert_rows_equal,
    clean_rows,
    day,
    frame,
    observation,
    station,
    to_pandas,
)

ZONE_PROFILE_SCHEMA = build_schema(city=TEXT, **dict.fromkeys(zones.FEATURES, DOUBLE))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["small_dir", "sample_dir"])
def realistic_dir(request):
    return request.getfixturevalue(request.param)


def compute_monthly_means(data_dir: str) -> pd.Series:
    return clean_rows(data_dir).groupby(["city", "year", "month"])["temp_avg"].mean()


def build_complete_profiles(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.groupby(["city", "month"])["temp_avg"].mean().unstack().dropna()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_seasonal_curves_match_least_squares(spark, data_dir):
    expected = []
    for city, pdf in clean_rows(data_dir).groupby("city"):
        if pdf["month"].nunique() == 12:
            angle = 2 * np.pi * pdf["date"].dt.dayofyear / 365.25
            design = np.column_stack([np.ones(len(pdf)), np.cos(angle), np.sin(angle)])
            coefs = np.linalg.lstsq(design, pdf["temp_avg"])[0]
            residuals = pdf["temp_avg"] - design @ coefs
            expected.append(
                (city, len(pdf), coefs[0], np.hypot(*coefs[1:]), rmse(residuals))
            )
    assert_rows_equal(
        models.seasonal_curve_fit(spark, data_dir), expected, tolerance=1e-9
    )


def test_network_index_matches_alternating_least_squares(spark, data_dir):
    monthly_means = compute_monthly_means(data_dir)
    index = monthly_means * 0
    for _ in range(10):
        baseline = (monthly_means - index).groupby(["city", "month"]).transform("mean")
        index = (monthly_means - baseline).groupby(["year", "month"]).transform("mean")
    index_by_month = index.groupby(["year", "month"])
    expected = [
        (*period, len(group), group.iloc[0]) for period, group in index_by_month
    ]
    assert_rows_equal(
        models.network_temp_index(spark, data_dir), expected, tolerance=1e-9
    )


def test_anomaly_patterns_match_svd(spark, data_dir):
    monthly_means = compute_monthly_means(data_dir)
    anomalies = monthly_means - monthly_means.groupby(["city", "month"]).transform(
        "mean"
    )
    matrix = anomalies.unstack(["year", "month"]).sort_index(axis=1).fillna(0.0)
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    expected = [
        (component + 1, *period, loading, variance_ratios[component])
        for component, vector in enumerate(vectors[:3])
        for period, loading in zip(
            matrix, vector * np.sign(vector[np.abs(vector).argmax()])
        )
    ]
    assert_rows_equal(
        models.anomaly_patterns(spark, data_dir), expected, tolerance=1e-9
    )


def compute_analogue_recall(actual: pd.DataFrame, profiles: pd.DataFrame) -> float:
    points = profiles.to_numpy()
    knn_radii = [
        np.partition(np.linalg.norm(points - point, axis=1), 3)[3] for point in points
    ]
    diffs = (
        profiles.loc[actual["city"]].to_numpy()
        - profiles.loc[actual["analogue"]].to_numpy()
    )
    assert np.allclose(
        actual["distance"], np.linalg.norm(diffs, axis=1), rtol=0, atol=1e-9
    )
    assert (actual["city"] != actual["analogue"]).all()
    assert (
        len(actual.drop_duplicates(["city", "analogue"]))
        == len(actual)
        == 3 * len(profiles)
    )
    ranked = actual.sort_values(["city", "distance", "analogue"])
    assert ranked["place"].tolist() == [1, 2, 3] * len(profiles)
    return (
        actual["distance"]
        <= actual["city"].map(pd.Series(knn_radii, profiles.index)) + 1e-9
    ).mean()


def test_analogues_have_high_recall_on_sample_data(spark, sample_dir):
    actual = to_pandas(models.climate_analogues(spark, sample_dir))
    assert (
        compute_analogue_recall(actual, build_complete_profiles(clean_rows(sample_dir)))
        > 0.95
    )


def test_analogues_have_high_recall_across_many_blocks(spark):
    rng = np.random.default_rng(1)
    seasonal_cycle = np.cos(np.arange(12) * np.pi / 6)
    points = (
        rng.normal(14, 6, (4000, 1)) + rng.normal(12, 3, (4000, 1)) * seasonal_cycle
    )
    points += rng.normal(0, 0.5, points.shape)
    points[:300] = points[0]
    profiles = pd.DataFrame(points, index=[f"C{i}" for i in range(len(points))])
    rows = [
        {"city": city, "monthly_temps": list(temps)}
        for city, temps in profiles.iterrows()
    ]
    profiles_df = frame(
        spark, rows, build_schema(city=TEXT, monthly_temps=ArrayType(DOUBLE))
    )
    actual = to_pandas(analogues.nearest_profiles(profiles_df))
    assert compute_analogue_recall(actual, profiles) > 0.95


def compute_clustering_cost(features: pd.DataFrame, labels) -> float:
    scaled = (
        ((features - features.mean()) / features.std(ddof=0)).fillna(0.0).to_numpy()
    )
    labels = np.asarray(labels)
    clusters = [scaled[labels == zone] for zone in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def assign_zones(spark, points, **options) -> pd.DataFrame:
    rows = [
        dict(zip(ZONE_PROFILE_SCHEMA.names, (f"C{n:04}", *point)))
        for n, point in enumerate(points)
    ]
    zones_df = zones.assign_zones(frame(spark, rows, ZONE_PROFILE_SCHEMA), **options)
    return to_pandas(zones_df.orderBy("city"))


def test_zones_have_expected_features_and_are_partition_invariant(spark, sample_dir):
    pdf = clean_rows(sample_dir)
    means = pdf.groupby("city")[["temp_avg", "precipitation", "humidity"]].mean()
    expected = [
        (city, means.at[city, "temp_avg"], np.ptp(temps), *means.loc[city].iloc[1:])
        for city, temps in build_complete_profiles(pdf).iterrows()
    ]
    actual = models.climate_zones(spark, sample_dir)
    assert_rows_equal(actual.drop("zone_id"), expected, tolerance=1e-9)
    assert_rows_equal(
        zones.climate_zones(read_clean_observations(spark, sample_dir).repartition(5)),
        actual,
    )


def test_clustering_is_optimal_for_small_input(spark):
    actual = assign_zones(spark, np.random.default_rng(2).normal(size=(7, 4)).tolist())
    features = actual[list(zones.FEATURES)]
    assignments = itertools.product(*(range(min(city + 1, 5)) for city in range(7)))
    min_cost = min(
        compute_clustering_cost(features, labels)
        for labels in assignments
        if len(set(labels)) == 5
    )
    assert compute_clustering_cost(features, actual["zone_id"]) == pytest.approx(
        min_cost
    )


def test_clustering_cost_is_close_to_best_kmeans_restart(spark, sample_dir):
    actual = to_pandas(models.climate_zones(spark, sample_dir))
    features = actual[list(zones.FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    rng, costs = np.random.default_rng(0), []
    for _ in range(500):
        centroids = rng.choice(points, 5, replace=False)
        for _ in range(15):
            one_hot = np.eye(5)[
                np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
            ]
            centroids = one_hot.T @ points / one_hot.sum(axis=0).clip(min=1)[:, None]
        costs.append(np.square(points - one_hot @ centroids).sum())
    assert compute_clustering_cost(features, actual["zone_id"]) <= 1.1 * min(costs)


def test_iteration_limit_raises_convergence_error():
    with pytest.raises(ConvergenceError, match="after 3 passes"):
        list(passes("the fit", limit=3))


def test_few_distinct_profiles_form_separate_zones(spark):
    actual = assign_zones(
        spark, [[temp, 0.1, 0.1, 0.1] for temp in (3.0, 1.0, 2.0, 1.0, 3.0, 3.0)]
    )
    assert actual["zone_id"].tolist() == [2, 0, 1, 0, 2, 2]


def test_clustering_detects_small_isolated_cluster(spark):
    true_labels = np.repeat(range(5), [1000, 600, 300, 95, 5])
    centroids = np.array([0, 10, 20, 30, 90])[true_labels, None]
    points = centroids + np.random.default_rng(3).normal(size=(2000, 4))
    assert assign_zones(spark, points.tolist())["zone_id"].tolist() == list(true_labels)


def test_temperature_forecast_beats_persistence_baseline(spark, realistic_dir):
    temps = (
        clean_rows(realistic_dir).groupby(["city", "date"])["temp_avg"].mean().to_dict()
    )
    expected = [
        (city, date.date(), temps[previous_key], temp)
        for (city, date), temp in temps.items()
        if date.year >= 2025
        and (previous_key := (city, date - pd.Timedelta(days=1))) in temps
    ]
    forecast_df = models.next_day_temp_forecast(spark, realistic_dir)
    assert_rows_equal(forecast_df.drop("predicted_temp"), expected, tolerance=1e-9)
    pdf = to_pandas(forecast_df)
    observed = pdf["actual_temp"]
    assert rmse(pdf["predicted_temp"] - observed) <= 0.99 * rmse(
        pdf["previous_temp"] - observed
    )


def test_rain_forecast_beats_base_rate(spark, realistic_dir):
    wet = (
        clean_rows(realistic_dir).groupby(["city", "date"])["precipitation"].max() >= 1
    )
    labels = wet[
        wet.index.isin(
            [(city, date + pd.Timedelta(days=1)) for city, date in wet.index]
        )
    ]
    is_test = labels.index.get_level_values("date").year >= 2025
    forecast_df = models.next_day_rain_forecast(spark, realistic_dir)
    actual = to_pandas(forecast_df).set_index(["city", "date"])
    assert actual["is_wet"].to_dict() == labels[is_test].to_dict()
    assert actual["rain_probability"].between(0, 1).all()
    baseline_brier = rmse(labels[~is_test].mean() - actual["is_wet"]) ** 2
    assert (
        rmse(actual["rain_probability"] - actual["is_wet"]) ** 2
        <= 0.95 * baseline_brier
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.next_day_temp_forecast, forecasts.next_day_rain_forecast]
)
def test_forecast_does_not_leak_same_day_or_future_data(spark, small_dir, forecast):
    clean_df = read_clean_observations(spark, small_dir)
    unseen_df = clean_df.where("year = 2025").withColumn(
        "city", F.concat("city", F.lit(" (new)"))
    )
    input_df = clean_df.union(unseen_df)
    cutoff = F.lit(day("2025-03-01"))
    perturbed_df = input_df.withColumns(
        {
            name: F.when(F.col("date") >= cutoff, 33.3).otherwise(F.col(name))
            for name in (
                "temp_avg",
                "temp_max",
                "temp_min",
                "humidity",
                "precipitation",
            )
        }
    )
    before_df, after_df = (
        result_df.where(F.col("date") <= cutoff).select(
            "city", "date", result_df.columns[-1]
        )
        for result_df in map(forecast, (input_df, perturbed_df))
    )
    assert_rows_equal(before_df, after_df)
    assert before_df.where(F.col("city").endswith("(new)")).dropna().count() > 0


def test_humidity_imputation_beats_mean_baseline(spark, realistic_dir):
    pdf = clean_rows(realistic_dir)
    is_holdout = pdf["date"].dt.day == 15
    missing_df = read_input(spark, realistic_dir, "observations").where(
        "humidity IS NULL AND temp_avg BETWEEN -50 AND 55 AND precipitation >= 0"
        " AND pressure BETWEEN 900 AND 1100"
    )
    actual = to_pandas(models.impute_humidity(spark, realistic_dir))
    holdout = actual.dropna(subset="humidity")
    assert (len(holdout), len(actual) - len(holdout)) == (
        is_holdout.sum(),
        missing_df.count(),
    )
    assert actual["humidity_estimate"].between(0, 100).all()
    baseline_mae = (
        (holdout["humidity"] - pdf["humidity"][~is_holdout].mean()).abs().mean()
    )
    assert (
        holdout["humidity"] - holdout["humidity_estimate"]
    ).abs().mean() <= 0.7 * baseline_mae


def test_inferred_labels_beat_majority_class_baseline(spark, realistic_dir):
    pdf = clean_rows(realistic_dir)
    train_labels = pdf["weather"][
        (pdf["weather"] != "未知") & (pdf["date"].dt.day != 15)
    ]
    actual = to_pandas(models.infer_unknown_weather(spark, realistic_dir))
    holdout = actual[actual["weather"] != "未知"]
    assert len(actual) == len(pdf) - len(train_labels)
    assert set(actual["predicted_weather"]) <= set(train_labels)
    baseline_accuracy = (holdout["weather"] == train_labels.mode()[0]).mean()
    assert (
        holdout["weather"] == holdout["predicted_weather"]
    ).mean() >= baseline_accuracy + 0.1


@pytest.mark.parametrize(
    "estimate, column, decoy",
    [
        (imputation.impute_humidity, "humidity", 1.0),
        (imputation.infer_unknown_weather, "weather", "雾"),
    ],
)
def test_holdout_values_do_not_leak_into_imputation(
    spark, small_dir, estimate, column, decoy
):
    df = read_clean_observations(spark, small_dir)
    masked_col = F.when(F.dayofmonth("date") == 15, decoy).otherwise(F.col(column))
    assert_rows_equal(
        estimate(df.withColumn(column, masked_col)).drop(column),
        estimate(df).drop(column),
    )


def test_multivariate_outliers_score_highest(spark):
    rng = np.random.default_rng(4)
    rows = [
        observation(
            temp_avg=temp, temp_max=temp + 5, temp_min=temp - 5, humidity=50 + 4 * temp
        )
        for temp in rng.uniform(-10, 10, 600).round().tolist()
    ]
    rows += [
        observation(
            date="2024-01-02", temp_avg=9.0, temp_max=14.0, temp_min=4.0, humidity=14.0
        ),
        observation(date="2024-01-03", temp_avg=0.0, temp_max=99.9, temp_min=-5.0),
        observation("lone"),
    ]
    scores = to_pandas(unusual_days.unusual_day_scores(frame(spark, rows)))
    outliers = scores[scores["is_suspect"]].sort_values("date")
    assert (
        len(scores) == len(rows) and scores.query("city == 'lone'")["score"].item() == 0
    )
    assert outliers["date"].dt.day.tolist() == [2, 3]
    assert outliers["main_measure"].tolist() == ["humidity", "temp_max"]


def test_flags_injected_spikes_with_few_false_positives(spark, sample_dir):
    is_injected = F.pmod(F.xxhash64("city", "date", "lat", "lon"), F.lit(200)) == 0
    spike = F.when(is_injected, 12.0).otherwise(0.0)
    spiked_cols = {
        name: F.col(name) + spike for name in ("temp_avg", "temp_max", "temp_min")
    }
    scores_df = unusual_days.unusual_day_scores(
        read_clean_observations(spark, sample_dir).withColumns(spiked_cols)
    )
    flag_rates = dict(
        scores_df.groupBy(is_injected)
        .agg(F.avg(F.col("is_suspect").cast("int")))
        .collect()
    )
    assert flag_rates[True] >= 0.9 and flag_rates[False] <= 0.015, flag_rates


def test_homogenization_corrects_series_with_many_changepoints(spark):
    shifts = [3.0, -5.0, 4.0, 3.5, -6.0, 2.5, -4.5, 5.5, -3.0, 4.0]
    levels = np.repeat(np.cumsum([0, *shifts]), 12)
    dates = pd.date_range("2010-01-01", periods=len(levels), freq="MS")
    rows = [
        observation(f"S{i}", date.date(), temp_avg=10.0 + (level if i == 0 else 0))
        for i in range(4)
        for date, level in zip(dates, levels.tolist())
    ]
    stations = frame(
        spark, [station(f"S{n}", 30 + n / 10) for n in range(4)], STATIONS_SCHEMA
    )
    settings = homogenize.ChangepointSettings(
        min_month_days=1, min_step=0.1, min_strength=1.0
    )
    actual = to_pandas(
        homogenize.homogenize_temp_series(frame(spark, rows), stations, settings)
    )
    # Each iteration detects at most one changepoint per city, so this requires ten iterations.
    assert actual[actual["is_step"]].groupby(["city", "month"]).size().to_dict() == {
        ("S0", 1): 10
    }
    assert np.allclose(
        actual.query("city == 'S0'")["adjusted_temp"], 10 + levels[-1], atol=0.05
    )


def test_return_levels_maximise_gumbel_likelihood(spark, sample_dir):
    yearly = clean_rows(sample_dir).groupby(["city", "year"])
    maxima = (
        yearly["precipitation"]
        .max()[yearly["date"].nunique() >= 300]
        .groupby("city")
        .agg(list)
    )
    maxima = maxima[maxima.map(len) >= 5]
    actual = to_pandas(models.rain_return_levels(spark, sample_dir))
    assert len(actual) == 3 * len(maxima) and set(actual["return_years"]) == {2, 10, 20}
    for city, period, year_count, location, scale, level in actual.itertuples(
        index=False
    ):
        z = (np.array(maxima[city]) - location) / scale
        # Both partial derivatives of the log-likelihood are zero at its unique maximum.
        gradient = np.mean(1 - np.exp(-z)), np.mean(z * (1 - np.exp(-z))) - 1
        assert year_count == len(z) and np.allclose(gradient, 0, atol=1e-12)
        assert np.exp(-np.exp(-(level - location) / scale)) == pytest.approx(
            1 - 1 / period
        )


def test_return_levels_have_zero_scale_for_constant_maxima_and_require_five_years(
    spark,
):
    rows = [
        observation(city, f"{year}-01-01", precipitation=7.5)
        for city, year_count in {"five": 5, "four": 4}.items()
        for year in range(2020, 2020 + year_count)
    ]
    actual = rain_return_levels(frame(spark, rows), min_days=1)
    assert_rows_equal(
        actual, [("five", period, 5, 7.5, 0.0, 7.5) for period in (2, 10, 20)]
    )


def test_reconstruction_fills_all_gaps_and_beats_monthly_mean_baseline(
    spark, realistic_dir
):
    station_cities = to_pandas(read_input(spark, realistic_dir, "stations"))["city"]
    daily = (
        clean_rows(realistic_dir)
        .groupby(["city", "date"], as_index=False)["temp_avg"]
        .mean()
    )
    daily = daily[daily["city"].isin(station_cities)].copy()
    month = daily["date"].dt.month
    holdout_month = 1 + daily.groupby("city")["date"].transform("size") % 12
    is_holdout = (daily["date"].dt.year == 2025) & (month == holdout_month)
    train_temps = daily["temp_avg"].mask(is_holdout)
    daily["usual"] = train_temps.groupby([daily["city"], month]).transform("mean")
    spans = daily.groupby("city")["date"].agg(
        lambda dates: (dates.max() - dates.min()).days + 1
    )

    actual = to_pandas(models.reconstruct_daily_temps(spark, realistic_dir))
    assert len(actual) == spans.sum() - (~is_holdout).sum()
    assert np.isfinite(actual["estimated_temp"]).all()
    holdout = actual.merge(daily).dropna(subset="usual")
    assert actual["actual_temp"].count() == len(actual.merge(daily)) == is_holdout.sum()
    assert np.allclose(holdout["actual_temp"], holdout["temp_avg"], rtol=0, atol=1e-9)
    mae = (
        holdout[["estimated_temp", "usual"]]
        .sub(holdout["temp_avg"], axis=0)
        .abs()
        .mean()
    )
    assert mae["estimated_temp"] <= 0.5 * mae["usual"]


def test_holdout_temperatures_do_not_leak_into_reconstruction(spark):
    def reconstruct(holdout_temp: float):
        rows = [
            observation("A", day("2025-01-01", n), temp_avg=n / 10) for n in range(31)
        ]
        rows += [
            observation("A", day("2025-02-01", n), temp_avg=holdout_temp)
            for n in range(6)
        ]
        rows += [observation("B", "2025-02-02", temp_avg=holdout_temp)]
        stations = frame(spark, map(station, "AB"), STATIONS_SCHEMA)
        return (
            reconstruct_daily_temps(frame(spark, rows), stations)
            .drop("actual_temp")
            .toArrow()
        )

    actual = reconstruct(0.0)
    assert actual.num_rows == 7 and not actual["estimated_temp"].null_count
    assert_rows_equal(actual, reconstruct(40.0))


def test_homogenization_removes_station_shifts_and_preserves_regional_shift(spark):
    rng = np.random.default_rng(5)
    dates = pd.date_range("2020-01-01", "2024-12-31")
    regional_signal = 10 * np.sin(np.arange(len(dates)) / 58.1) + rng.normal(
        0, 3, len(dates)
    )
    regional_signal += 2.0 * (dates >= "2023-01-01")
    shifts = {"S0": {"2021-05-01": 1.5, "2023-09-01": 2.0}, "S1": {"2022-07-01": -1.2}}
    rows = []
    for i in range(8):
        temps = regional_signal + i + rng.normal(0, 0.5, len(dates))
        temps += sum(
            step * (dates >= start) for start, step in shifts.get(f"S{i}", {}).items()
        )
        rows += [
            observation(f"S{i}", date.date(), temp_avg=round(temp, 1))
            for date, temp in zip(dates, temps.tolist())
        ]
    stations = frame(
        spark, [station(f"S{n}", 30 + n / 10) for n in range(7)], STATIONS_SCHEMA
    )
    homogenized_df = homogenize.homogenize_temp_series(frame(spark, rows), stations)
    actual = to_pandas(homogenized_df)

    month_starts = pd.to_datetime(actual[["year", "month"]].assign(day=1)).dt.strftime(
        "%Y-%m-%d"
    )
    injected = {(city, start) for city, steps in shifts.items() for start in steps}
    assert (
        set(zip(actual["city"][actual["is_step"]], month_starts[actual["is_step"]]))
        == injected
    )
    expected_adjustments = [
        sum(step for start, step in shifts.get(city, {}).items() if month < start)
        for city, month in zip(actual["city"], month_starts)
    ]
    assert len(actual) == 8 * 60
    assert np.allclose(
        actual["adjusted_temp"] - actual["avg_temp"], expected_adjustments, atol=0.2
    )

    rates = to_pandas(homogenize.adjusted_warming_rates(homogenized_df)).set_index(
        "city"
    )
    yearly_means = actual[actual["city"] == "S2"].groupby("year")["avg_temp"].mean()
    true_rate = 10 * np.polyfit(yearly_means.index, yearly_means, 1)[0]
    assert rates.loc["S2"].tolist() == pytest.approx([5, true_rate, true_rate])
    assert rates.at["S0", "raw_slope_per_decade"] > true_rate + 5
    assert np.allclose(rates["adjusted_slope_per_decade"], true_rate, atol=0.6)
