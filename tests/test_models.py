"""Tests for ML models using NumPy references, synthetic ground truth and holdout accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, unix_seconds, when, xxhash64

from airlens.models import apportionment, aqi, forecast, mixtures, profiles
from airlens.models.splits import with_age
from airlens.operators import neighbour_graph
from airlens.operators.conform import nullify_failed_readings
from airlens.plans import models
from airlens.schemas import OBSERVATIONS, POLLUTANTS
from airlens.sources.tables import read_table
from tests.support import assert_same_rows, hour, observations, values

COLUMNS = list(POLLUTANTS)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def readings(spark, folder) -> pd.DataFrame:
    gold_df = nullify_failed_readings(read_table(spark, folder, OBSERVATIONS))
    return to_pandas(gold_df.select("geo_id", "ts", *POLLUTANTS)).set_index(
        ["geo_id", "ts"]
    )


@pytest.fixture(scope="module")
def places(readings) -> pd.DataFrame:
    return np.log1p(readings.groupby("geo_id").mean().dropna())


@pytest.fixture(scope="module")
def small_gold(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", OBSERVATIONS)


def test_forecast_beats_previous_day_baseline(spark, folder):
    results = to_pandas(models.pm25_forecast(spark, folder))
    assert len(results) > 10_000 and results.predicted.between(0, 1e4).all()
    assert (results.predicted - results.actual).abs().mean() <= 0.98 * (
        results.baseline - results.actual
    ).abs().mean()


@pytest.mark.parametrize("days_earlier", [3, 6])
def test_forecast_beats_baseline_at_earlier_cutoffs(spark, folder, days_earlier):
    gold_df = read_table(spark, folder, OBSERVATIONS)
    results = to_pandas(
        forecast.backtest(
            with_age(gold_df, gold_df).filter(f"age_hours >= {24 * days_earlier}")
        )
    )
    assert len(results) > 10_000
    assert (results.predicted - results.actual).abs().mean() <= 0.98 * (
        results.baseline - results.actual
    ).abs().mean()


def test_last_day_does_not_leak_into_forecast(small_gold):
    is_last_day = (
        unix_seconds("ts")
        > small_gold.agg(F.max(unix_seconds("ts"))).first()[0] - 24 * 3600
    )
    perturbed_df = small_gold.withColumn(
        "pm2_5", when(is_last_day, col("pm2_5") * 7).otherwise(col("pm2_5"))
    )
    assert_same_rows(
        forecast.backtest(perturbed_df).drop("actual"),
        forecast.backtest(small_gold).drop("actual"),
    )


def test_forecast_uses_baseline_without_training_data_and_handles_constant_series(
    spark,
):
    short_df = observations(
        spark,
        [{"ts": hour(h), "pm2_5": level} for h, level in {0: 4, 24: 9, 25: 1}.items()],
    )
    assert values(forecast.backtest(short_df), "actual", "baseline", "predicted") == [
        (9, 4, 4)
    ]
    constant_df = observations(spark, [{"ts": hour(h)} for h in range(400)], pm2_5=5)
    assert values(forecast.backtest(constant_df), "predicted") == pytest.approx(
        [5] * 48, rel=1e-4
    )


def test_forecast_beats_baseline_with_small_training_set(spark):
    noise = np.random.default_rng(1).lognormal(3, 0.5, 180).round(2)
    gold_df = observations(
        spark, [{"ts": hour(h), "pm2_5": level} for h, level in enumerate(noise)]
    )
    results = to_pandas(forecast.backtest(gold_df))
    assert len(results) == 48
    assert (results.predicted - results.actual).abs().mean() < 0.95 * (
        results.baseline - results.actual
    ).abs().mean()


def test_aqi_imputation_is_accurate_on_holdout_set(spark, folder):
    results = to_pandas(models.aqi_imputation(spark, folder))
    holdout = results[results.split == "test"]
    assert (
        results.predicted_aqi.between(1, 5).all()
        and results[results.split == "impute"].actual_aqi.isna().all()
    )
    assert (
        len(holdout) > 1000
        and (holdout.predicted_aqi == holdout.actual_aqi).mean() >= 0.8
    )


def test_holdout_labels_do_not_leak_into_aqi_model(small_gold):
    is_holdout = (
        unix_seconds("ts")
        > small_gold.agg(F.max(unix_seconds("ts"))).first()[0] - 72 * 3600
    )
    flipped_df = small_gold.withColumn(
        "aqi", when(is_holdout, 6 - col("aqi")).otherwise(col("aqi"))
    )
    assert_same_rows(
        aqi.impute(flipped_df).drop("actual_aqi"),
        aqi.impute(small_gold).drop("actual_aqi"),
    )


def test_similar_locations_match_brute_force_neighbours(spark, folder, places):
    peers = to_pandas(models.similar_locations(spark, folder)).sort_values(
        ["geo_id", "position"]
    )
    distances = np.linalg.norm(places.to_numpy()[:, None] - places.to_numpy(), axis=2)
    np.fill_diagonal(distances, np.inf)
    assert (
        peers.peer_geo_id.tolist()
        == places.index[np.argsort(distances, kind="stable")[:, :5].ravel()].tolist()
    )
    np.testing.assert_allclose(
        peers.distance, np.sort(distances)[:, :5].ravel(), atol=1e-9
    )


def test_approximate_neighbour_search_reaches_90_percent_recall(spark):
    levels = np.random.default_rng(4).lognormal(4, 0.5, (16_000, 8)).round(4)
    gold_df = spark.createDataFrame(
        pd.DataFrame(levels, columns=COLUMNS).reset_index(names="geo_id")
    )
    peers = to_pandas(profiles.find_similar_locations(gold_df)).set_index("geo_id")
    assert len(peers) == 5 * len(levels)
    points = np.log1p(levels)
    knn_radii = {
        i: np.partition(np.linalg.norm(points - points[i], axis=1), 5)[5]
        for i in range(0, len(levels), 20)
    }
    assert (
        np.mean([peers.distance[i] <= radius + 1e-9 for i, radius in knn_radii.items()])
        >= 0.9
    )


@pytest.mark.parametrize(
    "min_recall", [1, 0.9999], ids=["asked for", "after too low a recall"]
)
def test_exact_search_finds_neighbours_outside_probed_tiles(
    spark, monkeypatch, min_recall
):
    monkeypatch.setattr(neighbour_graph, "MAX_ROUNDS", 1)
    monkeypatch.setattr(neighbour_graph, "PROBED_TILES", 1)
    levels = np.random.default_rng(5).lognormal(4, 0.5, (6_000, 8)).round(4)
    df = spark.createDataFrame(
        pd.DataFrame(levels, columns=COLUMNS).reset_index(names="geo_id")
    )
    peers = to_pandas(
        profiles.find_similar_locations(df, min_recall=min_recall)
    ).sort_values(["geo_id", "position"])
    points = np.log1p(levels)
    expected = [
        np.argsort(np.linalg.norm(points - point, axis=1))[1:6] for point in points
    ]
    mismatch_count = (
        (peers.peer_geo_id.to_numpy().reshape(-1, 5) != expected).any(axis=1).sum()
    )
    assert mismatch_count == 0


def test_clusters_are_compact_and_converged(spark, folder, places):
    members = (
        to_pandas(models.location_profile_clusters(spark, folder))
        .set_index("geo_id")
        .loc[places.index]
    )
    centroids = places.groupby(members.cluster).mean()
    min_distances = np.linalg.norm(
        places.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assigned_centroids = centroids.loc[members.cluster].to_numpy()
    np.testing.assert_allclose(
        members.distance, np.linalg.norm(places - assigned_centroids, axis=1)
    )
    assert (
        members.cluster_size == members.groupby("cluster").cluster.transform("size")
    ).all()
    assert (members.distance <= min_distances + 1e-9).mean() >= 0.98
    assert (members.distance**2).sum() <= 0.3 * (
        (places - places.mean()) ** 2
    ).to_numpy().sum()


def test_principal_components_are_correlation_matrix_eigenvectors(
    spark, folder, readings
):
    actual = to_pandas(models.pollutant_components(spark, folder))
    correlations = np.log1p(readings.dropna()).corr().to_numpy()
    for component, rows in actual.groupby("component"):
        vector = rows.set_index("pollutant").loading[COLUMNS].to_numpy()
        variance = np.linalg.eigvalsh(correlations)[-component]
        np.testing.assert_allclose(correlations @ vector, variance * vector, atol=1e-9)
        np.testing.assert_allclose(
            [vector @ vector, *rows.explained_share], [1, *[variance / 8] * 8]
        )
        assert vector.max() == np.abs(vector).max()
    assert len(actual) == 24


def test_outliers_have_largest_mahalanobis_distance(spark, folder, readings):
    log_readings = np.log1p(readings.dropna())
    residuals = log_readings - log_readings.groupby("geo_id").transform("mean")
    precision = np.linalg.inv(residuals.T @ residuals / len(residuals))
    expected = (
        (residuals * (residuals.to_numpy() @ precision)).sum(axis=1).nlargest(100)
    )
    actual = to_pandas(models.unusual_mixtures(spark, folder)).sort_values("position")
    assert list(zip(actual.geo_id, actual.ts)) == expected.index.tolist()
    np.testing.assert_allclose(actual.score, expected)


def test_apportionment_recovers_synthetic_sources(spark):
    rng = np.random.default_rng(2)
    markers = apportionment.SOURCE_MARKERS
    is_marker = np.array(
        [
            [name in source_markers for name in POLLUTANTS]
            for source_markers in markers.values()
        ]
    )
    true_profiles = rng.uniform(0.5, 1.5, is_marker.shape) * is_marker
    weights = rng.dirichlet([0.3] * len(markers), 300)
    levels = pd.DataFrame(weights @ true_profiles * 20, columns=COLUMNS).round(4)
    rows = [
        {"geo_id": f"{i:03}", **row} for i, row in enumerate(levels.to_dict("records"))
    ]
    rows[0]["co"] = None
    actual = to_pandas(
        apportionment.apportion_gold(observations(spark, [*rows, {"geo_id": "silent"}]))
    )

    shares = actual.pivot(index="geo_id", columns="source", values="share")[
        list(markers)
    ]
    expected = weights * (true_profiles / levels.mean().to_numpy()).sum(axis=1)
    assert (
        np.abs(shares.drop("silent") - expected / expected.sum(axis=1, keepdims=True))
        .to_numpy()
        .max()
        < 0.05
    )
    assert shares.loc["silent"].isna().all()


def test_fit_reports_non_convergence_at_max_passes(small_gold, caplog):
    means_df = profiles.compute_mean_levels(small_gold)
    model = apportionment.fit(means_df, max_passes=1)
    assert "had not converged" in caplog.text and not any(
        values(apportionment.apportion(means_df, model), "converged")
    )


def test_apportionment_generalises_to_holdout_locations(spark, folder):
    means_df = profiles.compute_mean_levels(
        read_table(spark, folder, OBSERVATIONS)
    ).cache()
    is_holdout = pmod(xxhash64("geo_id"), 3) == 0
    model = apportionment.fit(means_df.filter(~is_holdout))
    actual = to_pandas(apportionment.apportion(means_df.filter(is_holdout), model))
    has_readings = (
        to_pandas(means_df.filter(is_holdout))
        .set_index("geo_id")
        .sort_index()
        .notna()
        .any(axis=1)
    )
    means_df.unpersist()
    assert model.converged and actual.misfit.median() < 0.1
    np.testing.assert_allclose(
        actual.groupby("geo_id").share.sum(min_count=1),
        np.where(has_readings, 1, np.nan),
    )


def test_models_handle_empty_input_and_identical_readings(spark):
    identical_readings = [
        {"geo_id": name, "ts": hour(0), **dict.fromkeys(POLLUTANTS, "0.3")}
        for name in "abc"
    ]
    for rows in ([], identical_readings):
        df = observations(spark, rows)
        assert (
            mixtures.compute_principal_components(df).isEmpty()
            and mixtures.find_outlier_readings(df).isEmpty()
        )
        assert profiles.find_similar_locations(df).count() == 2 * len(rows)
        assert values(profiles.cluster_locations(df), "cluster_size") == [3] * len(rows)
        assert values(aqi.impute(df), "predicted_aqi") == [3] * len(rows)
        assert apportionment.apportion_gold(df).count() == 5 * len(rows)
