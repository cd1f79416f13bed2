"""Tests for PCA projection, clustering and outlier thresholds on edge-case windows."""

import numpy as np
import pytest

from tests.brute_force import anomalies as fits
from tests.brute_force.anomalies import XY
from tests.support import create_df
from wiresift.operators import clustering
from wiresift.operators.anomalies import (
    ScoringConfig,
    count_outliers_by_router,
    score_vectors,
)
from wiresift.operators.projection import pca_project

RNG = np.random.default_rng(7)
FEATURE_WINDOWS = {
    "lone": np.ones((1, 3)),
    "pair": np.array([[1.0, 5.0, 2.0], [4.0, 5.0, 1.0]]),
    "constant": np.full((5, 3), 7.0),
    "lopsided": RNG.random((300, 3)) * [4e9, 1e5, 100],
    "negligible_second": RNG.random((300, 3)) * [4e9, 8, 1],
    "far_from_origin": RNG.normal(size=(300, 3)) * [9, 3, 1] + 3e9,
}
VECTOR_WINDOWS = {
    "one_point": np.zeros((4, 2)),
    "three_points": np.repeat([[0.1, 0.0], [-0.7, 0.3], [0.6, -0.3]], 7, axis=0),
    "near_twins": np.array([[1e9, 0.0], [1e9 + 1, 0.0], [-2e9, 0.0]]),
    "two_knots": np.array([[1e9, 0.0], [1e9 + 1, 0.0], [1e9 + 5, 0.0], [-3e9, 0.0]]),
    "cloud": RNG.normal(size=(2000, 2)) * [1e9, 4e8],
    "tiny_cloud": RNG.normal(size=(30, 2)) * 1e-3,
    "hot_point": np.vstack([np.full((1000, 2), 5.0), RNG.normal(size=(2000, 2)) * 50]),
}


def create_windows_df(spark, windows, columns):
    rows = [
        (name, row_number, *map(float, values))
        for name, matrix in windows.items()
        for row_number, values in enumerate(matrix)
    ]
    fields = ", ".join(f"{column} double" for column in columns)
    return create_df(spark, f"window string, number int, {fields}", rows)


def group_by_window(df):
    return dict(list(df.toPandas().sort_values("number").groupby("window")))


def test_pca_matches_svd_reference_per_window(spark, nothing_fits_a_broadcast):
    df = create_windows_df(spark, FEATURE_WINDOWS, "abc")
    projected = group_by_window(pca_project(df, list("abc"), by=["window"]))
    assert projected.keys() == FEATURE_WINDOWS.keys() - {"lone"}
    for name, actual in projected.items():
        fits.assert_close_vectors(
            actual[XY].to_numpy(), fits.project(FEATURE_WINDOWS[name])[0]
        )
    assert not projected["negligible_second"]["pca_y"].any()


def test_standardization_ignores_constant_features(spark):
    features = RNG.normal(size=(200, 4)) @ RNG.random((4, 4)) * [1e9, 1, 0, 30] + 5
    df = create_windows_df(spark, {"all": features}, "abcd")
    actual = group_by_window(pca_project(df, list("abcd"), standardize=True))["all"]
    points, variance_ratios = fits.project(features, standardize=True)
    np.testing.assert_allclose(actual[XY], points, atol=1e-9)
    np.testing.assert_allclose(actual[["share_x", "share_y"]].iloc[0], variance_ratios)
    assert pca_project(df.where("number = 0"), list("abcd"), standardize=True).isEmpty()


@pytest.mark.parametrize("k", [1, 3, 4])
def test_each_window_has_converged_clusters_and_threshold(spark, k):
    vectors_df = create_windows_df(spark, VECTOR_WINDOWS, XY)
    scored = group_by_window(score_vectors(vectors_df, ["window"], ScoringConfig(k=k)))
    for name, points in VECTOR_WINDOWS.items():
        pdf = scored[name]
        centers = pdf[["center_x", "center_y"]].to_numpy()
        distances = pdf["distance"].to_numpy()
        (threshold,) = set(pdf["threshold"])
        fits.assert_valid_clustering(points, centers, distances, k)
        fits.assert_95th_percentile(distances, threshold)
        assert list(pdf["is_outlier"]) == list(distances > threshold)


def test_centers_converge_in_one_pass_at_ip_address_scale(spark):
    cluster_means = np.repeat([[-3e9, 0.0], [-1e9, 0.0], [2e9, 0.0]], 50, axis=0)
    points = np.random.default_rng(2).normal(cluster_means, [1e7, 1e4])
    vectors_df = create_windows_df(spark, {"hour": points}, XY)
    assert (
        clustering.fit_centers(vectors_df, ["window"], max_passes=1).totals["moving"]
        == 0
    )


def test_fit_centers_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.fit_centers(
            create_windows_df(spark, VECTOR_WINDOWS, XY), ["window"], max_passes=1
        )


@pytest.mark.parametrize("by", [["window"], []])
def test_exact_threshold_is_nearest_rank_95th_percentile(spark, by):
    vectors_df = create_windows_df(spark, VECTOR_WINDOWS, XY)
    scored_df = score_vectors(vectors_df, by, ScoringConfig(rank_error=0))
    for pdf in group_by_window(scored_df).values() if by else [scored_df.toPandas()]:
        p95_rank = -(-95 * len(pdf) // 100)
        assert set(pdf["threshold"]) == {sorted(pdf["distance"])[p95_rank - 1]}


def test_tied_distances_in_two_point_cluster_are_not_outliers(spark):
    base_points = np.repeat([[-1e9, 0.0], [0.0, 0.0]], 10, axis=0)
    pairs = np.random.default_rng(1).normal([3e9, 0], [2e8, 3e4], size=(12, 2, 2))
    windows = {
        f"hour {hour}": np.vstack([base_points, pair])
        for hour, pair in enumerate(pairs)
    }
    vectors_df = pca_project(
        create_windows_df(spark, windows, "ab"), list("ab"), by=["window"]
    )
    assert score_vectors(vectors_df, ["window"]).where("is_outlier").isEmpty()


def test_router_report_is_empty_with_too_few_distinct_vectors(spark):
    vectors_df = create_windows_df(spark, {"edge": VECTOR_WINDOWS["three_points"]}, XY)
    assert count_outliers_by_router(
        vectors_df.withColumnRenamed("window", "router_id")
    ).isEmpty()
