"""Reference PCA using singular value decomposition, and assertions for anomaly scoring."""

import hashlib
import math

import numpy as np
import pandas as pd

from wiresift.operators.anomalies import EVENT_KEY
from wiresift.operators.features import HOUR_KEY, MODEL_INPUTS

XY = ["pca_x", "pca_y"]


def encode_logs(logs):
    """Add the encoded model inputs to ``logs``, which must have no missing feature values."""

    def ip_to_int(text):
        octets = [int(part) for part in text.split(".") if part]
        return int.from_bytes(octets) if max(octets, default=0) < 256 else 0

    def hash_text(text):
        return int.from_bytes(hashlib.md5(text.encode()).digest()[:4])

    return logs.assign(
        peer_ip_int=logs["peer_ip"].map(ip_to_int),
        router_id_hash=logs["router_id"].map(hash_text) % 100_000,
        event_type_hash=logs["event_type"].map(hash_text) % 100,
        has_keyword_error_int=logs["has_keyword_error"].astype(int),
    )


def project(features, standardize=False):
    """Return each row's first two principal component scores and the explained variance ratios."""
    centered = features - features.mean(axis=0)
    if standardize:
        stddevs = centered.std(axis=0, ddof=1)
        centered = centered / np.where(stddevs > 0, stddevs, 1)
    _, singular_values, components = np.linalg.svd(centered, full_matrices=False)
    var_ratios = singular_values[:2] ** 2 / max((singular_values**2).sum(), 1e-300)
    signs = [
        np.sign(component[np.abs(component).argmax()]) for component in components[:2]
    ]
    return centered @ components[:2].T * signs * (var_ratios > 1e-12), var_ratios * (
        var_ratios > 1e-12
    )


def hourly_vectors(logs):
    """Return logs with hourly PCA coordinates, indexed by log ID, omitting single-log hours."""
    hourly_groups = [
        group.copy() for _, group in logs.groupby(list(HOUR_KEY)) if len(group) > 1
    ]
    for group in hourly_groups:
        group[XY] = project(group[list(MODEL_INPUTS)].to_numpy(float))[0]
    return pd.concat(hourly_groups).set_index("log_id").sort_index()


def distances_to(points, centers):
    return np.linalg.norm(points[:, None] - np.reshape(centers, (-1, 2)), axis=2)


def assert_close_vectors(actual, expected):
    assert np.all(np.abs(actual - expected) <= 1e-7 * np.abs(expected).max(axis=0))


def assert_valid_clustering(points, assigned_centers, distances, k=3):
    centers, assignments = np.unique(assigned_centers, axis=0, return_inverse=True)
    n_distinct = len(np.unique(points, axis=0))
    assert len(centers) == min(k, n_distinct)
    np.testing.assert_allclose(
        distances, np.linalg.norm(points - assigned_centers, axis=1), rtol=1e-12
    )
    np.testing.assert_allclose(
        distances, distances_to(points, centers).min(axis=1), rtol=1e-12
    )
    radius = math.sqrt((points**2).sum(axis=1).mean())
    for cluster_id, center in enumerate(centers):
        assert (
            np.linalg.norm(points[assignments == cluster_id].mean(axis=0) - center)
            <= 0.01 * radius
        )
    halves = [
        points[mask] for mask in (points[:, 0] < 0, points[:, 0] >= 0) if mask.any()
    ]
    split_cost = sum(((half - half.mean(axis=0)) ** 2).sum() for half in halves)
    assert k < 2 or (distances**2).sum() <= split_cost * (1 + 1e-9)
    assert n_distinct > k or not distances.any()


def assert_95th_percentile(distances, threshold, slack=0.0):
    sorted_distances = np.sort(distances)
    count = len(distances)
    assert np.abs(sorted_distances - threshold).min() <= slack
    min_rank = max(math.floor(0.94 * count), 1)
    max_rank = math.ceil(0.96 * count)
    assert (
        sorted_distances[min_rank - 1] - slack
        <= threshold
        <= sorted_distances[max_rank - 1] + slack
    )


def assert_report_matches_model(report, logs):
    """Assert that each reported hour lists exactly the earliest above-threshold log per event."""
    reports_by_hour = dict(list(report.groupby(list(HOUR_KEY))))
    for hour_key, group in hourly_vectors(logs).groupby(list(HOUR_KEY)):
        if hour_key not in reports_by_hour:
            assert len(group.drop_duplicates(XY)) < 40, f"no report for {hour_key}"
            continue
        actual = reports_by_hour.pop(hour_key).set_index("log_id")
        (centers,), (threshold,) = set(map(tuple, actual["centers"])), set(
            actual["threshold"]
        )
        center_coords = list(zip(centers[::2], centers[1::2]))
        assert len(center_coords) == 3 and center_coords == sorted(center_coords)
        distances = distances_to(group[XY].to_numpy(), centers).min(axis=1)
        assert_95th_percentile(distances, threshold, slack=1e-4)
        outliers = group.assign(distance=distances)[distances > threshold + 1e-4]
        expected = outliers.sort_values(["event_ts", "log_id"]).drop_duplicates(
            list(EVENT_KEY)
        )
        assert sorted(actual.index) == sorted(expected.index)
        expected = expected.loc[actual.index]
        context_columns = [*EVENT_KEY, "host_ip"]
        assert (
            actual[context_columns]
            .fillna("-")
            .equals(expected[context_columns].fillna("-"))
        )
        np.testing.assert_allclose(
            actual[[*XY, "distance"]], expected[[*XY, "distance"]], atol=1e-3
        )
    assert not reports_by_hour
