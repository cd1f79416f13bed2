"""K-means on two-component vectors, fitted for all windows at once.

Fitting one MLlib model per hour would take dozens of Spark jobs for each hour. Instead:

1. Each window is binned into the weighted cells of a logarithmic grid, finest along the first
   component. The feature range bounds the number of cells, regardless of log volume.
2. Weighted k-means with seeded restarts on those cells picks the initial centres.
3. Lloyd iterations over all vectors, run as Spark aggregations, update the centres until each
   converges to its cluster mean. This nearly always takes a single iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.relational import Dimension

# Convergence tolerance for centre shift, as a fraction of the window's RMS vector norm.
TOLERANCE = 0.005
MAX_ITERATIONS = 50

_CELLS_PER_LOG_UNIT = {"pca_x": 256, "pca_y": 16}
_RESTARTS = 4
_MAX_SUMMARY_STEPS = 100


def fit_centers(
    vectors: DataFrame,
    by: Sequence[str] = (),
    k: int = 3,
    seed: int = 42,
    max_passes: int = MAX_ITERATIONS,
    **aggregates: Column,
) -> Dimension:
    """Fit k-means per window, returning ``centers`` as ``x, y, x, y, ...`` in ascending order.

    There are ``k`` non-empty clusters, or one per distinct vector if there are fewer. ``exact`` is
    true if every vector equals its centre. ``aggregates`` are computed over the columns of
    `assign_clusters` without an extra scan. Raises ``RuntimeError`` if the centres have not
    converged after ``max_passes`` iterations.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = vectors.select(*by, "pca_x", "pca_y")
    model = Dimension(_init_centers(points, by, k, seed), by)
    for _ in range(max_passes):
        updated = _run_lloyd_iteration(
            assign_clusters(model.attach_to(points), k), by, k, aggregates
        )
        model = Dimension(updated, by, moving=F.count_if(~F.col("settled")))
        if not model.totals["moving"]:
            return model
    raise RuntimeError(
        f"k-means has not settled after {max_passes} passes; raise max_passes"
    )


def assign_clusters(vectors: DataFrame, k: int) -> DataFrame:
    """Assign each vector to the nearest of up to ``k`` centres in the ``centers`` column, adding
    ``cluster_id``, ``center_x``, ``center_y`` and ``distance``."""
    distances = [
        F.expr(
            f"hypot(pca_x - get(centers, {2 * i}), pca_y - get(centers, {2 * i + 1}))"
        )
        for i in range(k)
    ]
    nearest = F.expr("int(array_position(distances, array_min(distances))) - 1")
    return (
        vectors.withColumn("distances", F.array(*distances))
        .withColumn("cluster_id", nearest)
        .selectExpr(
            "* EXCEPT (distances)",
            "centers[2 * cluster_id] AS center_x",
            "centers[2 * cluster_id + 1] AS center_y",
            "distances[cluster_id] AS distance",
        )
    )


def cluster_vectors(
    vectors: DataFrame,
    by: Sequence[str] = (),
    k: int = 3,
    seed: int = 42,
    max_passes: int = MAX_ITERATIONS,
    **aggregates: Column,
) -> DataFrame:
    """Cluster each window and add every vector's nearest centre and distance; see `fit_centers`."""
    with_centers = fit_centers(
        vectors, by, k, seed, max_passes, **aggregates
    ).attach_to(vectors)
    return assign_clusters(with_centers, k).drop("settled")


def _init_centers(points: DataFrame, by: Sequence[str], k: int, seed: int) -> DataFrame:
    cell_keys = [
        F.expr(f"floor({resolution} * sign({axis}) * log1p(abs({axis})))")
        for axis, resolution in _CELLS_PER_LOG_UNIT.items()
    ]
    means = [F.expr(f"{_clamped_mean_sql(axis)} AS {axis}") for axis in "xy"]
    cells = points.groupBy(*by, *cell_keys).agg(F.count("*").alias("weight"), *means)

    @F.pandas_udf("array<double>")
    def fit_initial_centers(x: pd.Series, y: pd.Series, weight: pd.Series) -> list:
        order = np.lexsort((y, x))
        cell_means = np.column_stack([x, y])[order]
        return (
            _fit_summary(cell_means, weight.to_numpy(float)[order], k, seed)
            .ravel()
            .tolist()
        )

    return cells.groupBy(*by).agg(
        fit_initial_centers("x", "y", "weight").alias("centers")
    )


def _clamped_mean_sql(axis: str, filter_sql: str = "") -> str:
    """Build SQL for a coordinate's mean, clamped so identical values have no rounding error."""
    mean, low, high = (
        f"{function}(pca_{axis}) {filter_sql}" for function in ("avg", "min", "max")
    )
    return f"least(greatest({mean}, {low}), {high})"


def _run_lloyd_iteration(
    assigned: DataFrame, by: Sequence[str], k: int, aggregates: dict[str, Column]
) -> DataFrame:
    """Update each window's centres to their cluster means, unless they have converged.

    A window with too few clusters gets a new centre at the vector farthest from its own centre.
    """
    window_stats = assigned.groupBy(*by, "centers").agg(
        F.array_compact(F.array(*map(_cluster_summary, range(k)))).alias("clusters"),
        F.expr("sqrt(avg(pca_x * pca_x + pca_y * pca_y)) AS radius"),
        F.expr("array(max_by(pca_x, distance), max_by(pca_y, distance)) AS farthest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    has_k_clusters = f"size(clusters) = {k}"
    max_shift = "array_max(clusters.shift)"
    centers = f"""
        CASE WHEN settled THEN clusters.center
             WHEN exact OR {has_k_clusters} THEN clusters.mean
             ELSE array_append(clusters.mean, farthest) END
    """
    return window_stats.selectExpr(
        *by,
        *aggregates,
        "array_min(clusters.is_one_point) AS exact",
        f"if(exact, {max_shift} = 0, {has_k_clusters} AND {max_shift} <= {TOLERANCE}D * radius) AS settled",
        f"flatten(sort_array({centers})) AS centers",
    )


def _cluster_summary(number: int) -> Column:
    """Return a cluster's centre, its mean and the distance between them, or null if it is empty."""
    filter_sql = f"FILTER (WHERE cluster_id = {number})"
    x = _clamped_mean_sql("x", filter_sql)
    y = _clamped_mean_sql("y", filter_sql)
    center_x = f"get(centers, {2 * number})"
    center_y = f"get(centers, {2 * number + 1})"
    all_equal = " AND ".join(
        f"min(pca_{axis}) {filter_sql} = max(pca_{axis}) {filter_sql}" for axis in "xy"
    )
    return F.expr(f"""
        CASE WHEN min(pca_x) {filter_sql} IS NOT NULL THEN struct(
            array({center_x}, {center_y}) AS center,
            array({x}, {y}) AS mean,
            hypot({x} - {center_x}, {y} - {center_y}) AS shift,
            {all_equal} AS is_one_point
        ) END
    """)


def _fit_summary(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means on a window's cells with restarts and return the lowest-inertia centres.

    One run is initialised from the means on either side of ``x = 0``, so the result is never worse
    than that baseline split.
    """
    if len(cells) <= k:
        return cells
    rng = np.random.default_rng(seed)
    split_centers = _weighted_means(cells, weights, (cells[:, 0] >= 0).astype(int))[:k]
    start_indices = rng.choice(len(cells), size=_RESTARTS, p=weights / weights.sum())
    candidates = []
    for centers in [split_centers, *cells[start_indices, None]]:
        while len(centers) < k:
            costs = weights * _squared_distances(cells, centers).min(axis=1)
            centers = np.vstack(
                [centers, cells[rng.choice(len(cells), p=costs / costs.sum())]]
            )
        candidates.append(_run_weighted_kmeans(cells, weights, centers))
    return min(
        candidates,
        key=lambda centers: weights @ _squared_distances(cells, centers).min(axis=1),
    )


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_SUMMARY_STEPS):
        updated = _weighted_means(
            cells, weights, _squared_distances(cells, centers).argmin(axis=1)
        )
        if np.array_equal(updated, centers):
            break
        centers = updated
    return centers


def _weighted_means(
    cells: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    totals = np.bincount(labels, weights)
    sums = np.column_stack([np.bincount(labels, weights * axis) for axis in cells.T])
    return sums[totals > 0] / totals[totals > 0, None]


def _squared_distances(cells: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (cells[:, :1] - centers[:, 0]) ** 2 + (cells[:, 1:] - centers[:, 1]) ** 2
