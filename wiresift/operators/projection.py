"""Two-component PCA, fitted separately for every window in one pass over the rows.

Fitting requires only each window's means and covariances. These are built-in aggregates, so
windows can be arbitrarily large, and only the small covariance matrices are sent to Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wiresift.relational import enrich

# Axes with an explained variance ratio at or below this value are treated as rounding noise.
MIN_VARIANCE_RATIO = 1e-12

_VARIANCE_RATIO_COLUMNS = ("share_x", "share_y")
_AXES_SCHEMA = """
    axis_x array<double>, axis_y array<double>, spread_x double, spread_y double,
    share_x double, share_y double
"""


def fit_axes(
    df: DataFrame,
    feature_cols: Sequence[str],
    by: Sequence[str] = (),
    standardize: bool = False,
) -> DataFrame:
    """Return the ``means`` and first two principal axes of each window with at least two rows,
    including each axis's standard deviation and explained variance ratio."""
    feature_pairs = combinations_with_replacement(feature_cols, 2)
    moments = df.groupBy(*by).agg(
        F.count("*").alias("size"),
        F.array(*map(F.avg, feature_cols)).alias("means"),
        F.array(*(F.covar_samp(left, right) for left, right in feature_pairs)).alias(
            "covariances"
        ),
    )
    num_features = len(feature_cols)
    output_cols = StructType.fromDDL(_AXES_SCHEMA).names

    @F.pandas_udf(_AXES_SCHEMA)
    def compute_axes(upper_triangles: pd.Series) -> pd.DataFrame:
        fits = [
            _compute_principal_axes(
                _to_symmetric_matrix(triangle, num_features), standardize
            )
            for triangle in upper_triangles
        ]
        return pd.DataFrame(fits, columns=output_cols)

    fitted = moments.where("size > 1").select(
        *by, "means", compute_axes("covariances").alias("axes")
    )
    return fitted.select(*by, "means", "axes.*")


def pca_project(
    df: DataFrame,
    feature_cols: Sequence[str],
    by: Sequence[str] = (),
    standardize: bool = False,
) -> DataFrame:
    """Add ``pca_x``, ``pca_y`` and their explained variance ratios, fitted per ``by`` window.

    Features are centered and, with ``standardize``, scaled to unit variance. Each axis's sign is
    chosen so that its largest-magnitude loading is positive. Single-row windows are dropped.
    """
    rows_with_axes = enrich(df, fit_axes(df, feature_cols, by, standardize), by)
    projections = {}
    for axis in ("x", "y"):
        terms = [
            f"(`{name}` - means[{i}]) * axis_{axis}[{i}]"
            for i, name in enumerate(feature_cols)
        ]
        # Add and subtract an offset to round off the low-order bits. The midpoint of two vectors
        # is then exact, so floating-point error alone cannot make one of them an outlier.
        rounding_offset = f"16 * spread_{axis}"
        projections[f"pca_{axis}"] = F.expr(
            f"{' + '.join(terms)} + {rounding_offset} - {rounding_offset}"
        )
    return rows_with_axes.withColumns(projections).select(
        *df.columns, *projections, *_VARIANCE_RATIO_COLUMNS
    )


def _to_symmetric_matrix(upper_triangle: np.ndarray, size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _compute_principal_axes(covariance: np.ndarray, standardize: bool) -> tuple:
    """Return the first two axes' weights, standard deviations and explained variance ratios.

    The weights project a centered row onto each axis. Feature variances differ by up to eighteen
    orders of magnitude, so the SVD is applied to a square root of the covariance matrix, built from
    the well-scaled correlation matrix. Decomposing the covariance directly would make the second
    axis inaccurate.
    """
    feature_stds = np.sqrt(np.diag(covariance))
    inverse_stds = np.divide(
        1.0, feature_stds, out=np.zeros_like(feature_stds), where=feature_stds > 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance * np.outer(inverse_stds, inverse_stds)
    )
    correlation_sqrt = np.sqrt(eigenvalues.clip(min=0))[:, None] * eigenvectors.T
    _, singular_values, axes = np.linalg.svd(
        correlation_sqrt if standardize else correlation_sqrt * feature_stds
    )

    variance_ratios = singular_values[:2] ** 2 / (np.sum(singular_values**2) or 1.0)
    variance_ratios[variance_ratios <= MIN_VARIANCE_RATIO] = 0.0
    scale = inverse_stds if standardize else 1.0
    weights = [
        axis * np.sign(axis[np.abs(axis).argmax()]) * scale * (ratio > 0)
        for axis, ratio in zip(axes, variance_ratios)
    ]
    return *weights, *singular_values[:2], *variance_ratios
