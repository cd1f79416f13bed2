"""Detect anomalous logs by their distance from the nearest cluster centre."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.operators.clustering import MAX_ITERATIONS, cluster_vectors
from wiresift.operators.features import HOUR_KEY, MODEL_INPUTS, model_rows
from wiresift.operators.projection import pca_project
from wiresift.operators.quantiles import exact_quantiles
from wiresift.relational import enrich, first_per_key

# Deduplication key: logs that match on these columns describe the same event.
EVENT_KEY = ("peer_ip", "router_id", "event_type", "message")
VECTOR_COLUMNS = (
    "log_id",
    *HOUR_KEY,
    "event_ts",
    *EVENT_KEY,
    "host_ip",
    "pca_x",
    "pca_y",
)
REPORT_COLUMNS = (*VECTOR_COLUMNS, "distance", "threshold", "centers")


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring settings: ``k`` clusters and the distance quantile used as the outlier threshold.

    ``rank_error`` is the relative rank error allowed in that quantile; 0 makes it exact.
    """

    k: int = 3
    seed: int = 42
    quantile: float = 0.95
    rank_error: float = 0.001
    max_passes: int = MAX_ITERATIONS

    def __post_init__(self) -> None:
        if self.k < 1 or not 0 <= self.quantile <= 1 or not 0 <= self.rank_error <= 1:
            raise ValueError(
                "k must be positive, and quantile and rank_error between 0 and 1"
            )


def build_log_vectors(
    features: DataFrame, by: Sequence[str] = HOUR_KEY, standardize: bool = False
) -> DataFrame:
    """Project each log onto its window's two principal components, keeping the context columns."""
    return pca_project(model_rows(features), MODEL_INPUTS, by, standardize)


def score_vectors(
    vectors: DataFrame,
    by: Sequence[str] = HOUR_KEY,
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Cluster each window's vectors, and flag those beyond its ``threshold`` as ``is_outlier``.

    The threshold is an observed distance in the window. Unless an exact quantile is requested, a
    mergeable sketch estimates it during the final k-means iteration. The vectors are scanned
    several times, so they should be materialised or cached.
    """
    fit_args = vectors, by, config.k, config.seed, config.max_passes
    if config.rank_error:
        accuracy = math.ceil(1 / config.rank_error)
        approx_quantile = F.percentile_approx("distance", config.quantile, accuracy)
        clustered = cluster_vectors(*fit_args, threshold=approx_quantile)
    else:
        clustered = cluster_vectors(*fit_args)
        quantiles = exact_quantiles(clustered, "distance", config.quantile, by)
        clustered = enrich(
            clustered, quantiles.withColumnRenamed("quantile", "threshold"), by
        )
    return clustered.withColumn("is_outlier", F.col("distance") > F.col("threshold"))


def deduplicate_events(logs: DataFrame) -> DataFrame:
    """Keep the earliest log per event and hour, with the occurrence count in ``copies``."""
    return first_per_key(
        logs, [*HOUR_KEY, *EVENT_KEY], order=["event_ts", "log_id"], copies=F.count("*")
    )


def build_anomaly_report(
    vectors: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Return each hour's deduplicated outliers, with its cluster centres and threshold."""
    outliers = score_vectors(vectors, HOUR_KEY, config).where("is_outlier")
    return deduplicate_events(outliers.select(*REPORT_COLUMNS)).drop("copies")


def count_outliers_by_router(
    vectors: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Score all vectors with one model, and count each router's logs and outliers.

    The result is empty if every distinct vector has its own cluster.
    """
    scored = score_vectors(vectors, (), config).where(~F.col("exact"))
    totals = scored.groupBy("router_id", "threshold", "centers").agg(
        F.count("*").alias("logs"),
        F.count_if("is_outlier").alias("outliers"),
        F.max("distance").alias("max_distance"),
    )
    return totals.select(
        "router_id", "logs", "outliers", "max_distance", "threshold", "centers"
    )
