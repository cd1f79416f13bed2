"""Queries for PCA projection, clustering and anomaly scoring of logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators.anomalies import (
    VECTOR_COLUMNS,
    count_outliers_by_router,
    score_vectors,
)
from wiresift.operators.clustering import cluster_vectors
from wiresift.operators.features import (
    HOUR_KEY,
    MODEL_INPUTS,
    build_log_features,
    model_rows,
)
from wiresift.operators.projection import pca_project
from wiresift.plans.anomaly_reports import (
    report_from_raw_logs,
    report_table,
    run_scoring_job,
)
from wiresift.plans.hourly_features import FeatureStore, run_feature_job
from wiresift.queries.inputs import indexed_logs
from wiresift.relational import checkpoint
from wiresift.sources.tables import read_table
from wiresift.storage import unique_folder_path
from wiresift.streaming.anomalies import HourlyAnomalyStream


def hourly_log_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component PCA per hour and store the log vectors with their context columns."""
    store = FeatureStore(spark, _write_vectors(spark, data_dir, layout="json"))
    return store.vectors.read().select(*VECTOR_COLUMNS)


def standardized_log_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all logs with one PCA, standardising features so the peer IP does not dominate."""
    vectors = _build_minimal_vectors(spark, data_dir, "log_id", by=(), standardize=True)
    return vectors.select("log_id", "pca_x", "pca_y", "share_x", "share_y")


def cluster_log_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster logs per hour and return each log's cluster and distance to the centroid."""
    clustered = cluster_vectors(
        _build_minimal_vectors(spark, data_dir, "log_id", HOUR_KEY), HOUR_KEY
    )
    return clustered.select(
        "log_id",
        *HOUR_KEY,
        "pca_x",
        "pca_y",
        "cluster_id",
        "center_x",
        "center_y",
        "distance",
    )


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logs whose distance to the centroid exceeds the 95th percentile for their hour."""
    scored = score_vectors(_build_minimal_vectors(spark, data_dir, "log_id", HOUR_KEY))
    return scored.select(
        "log_id",
        *HOUR_KEY,
        "center_x",
        "center_y",
        "distance",
        "threshold",
        "is_outlier",
    )


def hourly_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature and scoring jobs and return the anomalous logs for each hour."""
    return _hourly_reports(spark, data_dir, layout="json")


def text_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same report as `hourly_anomaly_report`, parsing messages as plain text."""
    return _hourly_reports(spark, data_dir, layout="text")


def hourly_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring status and anomaly count for each hour."""
    return run_scoring_job(spark, _write_vectors(spark, data_dir, layout="json"))


def raw_logs_to_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly anomaly reports directly from the raw device messages."""
    raw_logs = read_table(spark, data_dir, "raw_logs")
    return report_from_raw_logs(
        raw_logs, unique_folder_path(spark, "raw-anomalies")
    ).read()


def period_anomalies_by_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all indexed logs with a single model and count anomalies per router."""
    return count_outliers_by_router(
        _build_minimal_vectors(spark, data_dir, "router_id", by=())
    )


def stream_hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the indexed logs in arrival order, with restarts, and return the hourly reports."""
    job = HourlyAnomalyStream(spark, unique_folder_path(spark, "anomaly-stream"))
    job.replay(read_table(spark, data_dir, "indexed_logs"))
    return job.reports.read()


def _write_vectors(spark: SparkSession, data_dir: str, layout: str) -> str:
    root = unique_folder_path(spark, "vectors")
    run_feature_job(
        indexed_logs(spark, data_dir), root, layout=layout, keep_processed=False
    )
    return root


def _hourly_reports(spark: SparkSession, data_dir: str, layout: str) -> DataFrame:
    root = _write_vectors(spark, data_dir, layout)
    run_scoring_job(spark, root)
    return report_table(spark, root).read()


def _build_minimal_vectors(
    spark: SparkSession,
    data_dir: str,
    context_col: str,
    by: Sequence[str],
    standardize: bool = False,
) -> DataFrame:
    """Build PCA vectors with one context column. Checkpointing avoids reparsing on each pass."""
    encoded = model_rows(build_log_features(indexed_logs(spark, data_dir)))
    inputs = checkpoint(encoded.select(context_col, *by, *MODEL_INPUTS))
    return pca_project(inputs, MODEL_INPUTS, by, standardize)
