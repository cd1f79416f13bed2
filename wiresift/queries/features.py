"""Queries that derive hourly features from logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators import features
from wiresift.operators.anomalies import EVENT_KEY, deduplicate_events
from wiresift.operators.features import (
    CONTEXT_COLUMNS,
    FEATURES,
    HOUR_KEY,
    MODEL_INPUTS,
)
from wiresift.operators.normalize import normalize
from wiresift.plans.hourly_features import run_feature_job, run_previous_hour
from wiresift.queries.inputs import indexed_logs, last_indexed_time
from wiresift.sources.tables import read_table
from wiresift.storage import unique_folder_path

_HOURLY_LOG_COLUMNS = ("log_id", *HOUR_KEY, "event_ts")


def hourly_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job over every hour of the index and return the processed logs."""
    store = run_feature_job(
        indexed_logs(spark, data_dir), unique_folder_path(spark, "features")
    )
    return store.processed.read().select(*_HOURLY_LOG_COLUMNS, *FEATURES)


def previous_hour_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job for the last complete hour as of the latest `indexed_at`."""
    as_of = last_indexed_time(spark, data_dir)
    store = run_previous_hour(
        indexed_logs(spark, data_dir), unique_folder_path(spark, "features"), as_of
    )
    return store.processed.read().select(*_HOURLY_LOG_COLUMNS, *FEATURES)


def hourly_text_log_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job over every hour, parsing messages as plain text."""
    root = unique_folder_path(spark, "text-features")
    store = run_feature_job(indexed_logs(spark, data_dir), root, layout="text")
    return store.processed.read().select(*_HOURLY_LOG_COLUMNS, *FEATURES, "in_model")


def encode_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each indexed log as the six numeric features used by the anomaly model."""
    encoded = features.model_rows(
        features.build_log_features(indexed_logs(spark, data_dir))
    )
    return encoded.select("log_id", *HOUR_KEY, *MODEL_INPUTS)


def ecs_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the raw messages and build model inputs directly from them."""
    logs = features.to_log_index_schema(
        normalize(read_table(spark, data_dir, "raw_logs"))
    )
    encoded = features.model_rows(features.build_log_features(logs, layout="ecs"))
    return encoded.select(
        *_HOURLY_LOG_COLUMNS, "router_id", "event_type", "peer_ip", *MODEL_INPUTS
    )


def serialize_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each log's host, tags and value into the context columns stored with its vector."""
    logs = read_table(spark, data_dir, "indexed_logs")
    return features.with_context(logs).select("log_id", *CONTEXT_COLUMNS)


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls per hour and feature, before imputation."""
    log_features = features.build_log_features(indexed_logs(spark, data_dir))
    return features.null_profile(features.count_nulls(log_features))


def distinct_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within each hour, keeping the earliest log and an occurrence count."""
    log_features = features.build_log_features(indexed_logs(spark, data_dir))
    return deduplicate_events(log_features.select(*_HOURLY_LOG_COLUMNS, *EVENT_KEY))


def late_logs_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logs in each hour that were indexed after that hour's scheduled run."""
    return features.count_late_arrivals(read_table(spark, data_dir, "indexed_logs"))
