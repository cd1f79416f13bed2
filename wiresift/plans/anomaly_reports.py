"""Scoring jobs that write one JSON anomaly report per local hour."""

from __future__ import annotations

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.times import DEFAULT_ZONE
from wiresift.operators.anomalies import (
    ScoringConfig,
    build_anomaly_report,
    build_log_vectors,
)
from wiresift.operators.features import (
    HOUR_KEY,
    to_log_index_schema,
    build_log_features,
    filter_logs_by_hours,
)
from wiresift.operators.normalize import DEVICE_LOG_TYPE, normalize
from wiresift.plans.hourly_features import MISSING, READY, FeatureStore
from wiresift.relational import cached, local_table
from wiresift.sources.stored import StoredTable, column_names

logger = logging.getLogger(__name__)

_REPORT_LOG_SCHEMA = """
    log_id bigint, day string, hour_window string, event_ts timestamp, peer_ip string,
    router_id string, event_type string, message string, host_ip string
"""
SCORING_INPUT_SCHEMA = f"""
    {_REPORT_LOG_SCHEMA}, peer_ip_int bigint, router_id_hash bigint, event_type_hash bigint,
    severity_score int, message_length int, has_keyword_error_int int, in_model boolean
"""
REPORT_SCHEMA = f"""
    {_REPORT_LOG_SCHEMA}, pca_x double, pca_y double, distance double, threshold double,
    centers array<double>
"""
SCORED_HOUR_SCHEMA = "day string, hour_window string, status string, anomalies bigint"


def report_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the anomaly report table under ``root``."""
    return StoredTable(spark, f"{root}/reports", REPORT_SCHEMA, HOUR_KEY, "json")


def run_scoring_job(
    spark: SparkSession,
    root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    config: ScoringConfig = ScoringConfig(),
) -> DataFrame:
    """Score the vectors that the feature job stored under ``root`` for ``[start, end)``.

    Hours whose vectors are missing or empty are skipped. Logs and returns each hour's ``status``
    and its number of ``anomalies``.
    """
    store = FeatureStore(spark, root)
    reports = report_table(spark, root)
    status_by_hour = store.hour_status(start, end, zone)
    ready_hours = [hour for hour, status in status_by_hour.items() if status == READY]
    for hour in sorted(status_by_hour.keys() - ready_hours):
        logger.warning(
            "skipping %s %s: its vectors are %s", *hour, status_by_hour[hour]
        )
    reports.replace_partitions(
        build_anomaly_report(store.load_vectors(ready_hours), config),
        covering=[hour for hour, status in status_by_hour.items() if status != MISSING],
    )
    count_rows = (
        reports.read_partitions(ready_hours).groupBy(*HOUR_KEY).count().collect()
    )
    anomaly_counts = Counter(
        {(day, window): count for day, window, count in count_rows}
    )
    for hour in sorted(ready_hours):
        logger.info("%s %s has %d anomalies", *hour, anomaly_counts[hour])
    summary = [
        (*hour, status, anomaly_counts[hour])
        for hour, status in sorted(status_by_hour.items())
    ]
    return local_table(spark, summary, SCORED_HOUR_SCHEMA)


def report_from_raw_logs(
    raw_logs: DataFrame,
    root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    config: ScoringConfig = ScoringConfig(),
    log_type: str = DEVICE_LOG_TYPE,
) -> StoredTable:
    """Normalise, project and score raw logs in one job, overwriting their hourly partitions."""
    reports = report_table(raw_logs.sparkSession, root)
    logs = filter_logs_by_hours(
        to_log_index_schema(normalize(raw_logs, log_type)), start, end, zone
    )
    features = build_log_features(logs, zone, layout="ecs").select(
        *column_names(SCORING_INPUT_SCHEMA)
    )
    with cached(features):
        hours = reports.partitions_of(features)
        reports.replace_partitions(
            build_anomaly_report(build_log_vectors(features), config), covering=hours
        )
    return reports
