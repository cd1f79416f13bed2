"""Commands for device logs: ingestion, exports, hourly features and anomaly reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from wiresift.functions.times import (
    DEFAULT_ZONE,
    last_complete_hour,
    expand_to_whole_hours,
)
from wiresift.operators.anomalies import ScoringConfig
from wiresift.operators.device_records import DEFAULT_HOST_IP
from wiresift.operators.features import SNAPSHOT_SPAN, to_log_index_schema
from wiresift.operators.normalize import DEVICE_LOG_TYPE
from wiresift.plans import anomaly_reports, hourly_features, log_exports, log_intake
from wiresift.sources.landing import read_whole_files
from wiresift.sources.tables import read_source, stream_source
from wiresift.streaming import logs as log_streams
from wiresift.streaming.anomalies import HourlyAnomalyStream
from wiresift.streaming.files import FileFollower
from wiresift.streaming.replay import run_stream


def index_logs(
    spark: SparkSession,
    source: str,
    target: str,
    log_type: str = DEVICE_LOG_TYPE,
    source_zone: str = "UTC",
    target_format: str = "parquet",
) -> None:
    """Normalise raw device messages and append the new ones to a log table."""
    raw_df = read_source(spark, source, "raw_logs")
    log_intake.index_logs(raw_df, target, log_type, source_zone, target_format)


def collect_syslog(
    spark: SparkSession,
    folder: str,
    target: str,
    log_type: str = "syslog",
    fields: Sequence[tuple[str, str]] = (),
) -> None:
    """Append new lines from complete text files to a raw log table without parsing them."""
    follower_args = spark, folder, target, log_type, dict(fields)
    log_streams.syslog_follower(*follower_args, whole_files=True).poll()


def repair_logs(spark: SparkSession, folder: str, target: str, skipped: str) -> None:
    """Export JSON array files as JSON Lines with repaired timestamps and severity names."""
    log_exports.export_repaired_logs(read_whole_files(spark, folder), target, skipped)


def export_csv(
    spark: SparkSession,
    folder: str,
    target: str,
    skipped: str,
    default_ip: str = DEFAULT_HOST_IP,
) -> None:
    """Export JSON array files as CSV in the eight-column common schema."""
    log_exports.export_csv(read_whole_files(spark, folder), target, skipped, default_ip)


def export_messages(
    spark: SparkSession, folder: str, target: str, skipped: str
) -> None:
    """Export only the messages from JSON array files as plain text."""
    log_exports.export_messages(read_whole_files(spark, folder), target, skipped)


def export_snapshot(
    spark: SparkSession,
    index: str,
    root: str,
    as_of: datetime | None = None,
    span: timedelta = SNAPSHOT_SPAN,
    preview: int = 10,
) -> None:
    """Export the latest indexed logs as a JSON snapshot and print a preview."""
    logs_df = read_source(spark, index, "indexed_logs")
    snapshot = log_exports.export_snapshot(
        logs_df, root, as_of or datetime.now(UTC), span
    )
    snapshot.read().orderBy("event_ts", "log_id").show(preview)


def build_features(
    spark: SparkSession,
    index: str,
    root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    layout: str = "json",
    index_format: str = "parquet",
    index_options: Sequence[tuple[str, str]] = (),
) -> None:
    """Write processed logs and feature vectors for each local hour in a time range.

    Indexed messages are parsed as JSON or plain text, depending on --layout. With --layout ecs,
    the index is instead a log table written by index-logs.
    """
    if layout == "ecs":
        table = log_intake.log_table(spark, index, index_format)
        logs_df = to_log_index_schema(
            log_intake.read_events(table, *expand_to_whole_hours(start, end, zone))
        )
    else:
        logs_df = read_source(
            spark, index, "indexed_logs", index_format, **dict(index_options)
        )
    hourly_features.run_feature_job(logs_df, root, start, end, zone, layout)


def score_hours(
    spark: SparkSession,
    root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    k: int = ScoringConfig.k,
    seed: int = ScoringConfig.seed,
    quantile: float = ScoringConfig.quantile,
    rank_error: float = ScoringConfig.rank_error,
    max_passes: int = ScoringConfig.max_passes,
) -> None:
    """Write an anomaly report for each hour in a time range that has stored feature vectors."""
    scoring_config = ScoringConfig(k, seed, quantile, rank_error, max_passes)
    anomaly_reports.run_scoring_job(spark, root, start, end, zone, scoring_config)


def previous_hour(
    spark: SparkSession,
    index: str,
    root: str,
    as_of: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    layout: str = "json",
) -> None:
    """Process and score the last complete local hour. Intended to be scheduled hourly."""
    hour_range = last_complete_hour(as_of or datetime.now(UTC), zone)
    build_features(spark, index, root, *hour_range, zone, layout)
    score_hours(spark, root, *hour_range, zone)


def score_raw_logs(
    spark: SparkSession,
    source: str,
    root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    log_type: str = DEVICE_LOG_TYPE,
) -> None:
    """Generate hourly anomaly reports from raw device messages."""
    raw_df = read_source(spark, source, "raw_logs")
    anomaly_reports.report_from_raw_logs(
        raw_df, root, start, end, zone, log_type=log_type
    )


def stream_logs(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    log_type: str = DEVICE_LOG_TYPE,
    source_zone: str = "UTC",
    every: timedelta | None = None,
) -> None:
    """Normalise raw device messages into a log table as they arrive."""
    raw_df = stream_source(spark, source, "raw_logs")
    run_stream(
        log_streams.normalize_stream(raw_df, target, checkpoint, log_type, source_zone),
        every,
    )


def stream_syslog(
    spark: SparkSession,
    folder: str,
    target: str,
    log_type: str = "syslog",
    fields: Sequence[tuple[str, str]] = (),
    every: timedelta | None = None,
) -> None:
    """Tail log files across rotations and append complete lines to a raw log table."""
    _run_follower(
        log_streams.syslog_follower(spark, folder, target, log_type, dict(fields)),
        every,
    )


def stream_ndjson(
    spark: SparkSession,
    folder: str,
    target: str,
    whole_files: bool = False,
    every: timedelta | None = None,
) -> None:
    """Tail new and existing NDJSON log files across rotations and parse them into an event table.

    With --whole-files, files are assumed to arrive complete, so no trailing newline is required.
    """
    _run_follower(
        log_streams.ndjson_follower(spark, folder, target, whole_files), every
    )


def stream_anomalies(
    spark: SparkSession,
    index: str,
    root: str,
    zone: str = DEFAULT_ZONE,
    every: timedelta | None = None,
    final: bool = False,
) -> None:
    """Score each local hour when its window closes, and rescore it when late logs arrive."""
    job = HourlyAnomalyStream(spark, root, zone)
    job.run(stream_source(spark, index, "indexed_logs"), every, final)


def _run_follower(follower: FileFollower, every: timedelta | None) -> None:
    if every:
        run_stream(follower.writer(), every)
    else:
        follower.poll()


COMMANDS = (
    index_logs,
    collect_syslog,
    repair_logs,
    export_csv,
    export_messages,
    export_snapshot,
    build_features,
    score_hours,
    previous_hour,
    score_raw_logs,
    stream_logs,
    stream_syslog,
    stream_ndjson,
    stream_anomalies,
)
