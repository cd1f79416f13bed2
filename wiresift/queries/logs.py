"""Queries that ingest, normalise and export device logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import DEFAULT_ZONE
from wiresift.operators import normalize
from wiresift.operators.device_records import parse_device_logs
from wiresift.plans import log_exports, log_intake
from wiresift.queries.inputs import last_indexed_time
from wiresift.sources.landing import read_whole_files, write_landing_folder
from wiresift.sources.tables import read_landed_files, read_table
from wiresift.storage import unique_folder_path
from wiresift.streaming.logs import ndjson_follower, normalize_stream, syslog_follower
from wiresift.streaming.replay import replay_table, split_into_batches


def normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and index the raw messages, then return the flattened log table."""
    raw_logs = read_table(spark, data_dir, "raw_logs")
    table = log_intake.index_logs(raw_logs, unique_folder_path(spark, "log-index"))
    return normalize.flatten_records(table.read())


def stream_normalize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of `normalize_logs`, restarting between replay batches."""
    root = unique_folder_path(spark, "log-stream")
    job = partial(
        normalize_stream, target=f"{root}/logs", checkpoint=f"{root}/checkpoint"
    )
    replay_table(
        read_table(spark, data_dir, "raw_logs"), "received_at", f"{root}/inbox", job
    )
    return normalize.flatten_records(log_intake.log_table(spark, f"{root}/logs").read())


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw message's event time and its source, for UTC and local device clocks."""
    return normalize.parse_payloads(read_table(spark, data_dir, "raw_logs")).select(
        "log_id",
        normalize.event_time_origin().alias("origin"),
        normalize.event_time().alias("event_ts"),
        normalize.event_time(DEFAULT_ZONE).alias("local_clock_ts"),
    )


def collect_syslog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the syslog files to a landing folder and ingest their lines into a raw log table."""
    root = unique_folder_path(spark, "syslog")
    write_landing_folder(
        read_landed_files(spark, data_dir, "syslog"), f"{root}/landing"
    )
    follower = syslog_follower(
        spark, f"{root}/landing", f"{root}/messages", whole_files=True
    )
    follower.poll()
    messages = follower.output.read().drop("fields", "arrival_day")
    return messages.withColumn("line_no", F.col("line_no").cast("int"))


def follow_ndjson_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll a landing folder after each batch of NDJSON files and return the decoded events."""
    root = unique_folder_path(spark, "ndjson")
    files = read_landed_files(spark, data_dir, "ndjson")
    for batch in split_into_batches(files, "landed_at"):
        write_landing_folder(batch, f"{root}/landing")
        follower = ndjson_follower(
            spark, f"{root}/landing", f"{root}/events", whole_files=True
        )
        follower.poll()
    events = follower.output.read().drop("byte_offset", "received_at", "stated_ts")
    return events.withColumn("line_no", F.col("line_no").cast("int"))


def read_json_array_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON array files to a landing folder and parse them into typed device records."""
    files = _load_json_array_files(spark, data_dir)
    skipped_path = unique_folder_path(spark, "skipped")
    return parse_device_logs(log_exports.load_device_records(files, skipped_path))


def unusable_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed JSON array files that were skipped as empty, malformed or not an array."""
    files = _load_json_array_files(spark, data_dir)
    skipped_path = unique_folder_path(spark, "skipped")
    return (
        log_exports.record_skipped_files(files, skipped_path).read().drop("file_path")
    )


def repair_device_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed device records with severity names and repaired timestamps."""
    root = unique_folder_path(spark, "repaired-logs")
    files = read_landed_files(spark, data_dir, "json_array")
    return log_exports.export_repaired_logs(files, f"{root}/export", f"{root}/skipped")


def export_ecs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed device records as CSV with eight Elastic Common Schema (ECS) columns."""
    root = unique_folder_path(spark, "ecs-csv")
    files = read_landed_files(spark, data_dir, "json_array")
    return log_exports.export_csv(files, f"{root}/export", f"{root}/skipped")


def export_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export only the message text and count the occurrences of each exported line."""
    root = unique_folder_path(spark, "message-text")
    files = read_landed_files(spark, data_dir, "json_array")
    log_exports.export_messages(files, f"{root}/export", f"{root}/skipped")
    lines = log_exports.read_text_export(spark, f"{root}/export")
    return lines.groupBy("line").agg(F.count("*").alias("copies"))


def export_recent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a snapshot of the logs from the minute before the latest `indexed_at`."""
    logs = read_table(spark, data_dir, "indexed_logs")
    as_of = last_indexed_time(spark, data_dir)
    snapshot = log_exports.export_snapshot(
        logs, unique_folder_path(spark, "snapshots"), as_of
    )
    return snapshot.read().select(
        "log_id",
        F.lit(log_exports.snapshot_name(as_of)).alias("snapshot"),
        "event_ts",
        F.col("host.ip").alias("host_ip"),
        "message",
    )


def _load_json_array_files(spark: SparkSession, data_dir: str) -> DataFrame:
    landing_dir = unique_folder_path(spark, "json-arrays")
    write_landing_folder(read_landed_files(spark, data_dir, "json_array"), landing_dir)
    return read_whole_files(spark, landing_dir)
