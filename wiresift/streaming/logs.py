"""Streaming log ingestion from raw messages or a folder of log files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wiresift.functions.times import utc_day
from wiresift.operators.normalize import DEVICE_LOG_TYPE, normalize
from wiresift.plans.log_intake import log_table, with_event_day
from wiresift.sources.log_files import ndjson_events, syslog_messages
from wiresift.sources.stored import StoredTable
from wiresift.streaming.files import FileFollower

SYSLOG_MESSAGES = """
    file_id bigint, line_no bigint, received_at timestamp, log_type string, source_host string,
    message string, fields map<string, string>, arrival_day string
"""
NDJSON_EVENTS = """
    file_id bigint, line_no bigint, byte_offset bigint, received_at timestamp, stated_ts timestamp,
    event_ts timestamp, host_name string, level_name string, message string, decode_failed boolean
"""


def normalize_stream(
    raw: DataFrame,
    target: str,
    checkpoint: str,
    log_type: str = DEVICE_LOG_TYPE,
    source_zone: str = "UTC",
) -> DataStreamWriter:
    """Normalise a stream of raw messages into the log table at ``target``.

    Spark's file sink guarantees exactly-once output across restarts.
    """
    table = log_table(raw.sparkSession, target)
    records = with_event_day(normalize(raw, log_type, source_zone))
    writer = records.writeStream.format(table.file_format).partitionBy(
        *table.partition_by
    )
    return writer.options(path=table.path, checkpointLocation=checkpoint)


def syslog_follower(
    spark: SparkSession,
    folder: str,
    target: str,
    log_type: str = "syslog",
    fields: Mapping[str, str] | None = None,
    whole_files: bool = False,
) -> FileFollower:
    """Return a follower that appends unparsed lines from ``folder`` to the table at ``target``."""

    def decode(lines: DataFrame) -> DataFrame:
        messages = syslog_messages(lines, log_type, fields)
        return messages.withColumn("arrival_day", utc_day(F.col("received_at")))

    table = StoredTable(
        spark, target, SYSLOG_MESSAGES, ("arrival_day",), rebalance=False
    )
    return FileFollower(folder, table, decode, whole_files)


def ndjson_follower(
    spark: SparkSession, folder: str, target: str, whole_files: bool = False
) -> FileFollower:
    """Return a follower that decodes NDJSON in ``folder`` to ``target``, keeping malformed lines."""
    table = StoredTable(spark, target, NDJSON_EVENTS)
    return FileFollower(folder, table, ndjson_events, whole_files)
