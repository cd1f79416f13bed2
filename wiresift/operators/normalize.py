"""Normalize raw device messages to common-schema log records, without shuffling or dropping rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.json_values import (
    allow_duplicate_keys,
    int_member,
    starts_with_object,
    parse_json,
    string_member,
    text_member,
)
from wiresift.functions.severity import severity_name
from wiresift.functions.times import parse_time

DEVICE_LOG_TYPE = "cisco_logs"
PARSE_FAILURE_TAG = "_jsonparsefailure"

# Matches an opening brace followed by a closing brace on the same line, in a single pass.
_BRACES_ON_ONE_LINE = r"(?md)^[^{\n]*+\{[^}\n]*+\}"


def parse_payloads(raw_logs: DataFrame, log_type: str = DEVICE_LOG_TYPE) -> DataFrame:
    """Parse each message's JSON object into ``payload`` and add a ``parse_failed`` flag.

    Only messages of ``log_type`` with a pair of braces on one line are parsed.
    """
    allow_duplicate_keys(raw_logs)
    message = F.col("message")
    parsed_json = F.col("parsed")
    should_parse = (F.col("log_type") == log_type) & message.rlike(_BRACES_ON_ONE_LINE)
    return (
        raw_logs.withColumn("tried", F.coalesce(should_parse, F.lit(False)))
        .withColumn("parsed", F.when(F.col("tried"), parse_json(message)))
        .withColumns(
            {
                "payload": F.when(starts_with_object(message), parsed_json),
                "parse_failed": F.col("tried") & parsed_json.isNull(),
            }
        )
        .drop("tried", "parsed")
    )


def map_ecs_fields(
    parsed_logs: DataFrame, log_type: str = DEVICE_LOG_TYPE
) -> DataFrame:
    """Extract the payload's host name, product and message; ``raw_message`` keeps the original."""
    is_device_log = F.col("log_type") == log_type
    return parsed_logs.withColumns(
        {
            "host_name": _payload_text("hostname"),
            "product": _payload_text("app_name"),
            "raw_message": F.col("message"),
            "message": F.when(is_device_log, _payload_text("msg")).otherwise(
                F.col("message")
            ),
        }
    )


def label_severity(parsed_logs: DataFrame) -> DataFrame:
    """Add ``level_num`` and ``level_name`` from the payload's severity.

    ``level_num`` is -1 unless the severity is a quoted or unquoted integer. Both columns are null
    if there is no payload.
    """
    payload = F.col("payload")
    has_payload = payload.isNotNull()
    level_text = F.regexp_extract(
        string_member(payload, "severity_num"), r"\A[+-]?\d+\z", 0
    )
    level_num = F.coalesce(
        int_member(payload, "severity_num"), level_text.try_cast("int"), F.lit(-1)
    )
    return parsed_logs.withColumn(
        "level_num", F.when(has_payload, level_num)
    ).withColumn(
        "level_name", F.when(has_payload, severity_name(F.col("level_num"), "unknown"))
    )


def event_time(source_zone: str = "UTC") -> Column:
    """Return the payload timestamp, falling back to the arrival time.

    Timestamps without an offset are interpreted in ``source_zone``.
    """
    return F.coalesce(
        parse_time(_payload_text("timestamp"), source_zone), "received_at"
    )


def event_time_origin() -> Column:
    """Return ``payload`` if the device timestamp is valid, otherwise ``missing`` or ``invalid``."""
    raw_timestamp = _payload_text("timestamp")
    return (
        F.when(raw_timestamp.isNull(), "missing")
        .when(parse_time(raw_timestamp).isNull(), "invalid")
        .otherwise("payload")
    )


def normalize(
    raw_logs: DataFrame, log_type: str = DEVICE_LOG_TYPE, source_zone: str = "UTC"
) -> DataFrame:
    """Return one record per raw message, with nested ``host``, ``observer`` and ``log`` fields.

    Messages of other types pass through, and messages that fail to parse are kept and tagged.
    """
    mapped_logs = label_severity(
        map_ecs_fields(parse_payloads(raw_logs, log_type), log_type)
    )
    tags = F.array_compact(F.array(F.when(F.col("parse_failed"), PARSE_FAILURE_TAG)))
    return mapped_logs.select(
        "log_id",
        "received_at",
        event_time(source_zone).alias("event_ts"),
        "log_type",
        F.struct(F.col("host_ip").alias("ip"), F.col("host_name").alias("name")).alias(
            "host"
        ),
        F.struct("product").alias("observer"),
        F.struct(F.col("level_name").alias("level"), "level_num").alias("log"),
        "message",
        "raw_message",
        tags.alias("tags"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten normalized records to one top-level column per field."""
    return records.select(
        "log_id",
        "log_type",
        F.col("host.ip").alias("host_ip"),
        "event_ts",
        F.col("host.name").alias("host_name"),
        "observer.product",
        "message",
        F.col("log.level").alias("level_name"),
        "log.level_num",
        F.array_contains("tags", PARSE_FAILURE_TAG).alias("parse_failed"),
        "raw_message",
    )


def _payload_text(name: str) -> Column:
    return text_member(F.col("payload"), name)
