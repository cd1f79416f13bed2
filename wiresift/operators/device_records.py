"""Parse, repair and flatten the device records returned by `json_array_records`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.json_texts import (
    get_int,
    get_json,
    serialize_object,
    quote_json_string,
    get_string,
    get_text,
)
from wiresift.functions.severity import SEVERITY_NAMES, severity_name
from wiresift.functions.times import normalize_time_text, parse_time, format_utc

DEFAULT_HOST_IP = "192.0.2.1"
DEFAULT_SEVERITY = 6


def parse_device_logs(records: DataFrame) -> DataFrame:
    """Extract each device record's six standard fields. A field of the wrong JSON type is null."""
    record = F.col("record")
    return records.select(
        "file_id",
        "record_no",
        *(
            get_string(record, name).alias(name)
            for name in ("hostname", "app_name", "msg")
        ),
        *(get_int(record, name).alias(name) for name in ("severity_num", "facility")),
        get_string(record, "timestamp").alias("time_text"),
    )


def repair_records(records: DataFrame) -> DataFrame:
    """Normalise timestamps to ISO format and add severity names, preserving all other fields.

    A missing or invalid timestamp is replaced by the file's landing time, in UTC.
    """
    raw_time = F.col("time_text")
    validated = records.withColumn(
        "time_text", get_string(F.col("record"), "timestamp")
    )
    validated = validated.withColumn("time_replaced", parse_time(raw_time).isNull())
    event_time = F.when(
        F.col("time_replaced"), format_utc(F.col("landed_at"))
    ).otherwise(raw_time)
    repaired = validated.withColumn("time_text", event_time).withColumns(
        {
            "time_text": normalize_time_text(F.col("time_text")),
            "severity": _level_name(),
        }
    )
    overrides = {
        "timestamp": quote_json_string(F.col("time_text")),
        "severity": quote_json_string(F.col("severity")),
    }
    return repaired.select(
        "file_id",
        "record_no",
        "time_text",
        "time_replaced",
        "severity",
        serialize_object(F.col("record"), overrides).alias("record_json"),
    )


def flatten_ecs(records: DataFrame, default_ip: str = DEFAULT_HOST_IP) -> DataFrame:
    """Flatten each record into eight ECS string columns, with defaults for missing fields.

    ``full_json`` is the record plus its Elastic Common Schema (ECS) fields, except the host IP.
    """
    record = F.col("record")
    event_ts = F.coalesce(parse_time(F.col("time_text")), "landed_at")
    flattened = records.withColumn(
        "time_text", get_string(record, "timestamp")
    ).withColumns(
        {
            "time_text": F.translate(
                F.substring(format_utc(event_ts), 1, 19), " ", "T"
            ),
            "host_ip": _text_or_default("host_ip", default_ip),
            "host_name": _text_or_default("hostname", "unknown"),
            "level_name": _level_name(),
            "level_num": _text_or_default("severity_num", str(DEFAULT_SEVERITY)),
            "product": _text_or_default("app_name", "unknown"),
            "message": _text_or_default("msg", "unknown"),
        }
    )
    ecs_fields = {
        "@timestamp": quote_json_string(F.col("time_text")),
        "log.level": quote_json_string(F.col("level_name")),
        "log.level_num": F.coalesce(get_json(record, "severity_num"), "level_num"),
        "host.name": quote_json_string(F.col("host_name")),
        "observer.product": quote_json_string(F.col("product")),
        "message": quote_json_string(F.col("message")),
    }
    return flattened.select(
        "file_id",
        "record_no",
        "time_text",
        "host_ip",
        "host_name",
        "level_name",
        "level_num",
        "product",
        F.replace("message", F.lit("\n"), F.lit(" ")).alias("message"),
        serialize_object(record, ecs_fields).alias("full_json"),
    )


def extract_messages(records: DataFrame) -> DataFrame:
    """Extract ``msg``, dropping records where it is missing or not a string."""
    return records.select(get_string(F.col("record"), "msg").alias("msg")).dropna()


def _text_or_default(name: str, default: str) -> Column:
    return F.coalesce(get_text(F.col("record"), name), F.lit(default))


def _level_name() -> Column:
    severity_num = get_int(F.col("record"), "severity_num")
    return severity_name(severity_num, SEVERITY_NAMES[DEFAULT_SEVERITY])
