"""Extract model features and report context from indexed logs. Only profiling needs a shuffle."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.columns import all_of, case_when
from wiresift.functions.json_values import (
    allow_duplicate_keys,
    int_member,
    parse_json_object,
    text_member,
)
from wiresift.functions.text import parse_number
from wiresift.functions.times import (
    DEFAULT_ZONE,
    hour_labels,
    in_range,
    expand_to_whole_hours,
)

HOUR_KEY = ("day", "hour_window")
FEATURES = (
    "router_id",
    "event_type",
    "peer_ip",
    "severity_score",
    "message_length",
    "has_keyword_error",
)
MODEL_INPUTS = (
    "peer_ip_int",
    "router_id_hash",
    "event_type_hash",
    "severity_score",
    "message_length",
    "has_keyword_error_int",
)
CONTEXT_COLUMNS = (
    "level_text",
    "parsed_value",
    "tags_string",
    "tags_json",
    "host_json",
)
PROFILED_COLUMNS = (*FEATURES, "tags_string")
SNAPSHOT_SPAN = timedelta(minutes=1)

# Phrases that identify a routing event type, in order of precedence.
EVENT_PHRASES = ("Incorrectly Advertised", "Duplicate", "High Latency", "reset")
# Keywords that mark a message as an error.
ERROR_KEYWORDS = ("error", "timeout", "failed", "unreachable")
# Severity score for each plain-text log level.
TEXT_LEVEL_SCORES = {"INFO": 1, "WARN": 2, "ERROR": 3}
# Hash bucket counts for the two categorical features.
ROUTER_BUCKETS = 100_000
EVENT_TYPE_BUCKETS = 100

_IPV4_PATTERN = r"\d{1,3}(?:\.\d{1,3}){3}"
_IPV4_TO_INT_SQL = """
    CASE WHEN array_max(octets) <= 255
         THEN ((octets[0] * 256 + get(octets, 1)) * 256 + get(octets, 2)) * 256 + get(octets, 3) END
"""


def filter_logs_by_hours(
    logs: DataFrame,
    start: datetime | None,
    end: datetime | None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Filter logs to ``[start, end)``, expanded to whole local hours."""
    return logs.where(
        in_range(F.col("event_ts"), *expand_to_whole_hours(start, end, zone))
    )


def filter_recent_logs(
    logs: DataFrame, as_of: datetime, lookback: timedelta = SNAPSHOT_SPAN
) -> DataFrame:
    """Filter logs to ``[as_of - lookback, as_of)``."""
    return logs.where(in_range(F.col("event_ts"), as_of - lookback, as_of))


def to_log_index_schema(records: DataFrame) -> DataFrame:
    """Convert normalised records to the log index schema, for the ``ecs`` layout."""
    null_columns = dict.fromkeys(
        ["doc_version", "level_text", "value_text"], F.lit(None).cast("string")
    )
    renamed = records.withColumnsRenamed(
        {"log": "log_meta", "received_at": "indexed_at"}
    )
    return renamed.withColumns(null_columns)


def classify_event(text: Column, phrases: Sequence[str] = EVENT_PHRASES) -> Column:
    """Return the first of ``phrases`` that occurs anywhere in ``text``, ignoring ASCII case."""
    return case_when(
        (text.rlike(f"(?i){re.escape(phrase)}"), phrase) for phrase in phrases
    )


def extract_text_features(
    text: Column, keywords: Sequence[str] = ERROR_KEYWORDS
) -> dict[str, Column]:
    """Extract the first IPv4-like address, the message length and an error keyword flag."""
    return {
        "peer_ip": F.regexp_extract(text, _IPV4_PATTERN, 0),
        "message_length": F.length(text),
        "has_keyword_error": text.rlike(f"(?i){_regex_alternation(keywords)}"),
    }


def json_features(logs: DataFrame) -> DataFrame:
    """Extract features from logs whose message is a JSON device record."""
    allow_duplicate_keys(logs)
    record, text = F.col("record"), F.col("text")
    return (
        logs.withColumn("record", parse_json_object(F.col("message")))
        .withColumn("text", text_member(record, "msg"))
        .withColumns(
            {
                "router_id": text_member(record, "hostname"),
                "event_type": classify_event(text),
                "severity_score": int_member(record, "severity_num"),
                **extract_text_features(text),
                "in_model": F.lit(True),
            }
        )
        .drop("record", "text")
    )


def plain_text_features(logs: DataFrame) -> DataFrame:
    """Extract plain-text features using the leftmost event phrase. Incomplete rows are unscored."""
    text = F.col("message")
    level = F.col("log_meta.level")
    scores = [(level == name, score) for name, score in TEXT_LEVEL_SCORES.items()]
    return logs.withColumns(
        {
            "router_id": F.regexp_extract(text, r"\ARouter\d+", 0),
            "event_type": F.regexp_extract(text, _regex_alternation(EVENT_PHRASES), 0),
            "severity_score": case_when(scores, default=0),
            **extract_text_features(text),
        }
    ).withColumn("in_model", all_of(F.col(name).isNotNull() for name in FEATURES))


def ecs_features(logs: DataFrame) -> DataFrame:
    """Extract features from logs that are already normalised to ECS."""
    text = F.col("message")
    return logs.withColumns(
        {
            "router_id": F.col("host.name"),
            "event_type": classify_event(text),
            "severity_score": F.col("log_meta.level_num"),
            **extract_text_features(text),
            "in_model": F.lit(True),
        }
    )


LAYOUTS = {"json": json_features, "text": plain_text_features, "ecs": ecs_features}


def with_context(logs: DataFrame) -> DataFrame:
    """Flatten host, level, tags and value into the context columns stored with each vector."""
    host = F.struct(
        F.col("host.ip").alias("ip_address"), F.col("host.name").alias("name")
    )
    json_options = {"ignoreNullFields": "true"}
    return logs.withColumns(
        {
            "host_ip": F.col("host.ip"),
            "parsed_value": parse_number(F.trim("value_text"), "float"),
            "tags_string": F.array_join("tags", ","),
            "tags_json": F.to_json("tags"),
            "host_json": F.when(
                F.col("host").isNotNull(), F.to_json(host, json_options)
            ),
            "log_json": F.to_json("log_meta", json_options),
        }
    )


def encode_features(features: DataFrame) -> DataFrame:
    """Add numeric encodings of the peer IP, router, event type and keyword flag."""
    octets = F.split("peer_ip", r"\.").try_cast("array<bigint>")
    encoded_columns = {
        "peer_ip_int": F.expr(_IPV4_TO_INT_SQL),
        "router_id_hash": _stable_hash("router_id") % ROUTER_BUCKETS,
        "event_type_hash": _stable_hash("event_type") % EVENT_TYPE_BUCKETS,
        "has_keyword_error_int": F.col("has_keyword_error").cast("int"),
    }
    return (
        features.withColumn("octets", octets)
        .withColumns(encoded_columns)
        .drop("octets")
    )


def build_log_features(
    logs: DataFrame, zone: str = DEFAULT_ZONE, layout: str = "json"
) -> DataFrame:
    """Add each log's local hour, the raw and encoded features for ``layout``, and its context."""
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown log layout {layout!r}; expected one of {sorted(LAYOUTS)}"
        )
    features = LAYOUTS[layout](logs.withColumns(hour_labels(F.col("event_ts"), zone)))
    return with_context(encode_features(features))


def model_rows(features: DataFrame) -> DataFrame:
    """Select the rows eligible for the model and fill nulls in its six inputs with 0."""
    return features.where("in_model").fillna(0, MODEL_INPUTS)


def count_nulls(
    features: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute hourly ``total_rows``, ``model_rows`` and a map of column null counts in one pass."""
    null_counts = F.array(*(F.count_if(F.col(name).isNull()) for name in columns))
    return features.groupBy(*HOUR_KEY).agg(
        F.count("*").alias("total_rows"),
        F.count_if("in_model").alias("model_rows"),
        F.map_from_arrays(F.lit(list(columns)), null_counts).alias("nulls"),
    )


def null_profile(counts: DataFrame) -> DataFrame:
    """Explode the result of `count_nulls` into one row per hour and feature."""
    exploded = counts.select(
        *HOUR_KEY, "total_rows", F.explode("nulls").alias("feature", "null_rows")
    )
    return exploded.select(*HOUR_KEY, "feature", "total_rows", "null_rows")


def count_late_arrivals(logs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Count the logs per local hour, and the late arrivals indexed after that hour ended."""
    arrival_hour = F.array(*hour_labels(F.col("indexed_at"), zone).values())
    logs_with_hour = logs.withColumns(hour_labels(F.col("event_ts"), zone))
    is_late = F.col("late")
    return (
        logs_with_hour.withColumn("late", arrival_hour > F.array(*HOUR_KEY))
        .groupBy(*HOUR_KEY)
        .agg(
            F.count("*").alias("logs"),
            F.count_if(is_late).alias("late_logs"),
            F.count_distinct(F.when(is_late, F.col("host.ip"))).alias("late_hosts"),
            F.max(F.when(is_late, F.col("indexed_at"))).alias("last_late_at"),
        )
    )


def _regex_alternation(phrases: Sequence[str]) -> str:
    return "|".join(map(re.escape, phrases))


def _stable_hash(column: str) -> Column:
    """Return the first four MD5 bytes as an integer, deterministic across runs and engines."""
    return F.conv(F.substring(F.md5(column), 1, 8), 16, 10).cast("bigint")
