"""Syslog and NDJSON decoders for the log lines returned by `landing.read_range_lines`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.json_values import (
    allow_duplicate_keys,
    parse_json_object,
    string_member,
)
from wiresift.functions.times import parse_time


def syslog_messages(
    lines: DataFrame, log_type: str = "syslog", fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each line as an unparsed message, tagged with ``log_type`` and constant ``fields``."""
    field_literals = [F.lit(text) for pair in (fields or {}).items() for text in pair]
    return lines.select(
        "file_id",
        "line_no",
        F.col("landed_at").alias("received_at"),
        F.lit(log_type).alias("log_type"),
        "source_host",
        F.col("line").alias("message"),
        F.create_map(*field_literals).cast("map<string, string>").alias("fields"),
    )


def ndjson_events(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line as an event whose string fields override the file's time and host.

    ``stated_ts`` is the line's own timestamp, if valid. The dotted key ``"host.name"`` is
    equivalent to the nested form. A line that is not a single JSON object is kept as the event's
    message, with ``decode_failed`` set.
    """
    allow_duplicate_keys(lines)
    line, event = F.col("line"), F.col("event")
    parsed_df = lines.where(line.rlike(r"[^ \t]")).withColumn(
        "event", parse_json_object(line)
    )
    return parsed_df.withColumn(
        "stated_ts", parse_time(string_member(event, "@timestamp"))
    ).select(
        "file_id",
        "line_no",
        "byte_offset",
        F.col("landed_at").alias("received_at"),
        "stated_ts",
        F.coalesce("stated_ts", "landed_at").alias("event_ts"),
        F.coalesce(
            _get_nested_or_dotted_field(event, "host", "name"), "source_host"
        ).alias("host_name"),
        _get_nested_or_dotted_field(event, "log", "level").alias("level_name"),
        F.when(event.isNull(), line)
        .otherwise(string_member(event, "message"))
        .alias("message"),
        event.isNull().alias("decode_failed"),
    )


def _get_nested_or_dotted_field(event: Column, *field_path: str) -> Column:
    return F.coalesce(
        string_member(event, *field_path), string_member(event, ".".join(field_path))
    )
