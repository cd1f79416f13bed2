"""Map search-index documents with configurable field names to the log index schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions.json_values import allow_duplicate_keys, string_member
from wiresift.functions.times import parse_time
from wiresift.operators.documents import DOCUMENT_KEY


@dataclass(frozen=True)
class IndexFields:
    """Mapping from log fields to field names in a document's ``_source``."""

    time: str = "@timestamp"
    host: str = "host"
    message: str = "message"
    level: str = "level"
    value: str = "value"
    tags: str = "tags"


def documents_to_logs(
    documents: DataFrame, fields: IndexFields = IndexFields()
) -> DataFrame:
    """Convert each ``(doc_index, doc_id, received_at, line)`` row to a log record.

    ``line`` holds the JSON envelope. Strings are decoded and other values become JSON text. A
    single tag is wrapped in an array, and the host is parsed only if it is an object. ``event_ts``
    is null if the timestamp is missing or invalid. ``log_id`` is a 64-bit hash of the document key,
    so it is deterministic across runs.
    """
    allow_duplicate_keys(documents)

    def get_field_text(name: str) -> Column:
        return F.try_element_at("members", F.lit(name))

    def parse_nested_field(name: str, opening_char: str, data_type: str) -> Column:
        # Once decoded, a string containing JSON is indistinguishable from an array or object.
        is_string = string_member(F.try_parse_json("line"), "_source", name).isNotNull()
        is_nested = get_field_text(name).startswith(opening_char) & ~is_string
        return F.when(is_nested, F.from_json(get_field_text(name), data_type))

    source_map = F.from_json("line", "_source map<string, string>")["_source"]
    single_tag = F.when(
        get_field_text(fields.tags).isNotNull(), F.array(get_field_text(fields.tags))
    )
    missing_column_types = {
        "doc_version": "string",
        "log_type": "string",
        "observer": "struct<product: string>",
        "log_meta": "struct<level: string, level_num: int>",
    }
    return documents.withColumn("members", source_map).select(
        *DOCUMENT_KEY,
        F.xxhash64(*DOCUMENT_KEY).alias("log_id"),
        F.col("received_at").alias("indexed_at"),
        parse_time(get_field_text(fields.time)).alias("event_ts"),
        parse_nested_field(fields.host, "{", "ip string, name string").alias("host"),
        get_field_text(fields.message).alias("message"),
        F.coalesce(
            parse_nested_field(fields.tags, "[", "array<string>"), single_tag
        ).alias("tags"),
        get_field_text(fields.level).alias("level_text"),
        get_field_text(fields.value).alias("value_text"),
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in missing_column_types.items()
        ),
        "line",
    )


def index_to_documents(index_df: DataFrame) -> DataFrame:
    """Convert rows of ``_index``, ``_id`` and one column per field to `documents_to_logs` input."""
    source_cols = index_df.drop("_index", "_id").columns
    source = F.struct(*(F.col(f"`{name}`") for name in source_cols)).alias("_source")
    json_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return index_df.select(
        F.col("_index").cast("string").alias("doc_index"),
        F.col("_id").cast("string").alias("doc_id"),
        F.current_timestamp().alias("received_at"),
        F.to_json(F.struct(source), json_options).alias("line"),
    )
