"""Ingestion cursors: opaque strings that clients write to track their progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.functions.times import parse_time
from wiresift.operators.documents import extract_document_timestamps
from wiresift.relational import Dimension, last_per_key


def get_latest_cursors(updates: DataFrame) -> DataFrame:
    """Return each stream's latest update. Cursors are not parsed here and may move backwards."""
    return last_per_key(updates, ["stream_name"], order=["update_seq"])


def compute_cursor_lag(cursors: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the archived documents per stream or index, and those newer than its cursor."""
    cursor_lookup = Dimension(
        cursors.select(
            "stream_name", parse_time(F.col("last_ingested_iso")).alias("cursor_ts")
        ),
        ["stream_name"],
    )
    timestamps = extract_document_timestamps(documents).withColumnRenamed(
        "doc_index", "stream_name"
    )
    totals = (
        cursor_lookup.attach_to(timestamps, "left")
        .groupBy("stream_name")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.col("doc_ts").isNull()).alias("undated"),
            F.max("doc_ts").alias("newest_ts"),
            F.count_if(F.col("doc_ts") > F.col("cursor_ts")).alias("beyond_cursor"),
        )
    )
    return (
        cursor_lookup.rows.join(totals, "stream_name", "full")
        .fillna(0, ["documents", "undated", "beyond_cursor"])
        .withColumn(
            "beyond_cursor",
            F.when(F.col("cursor_ts").isNotNull(), F.col("beyond_cursor")),
        )
    )
