"""Queries that ingest NDJSON batches and track client cursors."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import DEFAULT_ZONE, hour_labels
from wiresift.operators import documents
from wiresift.operators.cursors import compute_cursor_lag, get_latest_cursors
from wiresift.operators.documents import DOCUMENT_KEY, POSITION
from wiresift.plans.cursor_table import CursorTable
from wiresift.plans.document_archive import DocumentArchive
from wiresift.plans.log_intake import DocumentIndex
from wiresift.sources.tables import read_table
from wiresift.storage import unique_folder_path
from wiresift.streaming.ingest import cursor_stream, ingest_stream
from wiresift.streaming.replay import replay_table, split_into_batches

_ARCHIVED_LINE_COLUMNS = (*DOCUMENT_KEY, *POSITION, "folder", "line")


def validate_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch line as valid, invalid JSON or invalid envelope."""
    return documents.validate_lines(_read_batches(spark, data_dir))


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all batches into a new archive and return each batch's receipt."""
    return _build_archive(spark, data_dir).receipts()


def archive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all batches into a new archive and return the first occurrence of each document."""
    return _build_archive(spark, data_dir).documents().select(*_ARCHIVED_LINE_COLUMNS)


def archive_to_log_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archived documents as logs and return them, including those with no event time."""
    index = DocumentIndex(spark, unique_folder_path(spark, "document-index"))
    index.load(_build_archive(spark, data_dir).documents())
    logs = index.logs.read().unionByName(index.undated.read(), allowMissingColumns=True)
    return logs.withColumns(hour_labels(F.col("event_ts"), DEFAULT_ZONE)).selectExpr(
        *DOCUMENT_KEY,
        "indexed_at",
        "event_ts",
        "day",
        "hour_window",
        "message",
        "level_text",
        "value_text",
        "host.ip AS host_ip",
        "host.name AS host_name",
        "tags",
    )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the first half of the batches, then resume with the full input in a second run."""
    root = unique_folder_path(spark, "resumed-archive")
    batches = _read_batches(spark, data_dir)
    mid_seq = batches.agg(
        F.shiftright(F.min("batch_seq") + F.max("batch_seq"), 1)
    ).first()[0]
    DocumentArchive(spark, root).ingest(batches.where(F.col("batch_seq") <= mid_seq))
    resumed_archive = DocumentArchive(spark, root)
    resumed_archive.ingest(batches)
    return resumed_archive.documents().select(*_ARCHIVED_LINE_COLUMNS, "run_no")


def skipped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skipped duplicates per document and how many differ from the first occurrence."""
    return documents.count_skipped_duplicates(_accepted_lines(spark, data_dir))


def upsert_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cursor updates into a new cursor table in two batches."""
    table = CursorTable(spark, unique_folder_path(spark, "cursors"))
    for batch in split_into_batches(
        read_table(spark, data_dir, "cursor_updates"), "received_at", 2
    ):
        table.upsert(batch)
    return table.read()


def cursor_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived documents a client would resend when resuming from its cursor."""
    cursors = get_latest_cursors(read_table(spark, data_dir, "cursor_updates"))
    lines = _accepted_lines(spark, data_dir).select(
        *DOCUMENT_KEY, *POSITION, "doc_time"
    )
    return compute_cursor_lag(cursors, documents.deduplicate_lines(lines))


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of `ingest_receipts`, restarting between replay batches."""
    archive = DocumentArchive(spark, unique_folder_path(spark, "ingest-stream"))
    _stream_batches(spark, data_dir, archive, order="batch_seq")
    return archive.receipts()


def stream_dedupe_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the batches into an archive with a one-hour deduplication window per key."""
    archive = DocumentArchive(
        spark, unique_folder_path(spark, "horizon-stream"), timedelta(hours=1)
    )
    _stream_batches(spark, data_dir, archive, order="received_at")
    return archive.documents().select(*_ARCHIVED_LINE_COLUMNS)


def stream_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of `upsert_cursors`, restarting between replay batches."""
    table = CursorTable(spark, unique_folder_path(spark, "cursor-stream"))
    updates = read_table(spark, data_dir, "cursor_updates")
    replay_table(
        updates,
        "received_at",
        f"{table.root}/inbox",
        partial(cursor_stream, table=table),
    )
    return table.read()


def _read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_batches")


def _accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.explode_accepted_lines(
        documents.validate_batches(_read_batches(spark, data_dir))
    )


def _build_archive(spark: SparkSession, data_dir: str) -> DocumentArchive:
    archive = DocumentArchive(spark, unique_folder_path(spark, "archive"))
    archive.ingest(_read_batches(spark, data_dir))
    return archive


def _stream_batches(
    spark: SparkSession, data_dir: str, archive: DocumentArchive, order: str
) -> None:
    batches = read_table(spark, data_dir, "ingest_batches")
    replay_table(
        batches, order, f"{archive.root}/inbox", partial(ingest_stream, archive=archive)
    )
