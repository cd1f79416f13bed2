"""Commands for document ingestion and client cursors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from wiresift.operators.index_documents import IndexFields, index_to_documents
from wiresift.plans.cursor_table import CursorTable
from wiresift.plans.document_archive import DocumentArchive
from wiresift.plans.log_intake import DocumentIndex
from wiresift.sources.tables import read_source, stream_source
from wiresift.streaming.ingest import cursor_stream, ingest_stream
from wiresift.streaming.replay import run_stream


def ingest(
    spark: SparkSession, batches: str, root: str, horizon: timedelta | None = None
) -> None:
    """Validate NDJSON batches, archive new documents and store a receipt for each batch."""
    DocumentArchive(spark, root, horizon).ingest(
        read_source(spark, batches, "ingest_batches")
    )


def index_documents(
    spark: SparkSession,
    source: str,
    root: str,
    source_format: str = "archive",
    fields: Sequence[tuple[str, str]] = (),
) -> None:
    """Load documents into a log index for the hourly jobs, quarantining those with no timestamp.

    The source is an archive written by ingest, or an index table in any Spark format with _index,
    _id and one column per field. Use --fields to override the source field names for time, host,
    message, level, value and tags.
    """
    if source_format == "archive":
        documents_df = DocumentArchive(spark, source).documents()
    else:
        documents_df = index_to_documents(spark.read.load(source, source_format))
    DocumentIndex(spark, root).load(documents_df, IndexFields(**dict(fields)))


def upsert_cursors(spark: SparkSession, updates: str, root: str) -> None:
    """Upsert cursor updates into the cursor table."""
    CursorTable(spark, root).upsert(read_source(spark, updates, "cursor_updates"))


def show_cursor(spark: SparkSession, root: str, stream_name: str) -> None:
    """Print a stream's cursor, or nothing if the stream is unknown."""
    if cursor := CursorTable(spark, root).lookup(stream_name).first():
        print(cursor.last_ingested_iso)


def stream_documents(
    spark: SparkSession,
    batches: str,
    root: str,
    horizon: timedelta | None = None,
    every: timedelta | None = None,
) -> None:
    """Ingest NDJSON batches as they arrive."""
    archive = DocumentArchive(spark, root, horizon)
    run_stream(
        ingest_stream(stream_source(spark, batches, "ingest_batches"), archive), every
    )


def stream_cursors(
    spark: SparkSession, updates: str, root: str, every: timedelta | None = None
) -> None:
    """Upsert cursor updates into the cursor table as they arrive."""
    table = CursorTable(spark, root)
    run_stream(
        cursor_stream(stream_source(spark, updates, "cursor_updates"), table), every
    )


COMMANDS = (
    ingest,
    index_documents,
    upsert_cursors,
    show_cursor,
    stream_documents,
    stream_cursors,
)
