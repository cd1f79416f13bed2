"""Streaming document ingestion and cursor updates.

Both sinks are idempotent, so replaying a micro-batch is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wiresift.plans.cursor_table import CursorTable
from wiresift.plans.document_archive import DocumentArchive


def ingest_stream(batches: DataFrame, archive: DocumentArchive) -> DataStreamWriter:
    """Ingest a stream of NDJSON batches into ``archive``."""
    writer = batches.writeStream.foreachBatch(
        lambda batch_df, _: archive.ingest(batch_df)
    )
    return writer.option("checkpointLocation", f"{archive.root}/checkpoint")


def cursor_stream(updates: DataFrame, table: CursorTable) -> DataStreamWriter:
    """Upsert a stream of cursor updates into ``table``."""
    writer = updates.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return writer.option("checkpointLocation", f"{table.root}/checkpoint")
