"""Versioned storage for ingestion cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.operators.cursors import get_latest_cursors
from wiresift.sources.steps import Step, next_step
from wiresift.sources.stored import StoredTable

CURSOR_SCHEMA = "stream_name string, last_ingested_iso string, update_seq bigint, received_at timestamp"


class CursorTable:
    """A table of one ingestion cursor per stream, with last-write-wins semantics.

    Each load writes a new version alongside the current one and then commits it, so readers never
    see a partial write and a failed load causes no data loss.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._versions = StoredTable(spark, f"{root}/cursors", CURSOR_SCHEMA)

    def upsert(self, updates: DataFrame) -> None:
        """Upsert a batch of cursor updates. Batches may arrive out of order or be replayed."""
        load = self._next_load()
        load.carry(self._versions, get_latest_cursors(self.read().unionByName(updates)))
        load.commit()

    def read(self) -> DataFrame:
        """Return the current cursor for every stream."""
        return self._next_load().carried(self._versions)

    def lookup(self, stream_name: str) -> DataFrame:
        """Return the cursor for ``stream_name``, or an empty DataFrame if the stream is unknown."""
        return self.read().where(F.col("stream_name") == stream_name)

    def _next_load(self) -> Step:
        return next_step(self.spark, f"{self.root}/loads")
