"""Document ingestion: validate batches, deduplicate documents and archive new ones verbatim."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.operators import documents
from wiresift.operators.horizon import deduplicate_within_horizon
from wiresift.relational import cached, checkpoint, max_timestamp
from wiresift.sources.key_index import KeyIndex
from wiresift.sources.steps import Step, next_step
from wiresift.sources.stored import StoredTable

DOCUMENT_SCHEMA = """
    doc_index string, doc_id string, batch_seq bigint, line_no int, folder string, line string,
    run_no int, received_at timestamp, doc_time string
"""
RECEIPT_SCHEMA = """
    batch_seq bigint, ok boolean, received bigint, written bigint, skipped bigint, folder string,
    error_line int, error string, rejected_body string, run_no int
"""
DEDUP_STATE_SCHEMA = "doc_index string, doc_id string, received_at timestamp"
ARCHIVED_LINE_SCHEMA = (
    "line string, year string, month string, day string, hour string, run_no int"
)

_PARTITION_COLUMNS = ("year", "month", "day", "hour")


class DocumentArchive:
    """NDJSON archive partitioned by UTC arrival hour, with document keys and batch receipts.

    Each run stages its output and commits it before writing the archive files. A run that fails
    before the commit is retried from scratch; if it fails after the commit, the next run writes
    its files. In both cases, each document is archived exactly once.

    Deduplication keys are retained indefinitely, or for ``horizon`` after each write if set.
    With a horizon, runs must process batches in arrival order.
    """

    def __init__(
        self, spark: SparkSession, root: str, horizon: timedelta | None = None
    ) -> None:
        if horizon is not None and horizon <= timedelta(0):
            raise ValueError("the horizon must be positive")
        self.spark = spark
        self.root = root
        self.horizon = horizon
        self.lines = StoredTable(
            spark,
            f"{root}/archive",
            ARCHIVED_LINE_SCHEMA,
            (*_PARTITION_COLUMNS, "run_no"),
            "text",
        )
        self._documents = StoredTable(spark, f"{root}/documents", DOCUMENT_SCHEMA)
        self._receipts = StoredTable(spark, f"{root}/receipts", RECEIPT_SCHEMA)
        self._remembered = StoredTable(spark, f"{root}/remembered", DEDUP_STATE_SCHEMA)
        self._known_documents = KeyIndex(
            spark,
            f"{root}/known/documents",
            "doc_index string, doc_id string",
            self._documents_of,
        )
        self._known_batches = KeyIndex(
            spark, f"{root}/known/batches", "batch_seq bigint", self._receipts_of
        )

    def ingest(self, batches: DataFrame) -> None:
        """Ingest the batches that have no receipt yet. Re-ingesting a batch is a no-op."""
        self._write_files()
        run = self._next_run()
        batches = self._known_batches.drop_known(batches, run.number - 1)
        with cached(documents.validate_batches(batches)) as validated:
            max_received_at = max_timestamp(validated, "received_at")
            if max_received_at is None:
                return
            run_no = F.lit(run.number)
            new_lines = self._new_lines(
                run, documents.explode_accepted_lines(validated)
            )
            run.emit(self._documents, new_lines.withColumn("run_no", run_no))
            written = self._documents_of(run.number)
            receipts = documents.receipts(validated, written)
            run.emit(self._receipts, receipts.withColumn("run_no", run_no))
        if self.horizon:
            keys = self.remembered_keys().unionByName(
                written.select(*self._remembered.columns)
            )
            run.carry(
                self._remembered,
                keys.where(F.col("received_at") > max_received_at - self.horizon),
            )
        self._known_batches.merge(run.number - 1)
        self._known_documents.merge(run.number - 1)
        run.commit()
        self._write_files()

    def documents(self) -> DataFrame:
        """Return all archived lines with their document key, position and run number."""
        return self._committed(self._documents)

    def receipts(self) -> DataFrame:
        """Return one receipt per ingested batch."""
        return self._committed(self._receipts).drop("rejected_body", "run_no")

    def rejected_batches(self) -> DataFrame:
        """Return each rejected batch's body, first invalid line number and error."""
        rejected = self._committed(self._receipts).where(~F.col("ok"))
        return rejected.select("batch_seq", "error_line", "error", "rejected_body")

    def remembered_keys(self) -> DataFrame:
        """Return the unexpired deduplication keys. Only populated when a horizon is set."""
        return self._next_run().carried(self._remembered)

    def _new_lines(self, run: Step, lines: DataFrame) -> DataFrame:
        if self.horizon:
            return deduplicate_within_horizon(
                lines, self.remembered_keys(), self.horizon
            )
        deduplicated = documents.deduplicate_lines(lines)
        if run.number == 1:
            return deduplicated
        return self._known_documents.drop_known(
            checkpoint(deduplicated), run.number - 1
        )

    def _write_files(self) -> None:
        """Write the archive files for the last committed run, if not already written."""
        archive_step = next_step(self.spark, f"{self.root}/runs/archived")
        if archive_step.number < self._next_run().number:
            partition_cols = {
                name: F.split("folder", "/")[i]
                for i, name in enumerate(_PARTITION_COLUMNS)
            }
            self.lines.replace_partitions(
                self._documents_of(archive_step.number).withColumns(partition_cols)
            )
            archive_step.commit()

    def _next_run(self) -> Step:
        return next_step(self.spark, f"{self.root}/runs/decided")

    def _documents_of(self, run_no: int) -> DataFrame:
        return self._documents.part("step", run_no).read()

    def _receipts_of(self, run_no: int) -> DataFrame:
        return self._receipts.part("step", run_no).read()

    def _committed(self, table: StoredTable) -> DataFrame:
        return table.read().where(F.col("run_no") < self._next_run().number)
