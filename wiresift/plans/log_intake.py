"""Jobs that ingest device messages and archived documents into log tables."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import in_range, to_micros, utc_day
from wiresift.operators.documents import DOCUMENT_KEY
from wiresift.operators.index_documents import IndexFields, documents_to_logs
from wiresift.operators.normalize import DEVICE_LOG_TYPE, normalize
from wiresift.relational import checkpoint
from wiresift.sources import schemas
from wiresift.sources.stored import StoredTable

LOG_RECORDS = """
    log_id bigint, received_at timestamp, event_ts timestamp, log_type string,
    host struct<ip: string, name: string>, observer struct<product: string>,
    log struct<level: string, level_num: int>, message string, raw_message string,
    tags array<string>, event_day string
"""
DOCUMENT_LOGS = f"{schemas.INDEXED_LOGS}, doc_index string, doc_id string"

# Logs whose event time and arrival time differ by more than this share one partition, so that
# incorrect device clocks do not create small files across many date partitions.
MAX_CLOCK_SKEW = timedelta(days=30)
OUT_OF_RANGE_PARTITION = "stray"


def log_table(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> StoredTable:
    """Return the table of normalised log records, partitioned by event day."""
    return StoredTable(
        spark, path, LOG_RECORDS, ("event_day",), file_format, rebalance=False
    )


def with_event_day(logs: DataFrame, arrival: str = "received_at") -> DataFrame:
    """Add the ``event_day`` partition column: the UTC event date, or `OUT_OF_RANGE_PARTITION`."""
    within_skew = F.abs(
        F.unix_micros("event_ts") - F.unix_micros(arrival)
    ) <= to_micros(MAX_CLOCK_SKEW)
    day = F.when(within_skew, utc_day(F.col("event_ts"))).otherwise(
        OUT_OF_RANGE_PARTITION
    )
    return logs.withColumn("event_day", day)


def read_events(
    table: StoredTable, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read the logs with an event time in ``[start, end)``, including late arrivals.

    If both bounds are set, only the matching days and `OUT_OF_RANGE_PARTITION` are listed.
    """
    time_filter = in_range(F.col("event_ts"), start, end)
    if not (start and end):
        return table.read().where(time_filter)
    first_day, last_day = (
        ts.astimezone(UTC).date() for ts in (start, end - timedelta.resolution)
    )
    days = [
        str(first_day + timedelta(days=n))
        for n in range((last_day - first_day).days + 1)
    ] + [OUT_OF_RANGE_PARTITION]
    logs = table.read_partitions((day,) for day in days)
    return logs.where(F.col("event_day").isin(days) & time_filter)


def index_logs(
    raw_logs: DataFrame,
    target: str,
    log_type: str = DEVICE_LOG_TYPE,
    source_zone: str = "UTC",
    file_format: str = "parquet",
) -> StoredTable:
    """Normalise raw messages and append those not yet indexed to the log table at ``target``."""
    table = log_table(raw_logs.sparkSession, target, file_format)
    records = with_event_day(normalize(raw_logs, log_type, source_zone))
    table.append_new(records, keys=["log_id"], ranged=["log_id"])
    return table


class DocumentIndex:
    """Search-index documents stored as ``logs`` for the hourly jobs.

    Documents without an event timestamp are stored separately in ``undated``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.logs = StoredTable(
            spark, f"{root}/logs", f"{DOCUMENT_LOGS}, event_day string", ("event_day",)
        )
        self.undated = StoredTable(
            spark, f"{root}/undated", f"{DOCUMENT_LOGS}, line string"
        )

    def load(self, documents: DataFrame, fields: IndexFields = IndexFields()) -> None:
        """Append the ``documents`` that are not already stored; see `documents_to_logs`."""
        logs = checkpoint(documents_to_logs(documents, fields))
        dated_logs = with_event_day(
            logs.where("event_ts IS NOT NULL"), arrival="indexed_at"
        )
        self.logs.append_new(dated_logs, DOCUMENT_KEY)
        self.undated.append_new(logs.where("event_ts IS NULL"), DOCUMENT_KEY)
