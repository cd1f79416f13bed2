"""Jobs that export device logs for downstream tools: JSON Lines, CSV, plain text and snapshots."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators.device_records import (
    DEFAULT_HOST_IP,
    flatten_ecs,
    extract_messages,
    repair_records,
)
from wiresift.operators.features import SNAPSHOT_SPAN, filter_recent_logs
from wiresift.relational import checkpoint
from wiresift.sources import schemas
from wiresift.sources.json_arrays import json_array_records, unusable_array_files
from wiresift.sources.stored import StoredTable

# Maps each source column to its Elastic Common Schema (ECS) field name in the CSV header.
ECS_CSV_HEADER = {
    "time_text": "@timestamp",
    "host_ip": "host.ip",
    "host_name": "host.name",
    "level_name": "log.level",
    "level_num": "log.level_num",
    "product": "observer.product",
    "message": "message",
    "full_json": "full_log.json",
}
SKIPPED_FILES = "file_id bigint, file_path string, landed_at timestamp, reason string"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def record_skipped_files(files: DataFrame, skipped: str) -> StoredTable:
    """Idempotently record the ``files`` with no valid JSON array in the table at ``skipped``."""
    skipped_table = StoredTable(files.sparkSession, skipped, SKIPPED_FILES)
    skipped_table.append_new(
        unusable_array_files(files).hint("rebalance"), keys=["file_id"]
    )
    return skipped_table


def load_device_records(files: DataFrame, skipped: str) -> DataFrame:
    """Load records from JSON array ``files``, recording invalid files in the ``skipped`` table."""
    record_skipped_files(files, skipped)
    return json_array_records(files)


def export_repaired_logs(files: DataFrame, target: str, skipped: str) -> DataFrame:
    """Append the repaired records to ``target`` as JSON Lines, and return them."""
    repaired = checkpoint(repair_records(load_device_records(files, skipped)))
    repaired.select("record_json").write.mode("append").text(target)
    return repaired


def export_csv(
    files: DataFrame, target: str, skipped: str, default_ip: str = DEFAULT_HOST_IP
) -> DataFrame:
    """Append the records to ``target`` as fully quoted ECS CSV, and return the flattened rows."""
    flattened = checkpoint(flatten_ecs(load_device_records(files, skipped), default_ip))
    csv_rows = flattened.select(*ECS_CSV_HEADER).toDF(*ECS_CSV_HEADER.values())
    csv_rows.write.mode("append").csv(target, quoteAll=True, **_CSV_OPTIONS)
    return flattened


def export_messages(files: DataFrame, target: str, skipped: str) -> None:
    """Append each record's message to the ``target`` directory as LF-terminated text."""
    extract_messages(load_device_records(files, skipped)).write.mode("append").text(
        target
    )


def read_text_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a text export into a ``line`` column. Lines are split on LF only; CR is preserved."""
    return spark.read.text(path, lineSep="\n").toDF("line")


def snapshot_name(as_of: datetime) -> str:
    """Return the name that downstream tools expect for the snapshot taken at ``as_of``."""
    return f"anomalies_{as_of.astimezone(UTC):%Y%m%d_%H%M%S}.json"


def export_snapshot(
    logs: DataFrame, root: str, as_of: datetime, lookback: timedelta = SNAPSHOT_SPAN
) -> StoredTable:
    """Write the unscored indexed logs in ``[as_of - lookback, as_of)`` as a JSON snapshot."""
    path = f"{root}/{snapshot_name(as_of)}"
    snapshot = StoredTable(
        logs.sparkSession, path, schemas.INDEXED_LOGS, file_format="json"
    )
    snapshot.overwrite(filter_recent_logs(logs, as_of, lookback))
    return snapshot
