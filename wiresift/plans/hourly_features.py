"""Hourly feature job: writes processed logs and vectors, partitioned by local day and hour."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.columns import all_of
from wiresift.functions.times import (
    DEFAULT_ZONE,
    hour_label,
    hours_between,
    last_complete_hour,
)
from wiresift.operators.anomalies import build_log_vectors
from wiresift.operators.features import (
    HOUR_KEY,
    MODEL_INPUTS,
    build_log_features,
    count_nulls,
    filter_logs_by_hours,
    null_profile,
)
from wiresift.relational import last_per_key
from wiresift.scratch import ScratchTables
from wiresift.sources.stored import Partition, StoredTable

logger = logging.getLogger(__name__)

_LOG_CONTEXT_SCHEMA = """
    log_id bigint, day string, hour_window string, event_ts timestamp, peer_ip string,
    router_id string, event_type string, message string, host_ip string, level_text string,
    parsed_value float, tags_string string, tags_json string, host_json string, log_json string
"""
PROCESSED_LOGS = f"""
    {_LOG_CONTEXT_SCHEMA}, doc_version string, severity_score int, message_length int,
    has_keyword_error boolean, in_model boolean
"""
VECTORS = f"{_LOG_CONTEXT_SCHEMA}, pca_x double, pca_y double, run_id string"
COMPLETED_HOURS = """
    day string, hour_window string, run_id string, total_rows bigint, model_rows bigint,
    nulls map<string, bigint>
"""

READY = "ready"
EMPTY = "empty"
MISSING = "missing"


class FeatureStore:
    """Output tables of the feature job under a common root path.

    Each run tags its vectors with its run ID and records its hours in ``finished`` as the final
    step, so partial output from a failed run is never treated as a completed hour.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        hourly_table = partial(
            StoredTable, spark, partition_by=HOUR_KEY, rebalance=False
        )
        self.processed = hourly_table(
            f"{root}/processed", PROCESSED_LOGS, file_format="json"
        )
        self.vectors = hourly_table(f"{root}/vectors", VECTORS)
        self.finished = StoredTable(spark, f"{root}/finished", COMPLETED_HOURS)

    def write(self, features: DataFrame, keep_processed: bool = True) -> None:
        """Overwrite the hourly partitions present in ``features``. Empty input is a no-op."""
        with ScratchTables(features.sparkSession) as scratch:
            # Materialise so that messages are parsed once and both tables share one shuffle. The
            # scans for moments and null counts then read only the columns they need.
            rebalanced = features.hint("rebalance", *HOUR_KEY)
            features, n_logs = scratch.store_with(rebalanced, F.count("*"))
            logger.info("processing %d logs", n_logs)
            if n_logs:
                self._replace_hours(features, keep_processed)

    def null_profile(self) -> DataFrame:
        """Return row and null counts per completed hour and model input."""
        return null_profile(
            last_per_key(self.finished.read(), HOUR_KEY, order=["run_id"])
        )

    def load_vectors(self, hours: Iterable[Partition]) -> DataFrame:
        """Read the vectors and log context for the given ``(day, hour_window)`` partitions."""
        return self.vectors.read_partitions(hours)

    def hour_status(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        zone: str = DEFAULT_ZONE,
    ) -> dict[Partition, str]:
        """Return the status of each hour in the range: ready to score, empty or missing vectors."""
        in_range = _hour_range_filter(start, end, zone)
        requested_hours = (
            list(hours_between(start, end, zone)) if start and end else None
        )
        stored = (
            self.vectors.read()
            if requested_hours is None
            else self.load_vectors(requested_hours)
        )
        runs = self.finished.read().select(*HOUR_KEY, "run_id", "model_rows")
        vectors = stored.select(*HOUR_KEY, "run_id", F.lit(1).alias("vectors"))
        status_expr = F.expr(f"""
            CASE WHEN max(model_rows) < 2 THEN '{EMPTY}'
                 WHEN max(model_rows) = sum(vectors) THEN '{READY}' ELSE '{MISSING}' END
        """)
        per_run = runs.unionByName(vectors, allowMissingColumns=True).where(in_range)
        # Run IDs sort chronologically, so the latest run determines each hour's status.
        run_statuses = sorted(
            per_run.groupBy("run_id", *HOUR_KEY).agg(status_expr).collect()
        )
        status_by_hour = {(day, hour): status for _, day, hour, status in run_statuses}
        return dict.fromkeys(requested_hours or (), MISSING) | status_by_hour

    def _replace_hours(self, features: DataFrame, keep_processed: bool) -> None:
        run_id = F.lit(f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        if keep_processed:
            self.processed.replace_partitions(features)
        hours = self.vectors.partitions_of(features) if self.vectors.exists() else ()
        self.vectors.replace_partitions(
            build_log_vectors(features).withColumn("run_id", run_id), hours
        )
        self.finished.append(count_nulls(features).withColumn("run_id", run_id))


def run_feature_job(
    logs: DataFrame,
    root: str,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = DEFAULT_ZONE,
    layout: str = "json",
    keep_processed: bool = True,
) -> FeatureStore:
    """Process each local hour overlapping ``[start, end)``, overwriting only those partitions."""
    store = FeatureStore(logs.sparkSession, root)
    features = build_log_features(
        filter_logs_by_hours(logs, start, end, zone), zone, layout
    )
    required_columns = dict.fromkeys([*store.processed.columns, *MODEL_INPUTS])
    store.write(features.select(*required_columns), keep_processed)
    return store


def run_previous_hour(
    logs: DataFrame,
    root: str,
    as_of: datetime,
    zone: str = DEFAULT_ZONE,
    layout: str = "json",
) -> FeatureStore:
    """Process the last complete local hour at ``as_of``. Intended for scheduled runs."""
    return run_feature_job(logs, root, *last_complete_hour(as_of, zone), zone, layout)


def _hour_range_filter(
    start: datetime | None, end: datetime | None, zone: str
) -> Column:
    label = F.concat_ws(" ", *HOUR_KEY)
    bounds = []
    if start:
        bounds.append(label >= " ".join(hour_label(start, zone)))
    if end:
        bounds.append(label <= " ".join(hour_label(end - timedelta.resolution, zone)))
    return all_of(bounds)
