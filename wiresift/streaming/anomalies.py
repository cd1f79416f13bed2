"""Hourly anomaly reports from a stream of indexed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import DEFAULT_ZONE, from_micros, hour_label
from wiresift.operators.anomalies import (
    ScoringConfig,
    build_anomaly_report,
    build_log_vectors,
)
from wiresift.operators.features import HOUR_KEY, build_log_features
from wiresift.plans.anomaly_reports import SCORING_INPUT_SCHEMA, report_table
from wiresift.sources import schemas
from wiresift.sources.steps import StepMetadata, Step
from wiresift.sources.stored import StoredTable
from wiresift.streaming.stepped_job import SteppedJob


class HourlyAnomalyStream(SteppedJob):
    """Scores each local hour once the arrival time passes its end, and rescores it on late data.

    Late logs are never dropped. Features are partitioned by hour, so only the affected hour is
    recomputed.
    """

    input_schema = schemas.INDEXED_LOGS
    input_order = "indexed_at"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zone: str = DEFAULT_ZONE,
        scoring: ScoringConfig = ScoringConfig(),
    ) -> None:
        super().__init__(spark, root)
        self.zone = zone
        self.scoring = scoring
        self.reports = report_table(spark, root)
        self._features = StoredTable(
            spark,
            f"{root}/features",
            f"{SCORING_INPUT_SCHEMA}, step int",
            (*HOUR_KEY, "step"),
        )

    def advance(
        self, step: Step, batch_df: DataFrame, end_of_input: bool
    ) -> StepMetadata:
        features = build_log_features(batch_df, self.zone).withColumn(
            "step", F.lit(step.number)
        )
        latest_arrivals = (
            features.groupBy(*HOUR_KEY)
            .agg(F.unix_micros(F.max("indexed_at")))
            .collect()
        )
        if latest_arrivals:
            self._features.replace_partitions(features)

        max_arrival_time = max(
            [step.before.get("clock", 0), *(ts for *_, ts in latest_arrivals)]
        )
        pending_hours = {
            tuple(hour[:2])
            for hour in [*step.before.get("open_hours", []), *latest_arrivals]
        }
        current_hour = hour_label(from_micros(max_arrival_time), self.zone)
        hours_to_score = {
            hour for hour in pending_hours if end_of_input or hour < current_hour
        }
        if hours_to_score:
            vectors = build_log_vectors(self._features.read_partitions(hours_to_score))
            self.reports.replace_partitions(
                build_anomaly_report(vectors, self.scoring), covering=hours_to_score
            )
        return {
            "clock": max_arrival_time,
            "open_hours": sorted(pending_hours - hours_to_score),
        }

    def holds_back(self, metadata: StepMetadata) -> bool:
        return bool(metadata.get("open_hours"))
