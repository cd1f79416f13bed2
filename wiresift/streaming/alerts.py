"""Streaming rule evaluation and notification grouping, both based on event time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import from_micros, in_range, to_micros
from wiresift.operators.alerts import alert_episodes, extract_state_transitions
from wiresift.operators.notifications import (
    Notifications,
    NotificationTiming,
    resume_periods,
)
from wiresift.operators.routing import (
    POSTED_ALERT_COLUMNS,
    RoutingConfig,
    build_active_periods,
    assign_groups,
    with_alert_keys,
)
from wiresift.operators.rules import STANDARD_RULES, Rule
from wiresift.operators.series import (
    SAMPLE_COLUMNS,
    STEP,
    EvaluationGrid,
    with_series_key,
)
from wiresift.plans.alerting import EPISODE_SCHEMA, outbox_table
from wiresift.plans.series_store import SAMPLES
from wiresift.relational import checkpoint, checkpoint_with_aggregates, last_per_key
from wiresift.sources import schemas
from wiresift.sources.steps import StepMetadata, Step
from wiresift.sources.stored import StoredTable
from wiresift.streaming.stepped_job import SteppedJob

ALLOWED_LATENESS = timedelta(minutes=10)

STATE_CHANGES = """
    alertname string, series_key string, change_ts timestamp, state string,
    active_since timestamp, severity string
"""
IDENTIFIED_POSTS = """
    post_seq bigint, received_at timestamp, alertname string, alert_key string, severity string,
    group_key string, ends_at timestamp
"""
OPEN_GROUPS = """
    route string, receiver string, alertname string, group_key string, seen_at timestamp,
    resume_from timestamp
"""


class AlertStream(SteppedJob):
    """Evaluates rules over samples in arrival order and emits each state transition once.

    Samples that arrive more than ``lateness`` after their event time are dropped and counted in
    the ``late_samples`` metadata field. An evaluation time is therefore final once the stream is
    ``lateness`` past it. State holds the open episodes and the samples in the lookback window.
    """

    input_schema = schemas.METRIC_SAMPLES
    input_order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        rules: Sequence[Rule] = STANDARD_RULES,
        lateness: timedelta = ALLOWED_LATENESS,
        interval: timedelta = STEP,
    ) -> None:
        super().__init__(spark, root)
        self.rules = rules
        self.lateness = lateness
        self.interval = interval
        self.changes = StoredTable(spark, f"{root}/changes", STATE_CHANGES)
        self.recent_samples = self._state_table("samples", SAMPLES)
        self.open_episodes = self._state_table("episodes", EPISODE_SCHEMA)

    def advance(
        self, step: Step, batch_df: DataFrame, end_of_input: bool
    ) -> StepMetadata:
        progress = self._progress(step.before, batch_df, end_of_input)
        prev_watermark, watermark = (
            from_micros(metadata.get("frontier"))
            for metadata in (step.before, progress)
        )
        is_rule_metric = F.col("metric").isin(
            [metric for rule in self.rules for metric in rule.metrics]
        )
        new_samples = with_series_key(
            batch_df.where(is_rule_metric & self._is_on_time())
        ).select(*SAMPLE_COLUMNS)
        samples = new_samples.unionByName(step.carried(self.recent_samples))

        grid = EvaluationGrid(
            watermark - timedelta.resolution, prev_watermark, self.interval
        )
        open_episodes = step.carried(self.open_episodes) if prev_watermark else None
        episodes = checkpoint(alert_episodes(samples, self.rules, grid, open_episodes))

        is_new = in_range(F.col("change_ts"), prev_watermark, None)
        is_in_lookback = F.col("ts") > watermark - max(
            rule.window for rule in self.rules
        )
        step.emit(self.changes, extract_state_transitions(episodes).where(is_new))
        step.carry(self.open_episodes, episodes.where(F.col("ended_at").isNull()))
        step.carry(self.recent_samples, samples.where(is_in_lookback).hint("rebalance"))
        return progress

    def holds_back(self, metadata: StepMetadata) -> bool:
        return metadata.get("newest", 0) > metadata.get("clock", 0)

    def _is_on_time(self) -> Column:
        return F.unix_micros("received_at") - F.unix_micros("ts") <= to_micros(
            self.lateness
        )

    def _progress(
        self, prev_metadata: StepMetadata, batch_df: DataFrame, end_of_input: bool
    ) -> StepMetadata:
        """Return the late sample count, latest event and arrival times, and watermark."""
        is_on_time = self._is_on_time()
        late_count, max_event_time, max_arrival_time = batch_df.agg(
            F.count_if(~is_on_time),
            F.max(F.when(is_on_time, F.unix_micros("ts"))),
            F.max(F.unix_micros("received_at")),
        ).first()
        max_event_time = max(max_event_time or 0, prev_metadata.get("newest", 0))
        max_arrival_time = max(
            max_arrival_time or 0,
            prev_metadata.get("clock", 0),
            max_event_time if end_of_input else 0,
        )
        return {
            "late_samples": prev_metadata.get("late_samples", 0) + late_count,
            "newest": max_event_time,
            "clock": max_arrival_time,
            # Cap at the arrival time so that clock skew cannot advance the watermark prematurely.
            "frontier": min(max_event_time, max_arrival_time)
            - to_micros(self.lateness),
        }


class NotificationStream(SteppedJob):
    """Routes and groups posted alerts, received in arrival order, into an outbox.

    The clock is the latest arrival time seen. Every tick strictly before it is processed, even if
    its group received no new posts. State holds the open groups and the posts still in effect.
    """

    input_schema = schemas.ALERT_POSTS
    input_order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        routing: RoutingConfig = RoutingConfig(),
        timing: NotificationTiming = NotificationTiming(),
    ) -> None:
        super().__init__(spark, root)
        self.routing = routing
        self.timing = timing
        self.outbox = outbox_table(spark, f"{root}/outbox")
        self.current_posts = self._state_table("posts", IDENTIFIED_POSTS)
        self.open_groups = self._state_table("groups", OPEN_GROUPS)

    def advance(
        self, step: Step, batch_df: DataFrame, end_of_input: bool
    ) -> StepMetadata:
        prev_clock = from_micros(step.before.get("clock"))
        new_posts = with_alert_keys(batch_df, routing=self.routing)
        posts, metadata = checkpoint_with_aggregates(
            new_posts.unionByName(step.carried(self.current_posts)),
            clock=F.greatest(
                F.unix_micros(F.max("received_at")), F.lit(step.before.get("clock", 0))
            ),
        )
        clock = from_micros(metadata["clock"])
        periods = assign_groups(build_active_periods(posts), self.routing)
        if prev_clock:
            periods = resume_periods(
                periods, step.carried(self.open_groups), prev_clock
            )
        notifications = Notifications(periods, clock, self.timing)
        step.emit(
            self.outbox,
            notifications.pages().where(in_range(F.col("notify_ts"), prev_clock, None)),
        )
        step.carry(self.open_groups, notifications.open_groups())

        # No open group looks back past the cutoff, so deduplicate older posts to the latest per alert.
        cutoff = clock - max(self.timing.wait, self.timing.interval)
        is_recent = F.col("received_at") >= cutoff
        deduplicated_posts = last_per_key(
            posts.withColumn("recent_at", F.when(is_recent, F.col("received_at"))),
            [*POSTED_ALERT_COLUMNS, "recent_at"],
            order=["received_at", "post_seq"],
        )
        step.carry(
            self.current_posts,
            deduplicated_posts.where(is_recent | (F.col("ends_at") > cutoff)),
        )
        return metadata
