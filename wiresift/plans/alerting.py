"""Alerting jobs: evaluate rules into an alert history and write notifications to an outbox."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.labels import keep_labels
from wiresift.functions.times import EPOCH, from_micros, to_micros, utc_day
from wiresift.operators.alerts import alert_episodes, get_runs_outside_grid
from wiresift.operators.notifications import (
    NOTIFICATION_KEY,
    Notifications,
    NotificationTiming,
)
from wiresift.operators.routing import (
    RoutingConfig,
    build_active_periods,
    assign_groups,
    with_alert_keys,
)
from wiresift.operators.rules import STANDARD_RULES, Rule
from wiresift.operators.series import STEP, EvaluationGrid
from wiresift.relational import checkpoint, max_timestamp
from wiresift.sources.steps import next_step
from wiresift.sources.stored import StoredTable

EPISODE_SCHEMA = """
    alertname string, series_key string, active_since timestamp, severity string,
    fired_at timestamp, ended_at timestamp, outcome string, last_value double,
    last_eval_ts timestamp
"""
OUTBOX_SCHEMA = """
    route string, alertname string, group_key string, notify_ts timestamp, receiver string,
    reason string, firing bigint, added bigint, resolved bigint, page int,
    firing_keys array<string>, resolved_keys array<string>
"""


def history_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the alert history table, partitioned by each episode's UTC start day."""
    return StoredTable(
        spark, path, f"{EPISODE_SCHEMA}, start_day string", ("start_day",)
    )


def outbox_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table of notifications to deliver, partitioned by receiver."""
    return StoredTable(spark, path, OUTBOX_SCHEMA, ("receiver",))


def run_alert_rules(
    samples: DataFrame,
    history_path: str,
    start: datetime | None = None,
    end: datetime | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    step: timedelta = STEP,
) -> StoredTable:
    """Evaluate ``rules`` from ``start`` to ``end`` and upsert the episodes into the history.

    The range is inclusive and defaults to that of the samples. Results replace the stored history
    within the range and are merged with adjacent episodes. Ranges can therefore be evaluated in any
    order, or reprocessed after late-arriving samples, and produce the same history as a single run.
    """
    spark = samples.sparkSession
    history = history_table(spark, history_path)
    grid = EvaluationGrid(end or max_timestamp(samples, "ts") or EPOCH, start, step)
    if start and grid.first > grid.last:
        return history
    watermarks = next_step(spark, f"{history_path}/_evaluated_until")
    if history.exists():
        evaluated_until = {
            name: from_micros(micros) for name, micros in watermarks.before.items()
        }
        _replace_range(history, samples, rules, grid, evaluated_until)
    else:
        history.append(_with_start_day(alert_episodes(samples, rules, grid)))
    new_watermark = to_micros(grid.last)
    if rules_to_advance := [
        r.name
        for r in rules
        if watermarks.before.get(r.name, -math.inf) < new_watermark
    ]:
        watermarks.commit(**dict.fromkeys(rules_to_advance, new_watermark))
    return history


def notify_from_posts(
    posts: DataFrame,
    outbox_path: str,
    routing: RoutingConfig = RoutingConfig(),
    timing: NotificationTiming = NotificationTiming(),
) -> StoredTable:
    """Append to the outbox the notifications for ``posts`` that are due before the latest post."""
    periods = assign_groups(
        build_active_periods(with_alert_keys(posts, routing=routing)), routing
    )
    return _write_outbox(
        periods, outbox_path, max_timestamp(posts, "received_at") or EPOCH, timing
    )


def notify_from_samples(
    samples: DataFrame,
    history_path: str,
    outbox_path: str,
    end: datetime | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
    routing: RoutingConfig = RoutingConfig(),
    timing: NotificationTiming = NotificationTiming(),
) -> StoredTable:
    """Replay samples through rules, routing and grouping, writing the history and the outbox."""
    end = end or max_timestamp(samples, "ts") or EPOCH
    history = run_alert_rules(samples, history_path, end=end, rules=rules)
    fired = history.read().where(F.col("fired_at").isNotNull())
    periods = fired.withColumnsRenamed(
        {"series_key": "alert_key", "fired_at": "active_from", "ended_at": "active_to"}
    ).withColumn("group_key", keep_labels(F.col("alert_key"), routing.group_labels))
    return _write_outbox(assign_groups(periods, routing), outbox_path, end, timing)


def _with_start_day(episodes: DataFrame) -> DataFrame:
    return episodes.withColumn("start_day", utc_day(F.col("active_since")))


def _replace_range(
    history: StoredTable,
    samples: DataFrame,
    rules: Sequence[Rule],
    grid: EvaluationGrid,
    evaluated_until: Mapping[str, datetime],
) -> None:
    """Recompute episodes overlapping or adjacent to ``grid``, rewriting only affected partitions."""
    overlaps_or_adjoins = F.col("active_since") <= grid.last + grid.step
    if grid.first:
        overlaps_or_adjoins &= F.col("ended_at").isNull() | (
            F.col("ended_at") >= grid.first
        )
    is_superseded = (
        F.col("alertname").isin([rule.name for rule in rules]) & overlaps_or_adjoins
    )
    old_episodes = checkpoint(history.read().where(is_superseded))
    adjacent_runs = get_runs_outside_grid(old_episodes, grid, samples, rules)
    episodes = alert_episodes(samples, rules, grid, adjacent_runs, evaluated_until)
    episodes = checkpoint(_with_start_day(episodes))
    affected_partitions = history.partitions_of(episodes.unionByName(old_episodes))
    unchanged = history.read_partitions(affected_partitions).where(~is_superseded)
    history.replace_partitions(
        unchanged.unionByName(episodes), covering=affected_partitions
    )


def _write_outbox(
    periods: DataFrame, path: str, until: datetime, timing: NotificationTiming
) -> StoredTable:
    outbox = outbox_table(periods.sparkSession, path)
    pages = Notifications(periods, until, timing).pages()
    outbox.append_new(pages, [*NOTIFICATION_KEY, "page"], ranged=["notify_ts"])
    return outbox
