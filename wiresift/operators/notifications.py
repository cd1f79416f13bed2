"""Generate grouped notifications from alerts' active periods.

Alerts are grouped by `assign_groups`. A group opens when one of its alerts starts, ticks after an
initial wait and then at a fixed interval, and closes at the first tick with no active alerts. A
tick sends a notification if the active alerts changed or nothing was sent for the repeat interval.

Groups can be heavily skewed, so no step collects all of a group's alerts into a single task. Only
session opening times must be computed sequentially; see `group_sessions`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.times import ceil_to, floor_to, to_micros
from wiresift.operators.group_sessions import find_sessions
from wiresift.relational import Dimension, checkpoint, enrich

GROUP = ("route", "receiver", "alertname", "group_key")
NOTIFICATION_KEY = ("route", "alertname", "group_key", "notify_ts")
NOTIFICATION_COLUMNS = (
    *NOTIFICATION_KEY,
    "receiver",
    "reason",
    "firing",
    "added",
    "resolved",
)
KEYS_PER_PAGE = 1000

_SLICE_MICROS = to_micros(timedelta(minutes=10))


@dataclass(frozen=True)
class NotificationTiming:
    """Initial wait, tick interval and repeat interval for a notification group."""

    wait: timedelta = timedelta(seconds=10)
    interval: timedelta = timedelta(seconds=30)
    repeat: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.wait < timedelta(0) or min(self.interval, self.repeat) <= timedelta(0):
            raise ValueError(
                "interval and repeat must be positive, and wait not negative"
            )


class Notifications:
    """Notifications triggered by routed ``periods`` strictly before ``until``.

    ``periods`` has the group columns, ``alert_key``, ``active_from`` and ``active_to``, which is
    null for an open-ended alert. A *session* is the time from a group's opening to its closing.
    """

    def __init__(
        self,
        periods: DataFrame,
        until: datetime,
        timing: NotificationTiming = NotificationTiming(),
    ) -> None:
        self._until = to_micros(until)
        self._wait = to_micros(timing.wait)
        self._interval = to_micros(timing.interval)
        self._repeat = to_micros(timing.repeat + -timing.repeat % timing.interval)
        spans = checkpoint(
            periods.where(F.col("active_from") < until).select(
                *GROUP,
                "alert_key",
                F.unix_micros("active_from").alias("start"),
                F.least(F.unix_micros("active_to"), F.lit(self._until)).alias("stop"),
            )
        )
        sessions = find_sessions(spans, GROUP, self._wait, self._interval)
        self._sessions = _group_by_slice(sessions, "opened_at", "closed_at")
        self._sightings = self._snap_to_ticks(spans)
        self._sent = _group_by_slice(self._notifying_ticks(), "tick", "tick")

    def pages(self, keys_per_page: int = KEYS_PER_PAGE) -> DataFrame:
        """Return paginated notifications with their ``firing_keys`` and ``resolved_keys``.

        Each notification is one row unless it has more than ``keys_per_page`` alerts. Larger ones
        are split by key hash into rows of roughly that size, with a zero-based ``page`` number.
        """
        alert_key = F.col("alert_key")
        is_firing = F.col("tick") < F.col("gone_at")
        sliced_spans = self._sightings.withColumn(
            "slice", F.explode(_slice_starts("seen_at", "gone_at"))
        )
        notified_alerts = self._sent.attach_to(sliced_spans).select(
            *GROUP,
            "alert_key",
            "gone_at",
            F.inline(
                F.expr("filter(entries, sent -> sent.tick BETWEEN seen_at AND gone_at)")
            ),
        )
        page_count = F.ceil((F.col("firing") + F.col("resolved")) / keys_per_page)
        firing_keys = F.collect_list(F.when(is_firing, alert_key))
        ended_keys = F.collect_list(F.when(~is_firing, alert_key))
        return (
            notified_alerts.withColumn("notify_ts", F.timestamp_micros("tick"))
            .withColumn("page", F.pmod(F.xxhash64(alert_key), page_count).cast("int"))
            .groupBy(*NOTIFICATION_COLUMNS, "page")
            .agg(
                F.sort_array(firing_keys).alias("firing_keys"),
                F.sort_array(F.array_except(ended_keys, firing_keys)).alias(
                    "resolved_keys"
                ),
            )
        )

    def open_groups(self) -> DataFrame:
        """Return the state of groups still open at ``until``, for use by `resume_periods`.

        ``seen_at`` is a group's last tick, and ``resume_from`` is the opening time that would align
        its first tick with its last notification. Both equal its opening time if it has not ticked.
        """
        sessions = self._sessions.rows.select(*GROUP, F.inline("entries"))
        sent_times = self._sent.rows.select(
            *GROUP, F.array_max("entries.tick").alias("last_sent")
        )
        group_state = (
            sessions.where(F.col("closed_at") >= self._until)
            .unionByName(sent_times, allowMissingColumns=True)
            .groupBy(*GROUP)
            .agg(
                F.max("opened_at").alias("opened_at"),
                F.max("last_sent").alias("last_sent"),
            )
        )
        opened_at = F.col("opened_at")
        first_tick = opened_at + self._wait
        last_tick = first_tick + floor_to(self._until - 1 - first_tick, self._interval)

        def resolve_timestamp(micros: Column) -> Column:
            return F.timestamp_micros(
                F.when(first_tick < self._until, micros).otherwise(opened_at)
            )

        return group_state.where(opened_at.isNotNull()).select(
            *GROUP,
            resolve_timestamp(last_tick).alias("seen_at"),
            resolve_timestamp(F.col("last_sent") - self._wait).alias("resume_from"),
        )

    def _snap_to_ticks(self, spans: DataFrame) -> DataFrame:
        """Round each span's start and stop up to ticks, dropping spans that contain no tick."""
        spans_with_sessions = self._sessions.attach_to(
            spans.withColumn("slice", floor_to(F.col("start"), _SLICE_MICROS))
        )
        opened_at = F.expr("array_max(filter(entries.opened_at, at -> at <= start))")

        def ceil_to_tick(column: str) -> Column:
            offset = F.greatest(F.col(column) - F.col("first_tick"), F.lit(0))
            return F.col("first_tick") + ceil_to(offset, self._interval)

        return (
            spans_with_sessions.withColumn("first_tick", opened_at + self._wait)
            .withColumns(
                {"seen_at": ceil_to_tick("start"), "gone_at": ceil_to_tick("stop")}
            )
            .where("seen_at < gone_at")
            .select(*GROUP, "alert_key", "first_tick", "seen_at", "gone_at")
        )

    def _notifying_ticks(self) -> DataFrame:
        session_key = [*GROUP, "first_tick"]
        deltas = F.expr("stack(2, seen_at, 1, gone_at, -1)").alias(
            "changed_at", "delta"
        )
        # An alert that resolves and fires again between two ticks has a net delta of zero.
        changes = (
            self._sightings.select(*session_key, "alert_key", deltas)
            .groupBy(*session_key, "changed_at", "alert_key")
            .agg(F.sum("delta").alias("delta"))
            .where("delta != 0")
            .groupBy(*session_key, "changed_at")
            .agg(
                F.expr("count_if(delta > 0) AS added"),
                F.expr("count_if(delta < 0) AS resolved"),
            )
        )
        session_window = Window.partitionBy(*session_key).orderBy("changed_at")
        unchanged_until = F.coalesce(
            F.lead("changed_at").over(session_window) - 1, "changed_at"
        )
        is_change = F.col("tick") == F.col("changed_at")
        reason = F.when(F.col("tick") == F.col("first_tick"), "first").when(
            is_change, "change"
        )
        return (
            changes.withColumn(
                "firing", F.sum(F.col("added") - F.col("resolved")).over(session_window)
            )
            .withColumn("until", unchanged_until)
            .withColumn(
                "tick",
                F.explode(F.sequence("changed_at", "until", F.lit(self._repeat))),
            )
            .where(F.col("tick") < self._until)
            .select(
                *GROUP,
                "tick",
                reason.otherwise("repeat").alias("reason"),
                "firing",
                F.when(is_change, F.col("added")).otherwise(0).alias("added"),
                F.when(is_change, F.col("resolved")).otherwise(0).alias("resolved"),
            )
        )


def resume_periods(
    periods: DataFrame, open_groups: DataFrame, since: datetime
) -> DataFrame:
    """Adjust ``periods`` so that notifications from ``since`` onward resume a previous run.

    Alerts active at an open group's last tick have their start aligned with its last notification,
    which restores its tick schedule and repeat timer. Fully processed periods are dropped.
    """
    seen_at = F.col("seen_at")
    active_from = F.col("active_from")
    return (
        enrich(periods, open_groups, GROUP, "left")
        .where(F.nvl2(seen_at, F.col("active_to") > seen_at, active_from >= since))
        .withColumn(
            "active_from",
            F.expr("if(active_from <= seen_at, resume_from, active_from)"),
        )
        .drop("seen_at", "resume_from")
    )


def summarize_notifications(pages: DataFrame) -> DataFrame:
    """Deduplicate outbox pages to one row per notification, omitting the alert key arrays."""
    return pages.select(*NOTIFICATION_COLUMNS).distinct()


def explode_notified_alerts(pages: DataFrame) -> DataFrame:
    """Explode outbox pages to one row per notification and alert, with the alert's ``status``."""
    keys_by_status = F.expr(
        "stack(2, 'firing', firing_keys, 'resolved', resolved_keys)"
    )
    notification_cols = [*NOTIFICATION_KEY, "receiver"]
    return pages.select(
        *notification_cols, keys_by_status.alias("status", "keys")
    ).select(*notification_cols, F.explode("keys").alias("alert_key"), "status")


def _slice_starts(start_col: str, end_col: str) -> Column:
    return F.sequence(
        floor_to(F.col(start_col), _SLICE_MICROS), F.col(end_col), F.lit(_SLICE_MICROS)
    )


def _group_by_slice(df: DataFrame, start_col: str, end_col: str) -> Dimension:
    """Collect the rows overlapping each time slice into a small ``entries`` array per group.

    This allows a range join to run as an equi-join.
    """
    entry = F.struct(*(name for name in df.columns if name not in GROUP))
    sliced = df.withColumn("slice", F.explode(_slice_starts(start_col, end_col)))
    join_keys = [*GROUP, "slice"]
    return Dimension(
        sliced.groupBy(*join_keys).agg(F.collect_list(entry).alias("entries")),
        join_keys,
    )
