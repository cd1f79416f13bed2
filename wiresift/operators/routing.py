"""Route posted alerts to receivers and compute their active periods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when
from wiresift.functions.labels import build_label_key, with_label_key
from wiresift.functions.times import floor_to, to_micros

POSTED_ALERT_COLUMNS = ("alertname", "alert_key", "severity", "group_key")
DEFAULT_ROUTE = "default"
# How long an alert that was posted without an end time stays active.
RESOLVE_TIMEOUT = timedelta(minutes=5)

_SLICE_MICROS = to_micros(timedelta(minutes=10))


@dataclass(frozen=True)
class RoutingConfig:
    """Ordered ``(severity, receiver)`` routes and a default receiver for unmatched alerts.

    Within a route, alerts with the same values for the ``by`` labels share a notification group.
    """

    routes: tuple[tuple[str, str], ...] = (
        ("pending_ai", "analysis"),
        ("ai_processed", "history"),
        ("critical", "orchestration"),
        ("auto_remediate", "automation"),
    )
    default_receiver: str = "analysis"
    by: tuple[str, ...] = ("alertname",)

    @property
    def group_labels(self) -> list[str]:
        """The ``by`` labels excluding ``alertname``, which has its own column."""
        return [name for name in self.by if name != "alertname"]


def route_by_severity(
    alerts: DataFrame, severity: Column, routing: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Add the ``route`` and ``receiver`` of the first route that matches ``severity``."""
    route_names = [name for name, _ in routing.routes]
    route = F.when(F.col("route").isin(route_names), F.col("route")).otherwise(
        DEFAULT_ROUTE
    )
    receiver_cases = [
        (F.col("route") == name, receiver) for name, receiver in routing.routes
    ]
    return alerts.withColumn("route", severity).withColumns(
        {
            "route": route,
            "receiver": case_when(receiver_cases, routing.default_receiver),
        }
    )


def route_by_label(
    alerts: DataFrame, routing: RoutingConfig = RoutingConfig()
) -> DataFrame:
    """Apply `route_by_severity` to keyed posts or their periods, using the ``severity`` label."""
    return route_by_severity(alerts, F.col("severity"), routing).drop("severity")


def with_alert_keys(
    posts: DataFrame,
    timeout: timedelta = RESOLVE_TIMEOUT,
    routing: RoutingConfig = RoutingConfig(),
) -> DataFrame:
    """Add ``alert_key`` to each post and default a null ``ends_at`` to ``received_at + timeout``.

    Also extracts the routing fields from the label map: ``severity``, and a ``group_key`` built
    from the notification grouping labels.
    """
    expiry = F.timestamp_micros(F.unix_micros("received_at") + to_micros(timeout))
    return with_label_key(posts, "alert_key").select(
        "post_seq",
        "received_at",
        "alertname",
        "alert_key",
        F.nullif(F.try_element_at("labels", F.lit("severity")), F.lit("")).alias(
            "severity"
        ),
        build_label_key(F.col("labels"), routing.group_labels).alias("group_key"),
        F.coalesce("ends_at", expiry).alias("ends_at"),
    )


def assign_groups(periods: DataFrame, routing: RoutingConfig) -> DataFrame:
    """Route keyed alert periods and prepare them for notification grouping.

    Groups that span alert names have an empty ``alertname``, and list alerts as ``name{labels}``.
    """
    routed = route_by_label(periods, routing)
    if "alertname" in routing.by:
        return routed
    qualified_key = F.concat("alertname", F.lit("{"), "alert_key", F.lit("}"))
    return routed.withColumns({"alert_key": qualified_key, "alertname": F.lit("")})


def build_active_periods(posts: DataFrame) -> DataFrame:
    """Merge keyed posts into each alert's maximal periods ``[active_from, active_to)``.

    An alert is active until the end time of its latest post, so a post can extend or shorten a
    period. Posts are first merged within ten-minute slices, and only each slice's first and last
    chains are merged across slices. This avoids sorting all posts for a hot key in a single task.
    """
    posts_by_timestamp = posts.groupBy(
        *POSTED_ALERT_COLUMNS, F.col("received_at").alias("first_at")
    ).agg(
        F.max_by("ends_at", "post_seq").alias("ends_at"),
        F.count_distinct("post_seq").alias("posts"),
    )
    intervals = posts_by_timestamp.withColumns(
        {
            "last_at": F.col("first_at"),
            "posts": F.expr("if(ends_at > first_at, posts, 0)"),
            "slice": floor_to(F.unix_micros("first_at"), _SLICE_MICROS),
        }
    )
    last_chain_id = F.max("chain").over(
        Window.partitionBy(*POSTED_ALERT_COLUMNS, "slice")
    )
    is_interior = (F.col("chain") > 0) & (F.col("chain") < last_chain_id)
    slice_chains = _assign_chain_ids(intervals, [*POSTED_ALERT_COLUMNS, "slice"])
    merged_chains = _assign_chain_ids(
        slice_chains.withColumn("inner", F.when(is_interior, F.col("first_at"))),
        [*POSTED_ALERT_COLUMNS, "inner"],
    )
    return merged_chains.select(
        *POSTED_ALERT_COLUMNS,
        F.col("first_at").alias("active_from"),
        F.greatest("last_at", "ends_at").alias("active_to"),
        "posts",
    ).where("active_from < active_to")


def _assign_chain_ids(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge contiguous intervals (gaps and islands) into one row per zero-based ``chain`` ID."""
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    return (
        intervals.withColumn(
            "after_gap", F.lag("ends_at").over(key_window) < F.col("first_at")
        )
        .withColumn("chain", F.count_if("after_gap").over(key_window))
        .groupBy(*keys, "chain")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max_by("ends_at", "last_at").alias("ends_at"),
            F.sum("posts").alias("posts"),
        )
    )
