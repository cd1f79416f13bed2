"""Queries that evaluate alert rules and generate notifications from alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.times import from_micros
from wiresift.operators import notifications, rules
from wiresift.operators.alerts import (
    ALERT_KEY,
    EPISODE_COLUMNS,
    EPISODE_KEY,
    active_alerts,
    alert_episodes,
    annotate,
)
from wiresift.operators.notifications import summarize_notifications
from wiresift.operators.routing import (
    build_active_periods,
    with_alert_keys,
    route_by_label,
)
from wiresift.operators.series import STEP, EvaluationGrid
from wiresift.plans.alerting import (
    notify_from_posts,
    notify_from_samples,
    run_alert_rules,
)
from wiresift.queries.inputs import last_sample_time, reported_samples, sample_grid
from wiresift.relational import checkpoint
from wiresift.sources.stored import StoredTable
from wiresift.sources.tables import read_table
from wiresift.storage import unique_folder_path
from wiresift.streaming.alerts import AlertStream, NotificationStream


def alert_interface_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for interface octet rates above 90% of speed. Fires after five minutes."""
    return _active_alerts(spark, data_dir, rules.INTERFACE_UTILIZATION)


def alert_packet_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for interface error-to-octet ratios above 2%. Fires after five minutes."""
    return _active_alerts(spark, data_dir, rules.PACKET_ERRORS)


def alert_cpu_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for CPU load above 90%. Fires after ten minutes."""
    return _active_alerts(spark, data_dir, rules.CPU_UTILIZATION)


def alert_interface_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for interfaces with more than five status changes in two minutes.

    Fires after two minutes.
    """
    return _active_alerts(spark, data_dir, rules.INTERFACE_FLAPPING)


def alert_dropped_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for inbound or outbound discard rates above 1%. Fires after five minutes."""
    return _active_alerts(spark, data_dir, rules.DROPPED_PACKETS)


def alert_device_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for unreachable devices in the main SNMP job. Fires after ten minutes."""
    return _active_alerts(spark, data_dir, rules.DEVICE_DOWN)


def alert_snmp_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return critical alerts for devices not up in any SNMP job. Fires after five minutes."""
    return _active_alerts(spark, data_dir, rules.SNMP_DOWN)


def alert_wifi_rx_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for access point RX packet error rates above 20%. Fires after five minutes."""
    return _active_alerts(spark, data_dir, rules.WIFI_RX_ERRORS)


def alert_wifi_tx_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for access point TX packet error rates above 5%. Fires after five minutes."""
    return _active_alerts(spark, data_dir, rules.WIFI_TX_ERRORS)


def evaluate_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all standard rules, write a new alert history, and return its episodes."""
    history = run_alert_rules(
        reported_samples(spark, data_dir),
        unique_folder_path(spark, "alert-history"),
        end=last_sample_time(spark, data_dir),
    )
    return history.read().select(*EPISODE_COLUMNS)


def continue_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the result of `evaluate_alert_rules` in two incremental runs.

    The ``first_outcome`` column holds each episode's outcome after the first run.
    """
    samples = reported_samples(spark, data_dir)
    path = unique_folder_path(spark, "alert-history")
    min_ts, max_ts = samples.selectExpr(
        "unix_micros(min(ts))", "unix_micros(max(ts))"
    ).first()
    midpoint = EvaluationGrid(from_micros(((min_ts or 0) + (max_ts or 0)) // 2)).last
    first_run = run_alert_rules(samples, path, end=midpoint).read()
    first_run = checkpoint(
        first_run.select(*EPISODE_KEY, F.col("outcome").alias("first_outcome"))
    )
    history = run_alert_rules(samples, path, midpoint + STEP, from_micros(max_ts))
    return (
        history.read()
        .select(*EPISODE_COLUMNS)
        .join(first_run, list(EPISODE_KEY), "left")
    )


def annotate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fired episode with its rule's rendered summary and description."""
    samples = reported_samples(spark, data_dir)
    grid = sample_grid(spark, data_dir)
    fired = alert_episodes(samples, rules.STANDARD_RULES, grid).where(
        F.col("fired_at").isNotNull()
    )
    return annotate(fired, rules.STANDARD_RULES).select(
        *ALERT_KEY, "fired_at", "severity", "summary", "description"
    )


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a route and receiver to each posted alert based on its severity."""
    posts = with_alert_keys(_read_alert_posts(spark, data_dir))
    return route_by_label(posts.drop("ends_at", "group_key").distinct())


def alert_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each posted alert was active."""
    posts = with_alert_keys(_read_alert_posts(spark, data_dir))
    return route_by_label(build_active_periods(posts)).drop("group_key")


def group_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the posted alerts into notifications, write them to a new outbox, and return them."""
    posts = _read_alert_posts(spark, data_dir)
    return _read_notifications(
        notify_from_posts(posts, unique_folder_path(spark, "outbox"))
    )


def notified_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per notification and alert, with its firing or resolved status."""
    posts = _read_alert_posts(spark, data_dir)
    outbox = notify_from_posts(posts, unique_folder_path(spark, "outbox"))
    return notifications.explode_notified_alerts(outbox.read()).drop("group_key")


def samples_to_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored samples and return the resulting notifications for each receiver."""
    root = unique_folder_path(spark, "replayed-alerts")
    outbox = notify_from_samples(
        reported_samples(spark, data_dir),
        f"{root}/history",
        f"{root}/outbox",
        end=last_sample_time(spark, data_dir),
    )
    return _read_notifications(outbox)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the samples with restarts and return the standard rules' finalised state changes."""
    job = AlertStream(spark, unique_folder_path(spark, "alert-stream"))
    job.replay(read_table(spark, data_dir, "metric_samples"))
    return job.changes.read()


def stream_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of `group_notifications`, restarting between input batches."""
    job = NotificationStream(spark, unique_folder_path(spark, "notification-stream"))
    job.replay(read_table(spark, data_dir, "alert_posts"))
    return _read_notifications(job.outbox)


def _read_notifications(outbox: StoredTable) -> DataFrame:
    return summarize_notifications(outbox.read()).drop("group_key")


def _read_alert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alert_posts")


def _active_alerts(spark: SparkSession, data_dir: str, rule: rules.Rule) -> DataFrame:
    samples = reported_samples(spark, data_dir)
    grid = sample_grid(spark, data_dir)
    return active_alerts(samples, [rule], grid)
