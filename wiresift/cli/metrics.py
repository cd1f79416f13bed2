"""Commands for SNMP readings, time series, alerts and notifications.

A catalogue is a YAML file of modules, or a directory containing the ``snmp_metrics.parquet`` and
``snmp_modules.parquet`` tables. A target list is a YAML file or a table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wiresift.operators.notifications import NotificationTiming
from wiresift.operators.routing import RoutingConfig
from wiresift.operators.rules import standard_rules
from wiresift.operators.series import STEP, deduplicate_reports
from wiresift.operators.snmp.catalog import Catalog
from wiresift.plans import alerting, series_store, snmp_samples
from wiresift.plans.poll_pages import PollPages
from wiresift.plans.series_store import read_reported_samples
from wiresift.sources.catalog import read_catalog, read_targets
from wiresift.sources.catalog_yaml import format_catalog
from wiresift.sources.tables import read_source, stream_source
from wiresift.streaming.alerts import ALLOWED_LATENESS, AlertStream, NotificationStream
from wiresift.streaming.snmp import SampleStream

logger = logging.getLogger(__name__)


def decode_readings(
    spark: SparkSession,
    readings: str,
    catalog: str,
    scrapes: str,
    targets: str,
    root: str,
    modules: Sequence[str] | None = None,
    wrap_counters: bool = True,
) -> None:
    """Decode SNMP readings and write labelled samples and rejects to separate tables."""
    pdus_df = read_source(spark, readings, "snmp_pdus")
    snmp_inputs = _read_snmp_inputs(spark, catalog, scrapes, targets)
    snmp_samples.decode_fleet(pdus_df, *snmp_inputs, root, modules, wrap_counters)


def decode_walks(
    spark: SparkSession,
    folder: str,
    catalog: str,
    root: str,
    modules: Sequence[str] | None = None,
) -> None:
    """Decode recorded SNMP walk files, treating each as a poll of every module."""
    snmp_samples.decode_walks(
        spark, folder, read_catalog(spark, catalog).only(modules), root
    )


def change_catalog(
    spark: SparkSession,
    readings: str,
    catalog: str,
    scrapes: str,
    targets: str,
    root: str,
    more_catalogs: Sequence[str] = (),
) -> None:
    """Reprocess stored readings with an updated catalogue and record the changes."""
    updated_catalog = read_catalog(spark, catalog, *more_catalogs)
    pdus_df = read_source(spark, readings, "snmp_pdus")
    fleet_dfs = read_source(spark, scrapes, "snmp_scrapes"), read_targets(
        spark, targets
    )
    changes_df = snmp_samples.reprocess_readings(
        pdus_df, updated_catalog, *fleet_dfs, root
    )
    changes_df.write.mode("append").parquet(f"{root}/changes")


def export_pages(
    spark: SparkSession, readings: str, catalog: str, scrapes: str, pages: str
) -> None:
    """Export each successful poll as a metrics page with HELP and TYPE lines."""
    pdus_df = read_source(spark, readings, "snmp_pdus")
    scrapes_df = read_source(spark, scrapes, "snmp_scrapes")
    PollPages(spark, pages).export(pdus_df, read_catalog(spark, catalog), scrapes_df)


def show_page(spark: SparkSession, pages: str, instance: str, ts: datetime) -> None:
    """Print the metrics page for a single poll."""
    print(PollPages(spark, pages).fetch(instance, ts), end="")


def show_catalog(spark: SparkSession, catalog: str) -> None:
    """Validate a catalogue and print it as YAML, ready for editing."""
    print(format_catalog(read_catalog(spark, catalog)), end="")


def merge_samples(spark: SparkSession, samples: str, store: str) -> None:
    """Merge a batch of samples into the series store."""
    series_store.merge_into_store(read_reported_samples(spark, samples), store)


def export_samples(spark: SparkSession, samples: str, folder: str) -> None:
    """Export samples in text exposition format, overwriting any previous export."""
    series_store.export_text(
        deduplicate_reports(read_reported_samples(spark, samples)), folder
    )


def evaluate_rules(
    spark: SparkSession,
    samples: str,
    history: str,
    start: datetime | None = None,
    end: datetime | None = None,
    rules: Sequence[str] | None = None,
    step: timedelta = STEP,
) -> None:
    """Evaluate alert rules over a time range and upsert alert episodes into the history table."""
    samples_df = read_reported_samples(spark, samples)
    alerting.run_alert_rules(
        samples_df, history, start, end, standard_rules(rules), step
    )


def alert_on_readings(
    spark: SparkSession,
    readings: str,
    catalog: str,
    scrapes: str,
    targets: str,
    root: str,
    rules: Sequence[str] | None = None,
) -> None:
    """Generate samples, rejects and alert history from SNMP readings and scrape results."""
    pdus_df = read_source(spark, readings, "snmp_pdus")
    snmp_inputs = _read_snmp_inputs(spark, catalog, scrapes, targets)
    snmp_samples.run_alert_pipeline(pdus_df, *snmp_inputs, root, standard_rules(rules))


def notify(
    spark: SparkSession,
    posts: str,
    outbox: str,
    routes: Sequence[tuple[str, str]] = RoutingConfig.routes,
    default_receiver: str = RoutingConfig.default_receiver,
    by: Sequence[str] = RoutingConfig.by,
    wait: timedelta = NotificationTiming.wait,
    interval: timedelta = NotificationTiming.interval,
    repeat: timedelta = NotificationTiming.repeat,
) -> None:
    """Route and group posted alerts into an outbox. Each route is severity=receiver."""
    routing = RoutingConfig(tuple(routes), default_receiver, tuple(by))
    timing = NotificationTiming(wait, interval, repeat)
    alerting.notify_from_posts(
        read_source(spark, posts, "alert_posts"), outbox, routing, timing
    )


def notify_from_samples(
    spark: SparkSession,
    samples: str,
    history: str,
    outbox: str,
    end: datetime | None = None,
    rules: Sequence[str] | None = None,
) -> None:
    """Replay stored samples through rule evaluation, routing and grouping."""
    samples_df = read_reported_samples(spark, samples)
    alerting.notify_from_samples(
        samples_df, history, outbox, end, standard_rules(rules)
    )


def stream_readings(
    spark: SparkSession,
    readings: str,
    catalog: str,
    scrapes: str,
    targets: str,
    root: str,
    every: timedelta | None = None,
    final: bool = False,
) -> None:
    """Decode SNMP readings as their scrapes complete."""
    job = SampleStream(
        spark,
        root,
        read_catalog(spark, catalog),
        lambda: read_source(spark, scrapes, "snmp_scrapes"),
        lambda: read_targets(spark, targets),
    )
    job.run(stream_source(spark, readings, "snmp_pdus"), every, final)


def stream_alerts(
    spark: SparkSession,
    samples: str,
    root: str,
    rules: Sequence[str] | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    every: timedelta | None = None,
    final: bool = False,
) -> None:
    """Evaluate alert rules as samples arrive, and append each state change once it is final."""
    job = AlertStream(spark, root, standard_rules(rules), lateness)
    job.run(stream_source(spark, samples, "metric_samples"), every, final)
    logger.info("%d samples so far came too late", job.facts.get("late_samples", 0))


def stream_notifications(
    spark: SparkSession,
    posts: str,
    root: str,
    routes: Sequence[tuple[str, str]] = RoutingConfig.routes,
    default_receiver: str = RoutingConfig.default_receiver,
    by: Sequence[str] = RoutingConfig.by,
    wait: timedelta = NotificationTiming.wait,
    interval: timedelta = NotificationTiming.interval,
    repeat: timedelta = NotificationTiming.repeat,
    every: timedelta | None = None,
) -> None:
    """Route and group posted alerts into an outbox as they arrive."""
    routing = RoutingConfig(tuple(routes), default_receiver, tuple(by))
    timing = NotificationTiming(wait, interval, repeat)
    job = NotificationStream(spark, root, routing, timing)
    job.run(stream_source(spark, posts, "alert_posts"), every)


def _read_snmp_inputs(
    spark: SparkSession, catalog: str, scrapes: str, targets: str
) -> tuple[Catalog, DataFrame, DataFrame]:
    scrapes_df = read_source(spark, scrapes, "snmp_scrapes")
    return read_catalog(spark, catalog), scrapes_df, read_targets(spark, targets)


COMMANDS = (
    decode_readings,
    decode_walks,
    change_catalog,
    export_pages,
    show_page,
    show_catalog,
    merge_samples,
    export_samples,
    evaluate_rules,
    alert_on_readings,
    notify,
    notify_from_samples,
    stream_readings,
    stream_alerts,
    stream_notifications,
)
