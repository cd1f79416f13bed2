"""Queries over the stored time series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.functions.labels import label_value
from wiresift.operators import series
from wiresift.operators.interfaces import summarize_utilization
from wiresift.operators.series import Matcher
from wiresift.plans.series_store import export_text, merge_into_store, series_store
from wiresift.queries.inputs import (
    merged_samples,
    reported_samples,
    sample_grid,
    sample_partition_count,
)
from wiresift.relational import checkpoint
from wiresift.storage import unique_folder_path
from wiresift.streaming.replay import split_into_batches

SELECTORS = {
    "snmp_up": ("up", [Matcher("job", "=", "snmp")]),
    "any_snmp_up": ("up", [Matcher("job", "=~", "snmp.*")]),
    "ge_status": (
        "ifOperStatus",
        [Matcher("ifName", "=~", "ge-.*"), Matcher("job", "=", "snmp")],
    ),
    "no_site": ("up", [Matcher("site", "=", "")]),
}
OPERATIONS = {
    "total_octets": ("ifHCInOctets", "+", "ifHCOutOctets"),
    "discard_ratio": ("ifOutDiscards", "/", "ifHCOutOctets"),
}
COMPARISONS = {
    "busy": ("hrProcessorLoad", ">", 90),
    "down": ("up", "==", 0),
    "not_running": ("ifOperStatus", "!=", 1),
}
DISCARD_OPERANDS = {
    "left": ("ifInDiscards", ">", 0),
    "right": ("ifOutDiscards", ">", 0),
}


def merge_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reported samples into a new series store in two batches, split by arrival time."""
    path = unique_folder_path(spark, "series-store")
    for batch in split_into_batches(
        reported_samples(spark, data_dir), "received_at", 2
    ):
        merge_into_store(batch, path)
    return series_store(spark, path).read().select(*series.SAMPLE_COLUMNS)


def export_samples_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export samples in text exposition format, one line per sample with sorted labels."""
    samples = merged_samples(spark, data_dir).select(
        "metric", "series_key", "ts", "sample_value"
    )
    lines = export_text(checkpoint(samples), unique_folder_path(spark, "samples-text"))
    return lines.select("series_text", "ts", "sample_value", "line")


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that match each of `SELECTORS` by metric name and labels."""
    selected = series.select_series(merged_samples(spark, data_dir), SELECTORS)
    return selected.select("selector", "metric", "series_key", "ts", "sample_value")


def align_to_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series at 30-second steps, with a five-minute lookback."""
    samples = merged_samples(spark, data_dir)
    grid = sample_grid(spark, data_dir)
    points = series.align_to_grid(
        samples, grid, tasks=sample_partition_count(spark, data_dir)
    )
    return points.select("metric", "series_key", "eval_ts", "sample_ts", "sample_value")


def combine_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total octets and the outbound discard ratio for each interface."""
    operands = {
        metric for left, _, right in OPERATIONS.values() for metric in (left, right)
    }
    results = series.combine_series(
        _aligned_points(spark, data_dir, operands), OPERATIONS
    )
    unpivoted = series.unpivot_metrics(results, "operation", "result")
    return unpivoted.select("operation", "series_key", "eval_ts", "result")


def filter_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points where a processor is busy, a device is down or an interface is not running."""
    points = _aligned_points(
        spark, data_dir, {metric for metric, *_ in COMPARISONS.values()}
    )
    filtered = series.filter_series(points, COMPARISONS)
    unpivoted = series.unpivot_metrics(filtered, "comparison", "sample_value")
    return unpivoted.select("comparison", "series_key", "eval_ts", "sample_value")


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positive inbound discards per interface, falling back to positive outbound discards."""
    points = _aligned_points(
        spark, data_dir, {metric for metric, *_ in DISCARD_OPERANDS.values()}
    )
    unioned = series.union_series(
        series.filter_series(points, DISCARD_OPERANDS), "left", "right"
    )
    return unioned.select("series_key", "eval_ts", "side", "sample_value")


def count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status changes per interface over a two-minute sliding window."""
    statuses = series.pivot_metrics(reported_samples(spark, data_dir), ["ifOperStatus"])
    grid = sample_grid(spark, data_dir)
    num_partitions = sample_partition_count(spark, data_dir)
    points = series.count_changes(statuses, grid, timedelta(minutes=2), num_partitions)
    return points.selectExpr(
        "series_key", "eval_ts", "samples", "bigint(ifOperStatus) AS changes"
    )


def instant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate from its last two samples, handling counter resets."""
    rates = _rates(spark, data_dir, sample_partition_count(spark, data_dir))
    return rates.selectExpr("metric", "series_key", "eval_ts", "sample_value AS rate")


def sum_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counter rates per device at each evaluation time."""
    num_partitions = sample_partition_count(spark, data_dir)
    return series.sum_series(
        _rates(spark, data_dir, num_partitions), by=["instance"], tasks=num_partitions
    ).select(
        "metric",
        label_value(F.col("series_key"), "instance").alias("instance"),
        "eval_ts",
        F.col("sample_value").alias("total_rate"),
        "series_count",
    )


def interface_utilization_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each interface's mean and peak utilization from its traffic in bits per second."""
    return summarize_utilization(
        reported_samples(spark, data_dir), sample_grid(spark, data_dir)
    )


def _aligned_points(spark: SparkSession, data_dir: str, metrics: set[str]) -> DataFrame:
    samples = series.pivot_metrics(reported_samples(spark, data_dir), metrics)
    grid = sample_grid(spark, data_dir)
    num_partitions = sample_partition_count(spark, data_dir)
    return series.align_to_grid(samples, grid, tasks=num_partitions)


def _rates(spark: SparkSession, data_dir: str, num_partitions: int) -> DataFrame:
    counters = merged_samples(spark, data_dir).where("is_counter")
    return series.instant_rate(
        counters, sample_grid(spark, data_dir), tasks=num_partitions
    )
