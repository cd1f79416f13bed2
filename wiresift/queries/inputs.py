"""Input loaders shared by the query modules."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wiresift.functions.times import EPOCH
from wiresift.operators.series import (
    EvaluationGrid,
    deduplicate_reports,
    with_series_key,
)
from wiresift.relational import max_timestamp, estimate_partition_count
from wiresift.sources.tables import read_table


def indexed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the indexed logs for per-row parsing."""
    return read_table(spark, data_dir, "indexed_logs")


def last_indexed_time(spark: SparkSession, data_dir: str) -> datetime:
    """Return the latest `indexed_at`, which queries use in place of the current time."""
    return (
        max_timestamp(read_table(spark, data_dir, "indexed_logs"), "indexed_at")
        or EPOCH
    )


def reported_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw metric samples with their series key, including duplicates and nulls."""
    return with_series_key(read_table(spark, data_dir, "metric_samples"))


def merged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric samples deduplicated by series and timestamp."""
    return deduplicate_reports(reported_samples(spark, data_dir))


def sample_partition_count(spark: SparkSession, data_dir: str) -> int:
    """Estimate the number of partitions to use when sorting the samples."""
    return estimate_partition_count(read_table(spark, data_dir, "metric_samples"))


def last_sample_time(spark: SparkSession, data_dir: str) -> datetime:
    """Return the latest sample timestamp, the upper bound for series and rule evaluation."""
    return max_timestamp(read_table(spark, data_dir, "metric_samples"), "ts") or EPOCH


def sample_grid(spark: SparkSession, data_dir: str) -> EvaluationGrid:
    """Build an evaluation grid that extends to the latest sample timestamp."""
    return EvaluationGrid(end=last_sample_time(spark, data_dir))
