"""Compute interface utilization from traffic rates rather than cumulative counters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.functions import ieee
from wiresift.operators.series import (
    EvaluationGrid,
    align_to_grid,
    counter_column,
    pivot_metrics,
)
from wiresift.relational import estimate_partition_count

_BITS_PER_OCTET = 8
_TRAFFIC_METRICS = ("ifHCInOctets", "ifHCOutOctets")


def summarize_utilization(
    reports: DataFrame, grid: EvaluationGrid, busy_threshold: float = 0.9
) -> DataFrame:
    """Return mean and peak utilization and the number of busy evaluations per interface.

    Utilization is throughput in bits per second divided by the interface speed.
    """
    samples = pivot_metrics(reports, ["ifSpeed"], counters=_TRAFFIC_METRICS)
    rate_cols = [counter_column(metric) for metric in _TRAFFIC_METRICS]
    inbound, outbound, speed = map(F.col, [*rate_cols, "ifSpeed"])
    utilization = F.when(
        ieee.greater(speed, 0), _BITS_PER_OCTET * (inbound + outbound) / speed
    )
    return (
        align_to_grid(
            samples, grid, as_rates=rate_cols, tasks=estimate_partition_count(reports)
        )
        .withColumn("load", utilization)
        .where(F.abs("load") < float("inf"))
        .groupBy("series_key")
        .agg(
            F.count("*").alias("evaluations"),
            F.avg("load").alias("mean_utilization"),
            F.max("load").alias("peak_utilization"),
            F.count_if(F.col("load") > busy_threshold).alias("busy_evaluations"),
        )
    )
