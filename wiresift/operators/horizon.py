"""Deduplicate documents by key, with a time-to-live (the horizon) that starts at each write."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.times import floor_to, to_micros
from wiresift.operators.documents import DOCUMENT_KEY, POSITION
from wiresift.relational import (
    Dimension,
    checkpoint,
    checkpoint_with_aggregates,
    enrich,
    first_per_key,
)

# Keys with more distinct arrival times than this are never collected into a single task.
HOT_KEY_THRESHOLD = 1000

_ARRIVAL_KEY = [*DOCUMENT_KEY, "at"]
_SLICE_MICROS = to_micros(timedelta(minutes=1))


def deduplicate_within_horizon(
    lines: DataFrame,
    last_writes: DataFrame,
    horizon: timedelta,
    hot_arrivals: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return the lines that arrive at least ``horizon`` after their key was last written.

    ``last_writes`` holds the ``received_at`` of each key's latest write. Dropped duplicates do not
    extend the horizon, so each write depends on the previous one. That dependency is resolved on
    timestamps alone; full lines are deduplicated by key and time, and checkpointed, only once.
    """
    arrival_micros = F.unix_micros("received_at")
    horizon_micros = to_micros(horizon)
    expiry_times = last_writes.select(
        *DOCUMENT_KEY, (arrival_micros + horizon_micros).alias("due")
    )
    eligible_lines = enrich(lines, expiry_times, DOCUMENT_KEY, "left").where(
        F.col("due").isNull() | (arrival_micros >= F.col("due"))
    )
    unique_lines = checkpoint(
        first_per_key(
            eligible_lines.withColumn("at", arrival_micros), _ARRIVAL_KEY, POSITION
        )
    )
    arrivals = unique_lines.select(*_ARRIVAL_KEY)
    arrival_counts = arrivals.groupBy(*DOCUMENT_KEY).count()
    hot_keys = Dimension(
        arrival_counts.where(F.col("count") > hot_arrivals).drop("count"), DOCUMENT_KEY
    )
    writes = _find_writes_sequentially(
        hot_keys.attach_to(arrivals, "left_anti"), horizon_micros
    )
    if not hot_keys.is_empty:
        writes = writes.unionByName(
            _find_writes_by_pointer_doubling(
                hot_keys.attach_to(arrivals), horizon_micros
            )
        )
    return unique_lines.join(writes, _ARRIVAL_KEY, "left_semi").select(*lines.columns)


def _find_writes_sequentially(arrivals: DataFrame, horizon_micros: int) -> DataFrame:
    def append_if_eligible(acc: Column, ts: Column) -> Column:
        return F.when(
            ts >= F.element_at(acc, -1) + horizon_micros, F.array_append(acc, ts)
        ).otherwise(acc)

    arrival_times = arrivals.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("at")).alias("times")
    )
    write_times = F.aggregate(
        "times", F.slice("times", 1, 1).cast("array<long>"), append_if_eligible
    )
    return arrival_times.select(*DOCUMENT_KEY, F.explode(write_times).alias("at"))


def _find_writes_by_pointer_doubling(
    arrivals: DataFrame, horizon_micros: int
) -> DataFrame:
    """Find write times, doubling the known writes and each pointer's stride on every iteration."""
    pointers = _find_next_writes(arrivals, horizon_micros)
    writes = arrivals.groupBy(*DOCUMENT_KEY).min("at")
    writes = writes.toDF(*_ARRIVAL_KEY)
    while True:
        pointers, totals = checkpoint_with_aggregates(pointers, jumps=F.count("*"))
        if not totals["jumps"]:
            return writes
        writes = checkpoint(
            writes.union(writes.join(pointers, _ARRIVAL_KEY).drop("at"))
        )
        next_pointers = pointers.toDF(*DOCUMENT_KEY, "to", "beyond")
        pointers = pointers.join(next_pointers, [*DOCUMENT_KEY, "to"]).selectExpr(
            *_ARRIVAL_KEY, "beyond AS to"
        )


def _find_next_writes(arrivals: DataFrame, horizon_micros: int) -> DataFrame:
    """Map each arrival to its key's first arrival (``to``) at least ``horizon_micros`` later.

    This is a forward as-of join, partitioned by time slice.
    """
    stacked_times = F.expr(
        f"stack(2, at, NULL, at, at + {horizon_micros}, at, NULL)"
    ).alias("time", "at", "offer")
    events = arrivals.select(*DOCUMENT_KEY, stacked_times)
    events = events.withColumn("slice", floor_to(F.col("time"), _SLICE_MICROS))
    slice_key = [*DOCUMENT_KEY, "slice"]
    key_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(F.desc("slice"))
    next_after_slice = F.min("first").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_arrivals = events.groupBy(*slice_key).agg(F.min("offer").alias("first"))
    joined = events.join(
        first_arrivals.select(*slice_key, next_after_slice.alias("after")), slice_key
    )
    next_in_slice = F.min("offer").over(
        Window.partitionBy(*slice_key).orderBy(F.desc("time"))
    )
    return joined.select(
        *_ARRIVAL_KEY, F.coalesce(next_in_slice, "after").alias("to")
    ).dropna()
