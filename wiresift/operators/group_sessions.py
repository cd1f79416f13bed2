"""Sessionize notification groups. All timestamps are microseconds since the epoch.

A session's ticks depend on its opening time, which depends on the previous session. To minimize
this sequential step, each group's spans are first merged in parallel within ten-second buckets.
The buckets are then split into segments at idle gaps long enough to guarantee that the group
closed. Each segment is scanned independently, using binary search to advance between ticks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.times import floor_to
from wiresift.relational import checkpoint

_TIME_BUCKET_MICROS = 10_000_000
_SESSIONS_PER_BATCH = 10_000


def find_sessions(
    spans: DataFrame, group_cols: Sequence[str], wait: int, interval: int
) -> DataFrame:
    """Return ``(*group_cols, opened_at, closed_at)`` sessions for ``[start, stop)`` alert spans."""
    segment_cols = [*group_cols, "piece"]

    def sessionize_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (
            row for batch in batches for row in batch.itertuples(index=False, name=None)
        )
        sessions = (
            (*key[:-1], *session)
            for key, segment_rows in groupby(
                rows, key=lambda row: row[: len(segment_cols)]
            )
            for session in _sessions((row[-2:] for row in segment_rows), wait, interval)
        )
        yield from map(pd.DataFrame, batched(sessions, _SESSIONS_PER_BATCH))

    buckets = split_on_idle_gaps(spans, group_cols, max(wait, interval))
    sorted_buckets = buckets.repartition(*segment_cols).sortWithinPartitions(
        *segment_cols, "cell"
    )
    schema = (
        ", ".join(f"{name} string" for name in group_cols)
        + ", opened_at long, closed_at long"
    )
    return sorted_buckets.select(*segment_cols, "starts", "stops").mapInPandas(
        sessionize_partition, schema
    )


def split_on_idle_gaps(
    spans: DataFrame, group_cols: Sequence[str], gap: int
) -> DataFrame:
    """Return the ``starts`` and ``stops`` of merged spans per group and time bucket (``cell``).

    The segment ID (``piece``) increments after each idle period longer than ``gap``.
    """
    buckets = checkpoint(_merge_spans_by_bucket(spans, group_cols))
    group_window = Window.partitionBy(*group_cols).orderBy("cell")
    prev_max_stop = F.max("stop").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_flags = buckets.select(
        *group_cols, "cell", (F.col("start") - prev_max_stop > gap).alias("cut")
    )
    segments = gap_flags.select(
        *group_cols, "cell", F.count_if("cut").over(group_window).alias("piece")
    )
    return buckets.join(segments, [*group_cols, "cell"])


def _merge_spans_by_bucket(spans: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    start = F.col("start")
    prev_max_stop = F.col("reach")
    bucket_window = Window.partitionBy(*group_cols, "cell").orderBy("start")
    starts = F.collect_list(
        F.when(prev_max_stop.isNull() | (start > prev_max_stop), start)
    )
    stops = F.array_append(
        F.collect_list(F.when(start > prev_max_stop, prev_max_stop)), F.max("stop")
    )
    return (
        spans.groupBy(*group_cols, "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("cell", floor_to(start, _TIME_BUCKET_MICROS))
        .withColumn(
            "reach",
            F.max("stop").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy(*group_cols, "cell")
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.sort_array(starts).alias("starts"),
            F.sort_array(stops).alias("stops"),
        )
    )


def _sessions(
    buckets: Iterable[tuple], wait: int, interval: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(opened_at, closed_at)`` from one segment's ordered ``(starts, stops)`` buckets."""
    opened_at = idle_tick = None
    for starts, stops in buckets:
        index = 0
        while index < len(starts):
            start, stop = starts[index], stops[index]
            if opened_at is None or idle_tick < start:
                if opened_at is not None:
                    yield opened_at, idle_tick
                opened_at, idle_tick = start, start + wait
            if idle_tick < stop:
                idle_tick = stop + (idle_tick - stop) % interval
            # Skip spans that end at or before idle_tick, since they cannot extend the session.
            index = bisect_right(stops, idle_tick, index + 1)
    yield opened_at, idle_tick
