"""Time-series operators.

*Reports* have ``metric, series_key, ts, kind, sample_value, sample_seq`` and may contain
duplicates. Deduplicating them to the first report produces *samples*, in one of two formats:

- Long: `deduplicate_reports` returns one row per ``metric`` and suits any number of metrics.
- Wide: `pivot_metrics` returns one column per named metric. A device's metrics share labels and
  timestamps, so this shuffles several times fewer rows, and metrics can be combined without a join.

The operators accept either format and treat every double column as a value column. Aligning samples
to a grid of evaluation times produces *points*, which have ``eval_ts`` and its hourly bucket,
``slice``. Samples are partitioned by series and slice, and those near the end of a slice are
replicated into the next, so no task has to sort more than an hour of any series. ``tasks``, from
`estimate_partition_count`, sets the partition count of that shuffle and defaults to the session's.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.functions import ieee
from wiresift.functions.columns import all_of
from wiresift.functions.labels import keep_labels, label_value, with_label_key
from wiresift.functions.text import non_finite_text
from wiresift.functions.times import (
    HOUR,
    ceil_to,
    floor_to,
    from_micros,
    in_range,
    to_micros,
)
from wiresift.relational import estimate_partition_count

STEP = timedelta(seconds=30)
LOOKBACK = timedelta(minutes=5)

SAMPLE_COLUMNS = ("metric", "series_key", "ts", "kind", "sample_value", "sample_seq")

_SLICE_MICROS = to_micros(HOUR)


@dataclass(frozen=True)
class EvaluationGrid:
    """Evaluation times from ``start`` to ``end``, at multiples of ``step`` since the epoch."""

    end: datetime
    start: datetime | None = None
    step: timedelta = STEP

    @property
    def first(self) -> datetime | None:
        """The first evaluation time, or None if ``start`` is not set."""
        return self.start and self.start + (from_micros(0) - self.start) % self.step

    @property
    def last(self) -> datetime:
        """The last evaluation time."""
        return self.end - (self.end - from_micros(0)) % self.step

    def can_see(self, ts: Column, window: timedelta) -> Column:
        """Check whether ``ts`` is in the grid's range, extended by the lookback ``window``."""
        return in_range(
            ts, self.start and self.start - window, self.end + timedelta.resolution
        )

    def times_in(self, since: Column, until: Column) -> Column:
        """Return the evaluation times in ``[since, until)``, all in microseconds; null if none."""
        if self.start:
            since = F.greatest(since, F.lit(to_micros(self.start)))
        first = ceil_to(since, to_micros(self.step))
        last = F.least(until - 1, F.lit(to_micros(self.end)))
        return F.when(
            first <= last, F.sequence(first, last, F.lit(to_micros(self.step)))
        )


@dataclass(frozen=True)
class Matcher:
    """A label matcher: ``=``, ``!=``, or a fully anchored regex with ``=~`` or ``!~``.

    A missing label is treated as the empty string.
    """

    label: str
    op: str
    value: str

    def test(self, series_key: Column) -> Column:
        """Check whether the series satisfies this matcher."""
        actual = label_value(series_key, self.label)
        if self.op in ("=", "!="):
            is_match = actual == self.value
        elif self.op in ("=~", "!~"):
            is_match = actual.rlike(rf"(?s)\A(?:{self.value})\z")
        else:
            raise ValueError(f"unknown label operator {self.op!r}")
        return ~is_match if self.op.startswith("!") else is_match


def matches_all(matchers: Sequence[Matcher]) -> Column:
    """Check whether a row's series satisfies every matcher."""
    return all_of(matcher.test(F.col("series_key")) for matcher in matchers)


def with_series_key(reports: DataFrame) -> DataFrame:
    """Replace the ``labels`` and ``instance`` columns with a ``series_key`` built from them."""
    return with_label_key(reports, "series_key", "instance").drop("labels", "instance")


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the first report with a non-null value for each metric, label set and timestamp.

    Reports are counted and repartitioned first. A partial aggregation before the shuffle would hold
    every sample of an input split in memory, about twenty times the split's size on disk.
    """
    key_columns = ["ts", "series_key", "metric"]
    return (
        reports.where("sample_value IS NOT NULL")
        .repartition(estimate_partition_count(reports), *key_columns)
        .groupBy(*key_columns)
        .agg(
            F.min_by("kind", "sample_seq").alias("kind"),
            F.min_by("sample_value", "sample_seq").alias("sample_value"),
            F.min("sample_seq").alias("sample_seq"),
            # Selecting this instead of the string kind allows hash rather than sort aggregation.
            F.min_by(F.col("kind") == "counter", "sample_seq").alias("is_counter"),
        )
    )


def pivot_metrics(
    reports: DataFrame, metrics: Collection[str] = (), counters: Collection[str] = ()
) -> DataFrame:
    """Pivot to one row per label set and timestamp, keeping each metric's first reported value.

    Columns for ``counters`` are null unless that report's kind is counter; see `counter_column`.
    """
    counter_value = F.expr("if(kind = 'counter', sample_value, NULL)")
    sources = {metric: (metric, "sample_value") for metric in sorted(metrics)}
    sources |= {
        counter_column(metric): (metric, counter_value) for metric in sorted(counters)
    }
    metric_column = F.col("metric")
    ingestion_order = F.col("sample_seq")
    agg_exprs = [
        F.min_by(value, F.when(metric_column == metric, ingestion_order)).alias(name)
        for name, (metric, value) in sources.items()
    ]
    filtered = reports.where(metric_column.isin(*metrics, *counters))
    return (
        filtered.where("sample_value IS NOT NULL")
        .groupBy("series_key", "ts")
        .agg(*agg_exprs)
    )


def counter_column(metric: str) -> str:
    """Return the column name that `pivot_metrics` uses for a metric in ``counters``."""
    return f"{metric}:counter"


def unpivot_metrics(
    points: DataFrame, name_column: str, value_column: str
) -> DataFrame:
    """Unpivot wide-format points to one row per non-null value, with its source column name."""
    unpivoted = points.unpivot(
        _point_key_columns(points), _value_columns(points), name_column, value_column
    )
    return unpivoted.where(F.isnotnull(value_column))


def select_series(
    samples: DataFrame, selectors: Mapping[str, tuple[str, Sequence[Matcher]]]
) -> DataFrame:
    """Emit each sample once per named ``(metric, matchers)`` selector it matches, in one pass."""
    selector_exprs = [
        F.when((F.col("metric") == metric) & matches_all(matchers), name)
        for name, (metric, matchers) in selectors.items()
    ]
    filtered = samples.where(
        F.col("metric").isin([metric for metric, _ in selectors.values()])
    )
    return filtered.withColumn(
        "selector", F.explode(F.array_compact(F.array(*selector_exprs)))
    )


def align_to_grid(
    samples: DataFrame,
    grid: EvaluationGrid,
    window: timedelta = LOOKBACK,
    as_rates: Collection[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Return each series' latest value in ``(t - window, t]`` for every evaluation time ``t``.

    This has as-of join semantics without a join: each sample is exploded over the evaluation times
    until it is superseded or becomes stale. ``sample_ts`` is the timestamp of a point's latest
    sample. Columns in ``as_rates`` are converted to rates, as in `instant_rate`.
    """
    value_columns = _value_columns(samples)
    window_micros = to_micros(window)
    sliced = _explode_to_slices(samples, grid, window, tasks)
    filled = _forward_fill_readings(
        sliced, {_quote_identifier(name) for name in as_rates}
    )
    expiries_sql = ", ".join(
        f"since_{i} + {window_micros}" for i in range(len(value_columns))
    )
    points = _explode_to_eval_times(
        filled, grid, until=F.expr(f"least(next_at, greatest(at, {expiries_sql}))")
    )
    return points.selectExpr(
        *_point_key_columns(samples),
        "timestamp_micros(at) AS sample_ts",
        *(
            f"if(since_{i} > eval_at - {window_micros}, reading_{i}, NULL) AS {column}"
            for i, column in enumerate(value_columns)
        ),
    )


def instant_rate(
    counters: DataFrame,
    grid: EvaluationGrid,
    window: timedelta = LOOKBACK,
    tasks: int | None = None,
) -> DataFrame:
    """Compute each series' per-second rate from its last two samples, if both are in ``window``.

    A decrease is treated as a counter reset.
    """
    return align_to_grid(counters, grid, window, as_rates=counters.columns, tasks=tasks)


def count_changes(
    samples: DataFrame,
    grid: EvaluationGrid,
    window: timedelta,
    tasks: int | None = None,
) -> DataFrame:
    """Count each series' value changes between consecutive samples that are both in ``window``.

    The count is the point's value; the ``samples`` column counts the timestamps in the window.
    """
    window_spec = _series_window_sql(_series_key_columns(samples))
    window_micros = to_micros(window)
    change_starts, count_exprs = {}, []
    for i, column in enumerate(_value_columns(samples)):
        prev_value, prev_time = _previous_sample_sql(column, window_spec)
        change_starts[f"since_{i}"] = F.expr(
            f"if({column} != {prev_value}, {prev_time}, NULL)"
        )
        change_count = f"double(count_if(since_{i} > eval_at - {window_micros}))"
        count_exprs.append(
            F.expr(f"if(count({column}) > 0, {change_count}, NULL) AS {column}")
        )
    sliced = _explode_to_slices(samples, grid, window, tasks).withColumns(change_starts)
    points = _explode_to_eval_times(sliced, grid, until=F.col("at") + window_micros)
    return points.groupBy(*_point_key_columns(samples)).agg(
        *count_exprs, F.count("*").alias("samples")
    )


def combine_series(
    points: DataFrame, operations: Mapping[str, tuple[str, str, str]]
) -> DataFrame:
    """Compute one column per named ``(left, operator, right)`` operation on wide-format points."""
    results = [
        ieee.ARITHMETIC[op](F.col(left), F.col(right)).alias(name)
        for name, (left, op, right) in operations.items()
    ]
    return points.select(*_point_key_columns(points), *results)


def filter_series(
    points: DataFrame, comparisons: Mapping[str, tuple[str, str, float]]
) -> DataFrame:
    """Return one column per named ``(column, comparison, threshold)``, nulling values that fail."""
    results = [
        F.when(ieee.COMPARISONS[op](F.col(column), threshold), F.col(column)).alias(
            name
        )
        for name, (column, op, threshold) in comparisons.items()
    ]
    return points.select(*_point_key_columns(points), *results)


def union_series(points: DataFrame, left: str, right: str) -> DataFrame:
    """Coalesce columns ``left`` and ``right``, recording the source column's name in ``side``."""
    coalesced = points.select(
        *_point_key_columns(points),
        F.nvl2(left, F.lit(left), F.lit(right)).alias("side"),
        F.coalesce(left, right).alias("sample_value"),
    )
    return coalesced.where("sample_value IS NOT NULL")


def sum_series(
    points: DataFrame,
    by: Sequence[str],
    matchers: Sequence[Matcher] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Sum values grouped by time and the ``by`` labels; ``series_count`` counts the series summed.

    Series that fail ``matchers`` do not contribute. Partial sums compress so well that Spark
    coalesces them into as few as one partition per core. If ``tasks`` is higher, the input is
    repartitioned to that count by labels and time, which also spreads out a large device's rows.
    """
    series_key = F.col("series_key")
    # A filter on the matchers would be pushed down to the scan and compute every key twice.
    terms = points.withColumns(
        {"series_key": keep_labels(series_key, by), "term": matches_all(matchers)}
    )
    if tasks and tasks > points.sparkSession.sparkContext.defaultParallelism:
        terms = terms.repartition(tasks, *_point_key_columns(points))
    sum_exprs = [
        F.expr(f"sum({column}) FILTER (WHERE term) AS {column}")
        for column in _value_columns(points)
    ]
    return terms.groupBy(*_point_key_columns(points)).agg(
        *sum_exprs, F.count_if("term").alias("series_count")
    )


def exposition_lines(samples: DataFrame) -> DataFrame:
    """Add ``series_text`` and the exposition ``line``: series, value and epoch milliseconds."""
    value = F.col("sample_value")
    formatted_value = F.coalesce(non_finite_text(value), value.cast("string"))
    return samples.withColumn(
        "series_text", F.concat("metric", F.lit("{"), "series_key", F.lit("}"))
    ).withColumn(
        "line", F.concat_ws(" ", "series_text", formatted_value, F.unix_millis("ts"))
    )


def _series_key_columns(df: DataFrame) -> list[str]:
    return ["metric", "series_key"] if "metric" in df.columns else ["series_key"]


def _point_key_columns(df: DataFrame) -> list[str]:
    return [*_series_key_columns(df), "slice", "eval_ts"]


def _value_columns(df: DataFrame) -> list[str]:
    return [
        _quote_identifier(name)
        for name, data_type in df.dtypes
        if data_type == "double"
    ]


def _quote_identifier(name: str) -> str:
    return f"`{name}`"


def _explode_to_slices(
    samples: DataFrame, grid: EvaluationGrid, window: timedelta, tasks: int | None
) -> DataFrame:
    """Replicate each sample into every slice it can affect; ``at`` is its time in microseconds."""
    key_columns = _series_key_columns(samples)
    ts_micros = F.unix_micros("ts")
    slices = F.sequence(
        floor_to(ts_micros, _SLICE_MICROS),
        ts_micros + (to_micros(window) - 1),
        F.lit(_SLICE_MICROS),
    )
    repartition_args = (
        [tasks, *key_columns, "slice"] if tasks else [*key_columns, "slice"]
    )
    return (
        samples.where(grid.can_see(F.col("ts"), window))
        .select(
            *key_columns,
            *_value_columns(samples),
            ts_micros.alias("at"),
            F.explode(slices).alias("slice"),
        )
        .repartition(*repartition_args)
        .withColumn("series_hash", F.xxhash64(*key_columns, "slice"))
    )


def _forward_fill_readings(sliced: DataFrame, as_rates: Collection[str]) -> DataFrame:
    """Forward-fill the i-th value or rate as ``reading_i``, with the time of its oldest source
    sample as ``since_i``. Also add the next row's time as ``next_at``."""
    value_columns = _value_columns(sliced)
    window_spec = _series_window_sql(_series_key_columns(sliced))
    reading_exprs = {}
    for i, column in enumerate(value_columns):
        reading, since = (
            _rate_sql(column, window_spec) if column in as_rates else (column, "at")
        )
        reading_exprs[f"reading_{i}"] = F.expr(reading)
        reading_exprs[f"since_{i}"] = F.expr(f"nvl2({column}, {since}, NULL)")
    df = sliced.withColumns(
        {"next_at": F.expr(f"lead(at) OVER ({window_spec})"), **reading_exprs}
    )
    if len(value_columns) == 1:
        return df
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    return df.withColumns(
        {name: F.expr(f"last({name}, true) {running_window}") for name in reading_exprs}
    )


def _rate_sql(column: str, window_spec: str) -> tuple[str, str]:
    """Build SQL for a counter's per-second rate since its previous sample and that sample's time."""
    prev_value, prev_time = _previous_sample_sql(column, window_spec)
    increase = f"if({prev_value} > {column} AND NOT isnan({prev_value}), {column}, {column} - {prev_value})"
    return f"{increase} / ((at - {prev_time}) / 1e6)", prev_time


def _series_window_sql(key_columns: Sequence[str]) -> str:
    # Series keys share long prefixes; sorting on a hash first avoids most string comparisons.
    return f"PARTITION BY series_hash, {', '.join(key_columns)}, slice ORDER BY at"


def _previous_sample_sql(column: str, window_spec: str) -> tuple[str, str]:
    """Build SQL for the value and time of the series' previous non-null sample in ``column``."""
    over_clause = f"IGNORE NULLS OVER ({window_spec})"
    return (
        f"lag({column}) {over_clause}",
        f"lag(nvl2({column}, at, NULL)) {over_clause}",
    )


def _explode_to_eval_times(
    df: DataFrame, grid: EvaluationGrid, until: Column
) -> DataFrame:
    """Explode each sample to one row per evaluation time in ``[at, until)`` within its slice."""
    eval_times = grid.times_in(
        F.greatest("at", "slice"), F.least(until, F.col("slice") + _SLICE_MICROS)
    )
    points = df.withColumn("eval_at", F.explode(eval_times))
    return points.withColumn("eval_ts", F.timestamp_micros("eval_at"))
