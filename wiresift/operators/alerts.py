"""Evaluate alert rules over metric samples and group the results into episodes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when
from wiresift.functions.labels import fill_template
from wiresift.functions.times import ceil_to, to_micros
from wiresift.operators.rules import Rule
from wiresift.operators.series import (
    EvaluationGrid,
    matches_all,
    unpivot_metrics,
    pivot_metrics,
    sum_series,
)
from wiresift.relational import checkpoint, estimate_partition_count, union_all

ALERT_KEY = ("alertname", "series_key")
EPISODE_KEY = (*ALERT_KEY, "active_since")
EPISODE_COLUMNS = (
    *EPISODE_KEY,
    "severity",
    "fired_at",
    "ended_at",
    "outcome",
    "last_value",
)

_RUN_COLUMNS = (*EPISODE_KEY, "last_eval_ts", "last_value")


def active_alerts(
    reports: DataFrame, rules: Sequence[Rule], grid: EvaluationGrid
) -> DataFrame:
    """Return each true evaluation with its ``state`` and the start of its consecutive run.

    An alert is ``pending`` until the run has lasted its rule's hold time, and then ``firing``. It
    has at most one row per evaluation time, regardless of the number of underlying samples.
    """
    window = Window.partitionBy(*ALERT_KEY).orderBy("eval_ts")
    eval_micros = F.unix_micros("eval_ts")
    is_consecutive = F.equal_null(
        F.lag(eval_micros).over(window), eval_micros - to_micros(grid.step)
    )
    fired = F.col("eval_ts") >= _firing_time(rules, grid)
    return (
        union_all(_evaluate_rules(reports, rules, grid))
        .withColumn("run_start", F.when(~is_consecutive, F.col("eval_ts")))
        .withColumn("active_since", F.max("run_start").over(window))
        .select(
            "series_key",
            "eval_ts",
            "alertname",
            _case_by_rule(rules, lambda rule: rule.severity).alias("severity"),
            "active_since",
            F.when(fired, "firing").otherwise("pending").alias("state"),
            "alert_value",
        )
    )


def alert_episodes(
    reports: DataFrame,
    rules: Sequence[Rule],
    grid: EvaluationGrid,
    existing_runs: DataFrame | None = None,
    evaluated_until: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Return one row per run of consecutive true evaluations, with its firing and end times.

    ``existing_runs`` holds runs from before and after the grid; see `get_runs_outside_grid`. They
    are merged with adjacent new runs, so an episode keeps its start and its hold time. A run is
    open if it reaches the grid's end or its rule's ``evaluated_until`` time, whichever is later.
    Runs are pre-aggregated within each slice, so a long-running alert shuffles one row per hour
    rather than one per evaluation.
    """
    partial_runs = (
        [] if existing_runs is None else [existing_runs.select(*_RUN_COLUMNS)]
    )
    for matches in _evaluate_rules(reports, rules, grid):
        run_bounds = dict.fromkeys(["active_since", "last_eval_ts"], F.col("eval_ts"))
        single_eval_runs = matches.withColumns(
            run_bounds | {"last_value": F.col("alert_value")}
        )
        partial_runs.append(_merge_adjacent_runs(single_eval_runs, grid, "slice"))
    runs = _merge_adjacent_runs(union_all(partial_runs), grid)

    firing_time = _firing_time(rules, grid)
    next_eval_ts = F.timestamp_micros(
        F.unix_micros("last_eval_ts") + to_micros(grid.step)
    )
    watermarks = evaluated_until or {}
    eval_end = _case_by_rule(
        rules, lambda rule: max(grid.end, watermarks.get(rule.name, grid.end))
    )
    fired = firing_time <= F.col("last_eval_ts")
    ended = next_eval_ts <= eval_end
    outcomes = [(ended & fired, "resolved"), (ended, "cancelled"), (fired, "firing")]
    return runs.withColumns(
        {
            "severity": _case_by_rule(rules, lambda rule: rule.severity),
            "fired_at": F.when(fired, firing_time),
            "ended_at": F.when(ended, next_eval_ts),
            "outcome": case_when(outcomes, default="pending"),
        }
    ).select(*EPISODE_COLUMNS, "last_eval_ts")


def get_runs_outside_grid(
    episodes: DataFrame, grid: EvaluationGrid, reports: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the parts of stored ``episodes`` before and after ``grid`` as runs.

    For a run truncated at the grid's start, the last value is recomputed from ``reports``.
    """
    next_eval_ts = grid.last + grid.step
    runs_after = episodes.where(F.col("last_eval_ts") >= next_eval_ts).withColumn(
        "active_since", F.greatest("active_since", F.lit(next_eval_ts))
    )
    if grid.first is None:
        return runs_after
    prev_eval_ts = grid.first - grid.step
    runs_before = episodes.where(F.col("active_since") <= prev_eval_ts)
    is_truncated = F.col("last_eval_ts") > prev_eval_ts
    if not runs_before.where(is_truncated).isEmpty():
        matches = union_all(
            _evaluate_rules(
                reports, rules, EvaluationGrid(prev_eval_ts, prev_eval_ts, grid.step)
            )
        )
        last_value = F.coalesce(
            F.when(is_truncated, F.col("alert_value")), "last_value"
        )
        runs_before = runs_before.join(matches, list(ALERT_KEY), "left").withColumns(
            {
                "last_value": last_value,
                "last_eval_ts": F.least("last_eval_ts", F.lit(prev_eval_ts)),
            }
        )
    return runs_after.unionByName(runs_before.select(*runs_after.columns))


def extract_state_transitions(episodes: DataFrame) -> DataFrame:
    """Return one row per episode state transition: pending, firing, and resolved or cancelled."""
    transitions = F.expr(
        "stack(3, active_since, 'pending', fired_at, 'firing', ended_at, outcome)"
    ).alias("change_ts", "state")
    unpivoted = episodes.select(*ALERT_KEY, transitions, "active_since", "severity")
    return unpivoted.where(F.col("change_ts").isNotNull())


def annotate(alerts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``summary`` and ``description`` by rendering rule templates with each alert's labels."""
    labels = F.col("series_key")
    return alerts.withColumns(
        {
            "summary": _case_by_rule(
                rules, lambda rule: fill_template(rule.summary, labels)
            ),
            "description": _case_by_rule(
                rules, lambda rule: fill_template(rule.description, labels)
            ),
        }
    )


def _evaluate_rules(
    reports: DataFrame, rules: Sequence[Rule], grid: EvaluationGrid
) -> Iterator[DataFrame]:
    """Yield DataFrames of true evaluations, with ``alertname`` and ``alert_value``.

    The reports are pivoted once. Rules that read them in the same way then share one DataFrame.
    """
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("expected one or more rules with distinct names")
    rule_groups = defaultdict(list)
    for rule in rules:
        # Summing drops labels, so label matchers must be applied before the aggregation.
        sum_matchers = () if rule.sum_by is None else rule.matchers
        rule_groups[rule.reading, rule.window, rule.sum_by, sum_matchers].append(rule)
    reports_in_range = reports.where(
        grid.can_see(F.col("ts"), max(rule.window for rule in rules))
    )
    samples = pivot_metrics(
        reports_in_range,
        metrics={
            name for rule in rules if not rule.reads_counters for name in rule.metrics
        },
        counters={
            name for rule in rules if rule.reads_counters for name in rule.metrics
        },
    )
    if len(rule_groups) > 1:
        samples = checkpoint(samples)

    for (read_fn, window, sum_by, sum_matchers), group in rule_groups.items():
        columns = sorted({column for rule in group for column in rule.columns})
        group_samples = samples.where(F.isnotnull(F.coalesce(*columns)))
        points = read_fn(
            group_samples.select("series_key", "ts", *columns), grid, window
        )
        if sum_by is not None:
            # Counting samples that are not checkpointed would recompute the pivot.
            num_partitions = estimate_partition_count(
                group_samples if len(rule_groups) > 1 else reports_in_range
            )
            points = sum_series(points, sum_by, sum_matchers, num_partitions)
        values = points.select(
            "series_key", "slice", "eval_ts", *map(_alert_value, group)
        )
        if sum_by is None:
            values = values.withColumns(
                {r.name: _apply_label_matchers(r) for r in group if r.matchers}
            )
        yield unpivot_metrics(values, "alertname", "alert_value")


def _alert_value(rule: Rule) -> Column:
    return rule.condition(*map(F.col, rule.columns)).cast("double").alias(rule.name)


def _apply_label_matchers(rule: Rule) -> Column:
    """Apply label matchers only where the numeric condition holds, as they are more expensive."""
    value = F.col(f"`{rule.name}`")
    return F.when(value.isNotNull() & matches_all(rule.matchers), value)


def _merge_adjacent_runs(
    runs: DataFrame, grid: EvaluationGrid, *extra_keys: str
) -> DataFrame:
    """Merge each alert's contiguous runs (gaps and islands).

    End time minus cumulative duration is constant across contiguous runs, so it is the group key.
    """
    keys = [*ALERT_KEY, *extra_keys]
    end = F.unix_micros("last_eval_ts")
    duration = end - F.unix_micros("active_since") + to_micros(grid.step)
    cumulative_window = Window.partitionBy(*keys).orderBy("last_eval_ts")
    return (
        runs.withColumn("run", end - F.sum(duration).over(cumulative_window))
        .groupBy(*keys, "run")
        .agg(
            F.min("active_since").alias("active_since"),
            F.max("last_eval_ts").alias("last_eval_ts"),
            F.max_by("last_value", "last_eval_ts").alias("last_value"),
        )
        .select(*_RUN_COLUMNS)
    )


def _firing_time(rules: Sequence[Rule], grid: EvaluationGrid) -> Column:
    hold = _case_by_rule(rules, lambda rule: to_micros(rule.hold))
    return F.timestamp_micros(
        ceil_to(F.unix_micros("active_since") + hold, to_micros(grid.step))
    )


def _case_by_rule(rules: Sequence[Rule], get_value: Callable[[Rule], Any]) -> Column:
    return case_when(
        (F.col("alertname") == rule.name, get_value(rule)) for rule in rules
    )
