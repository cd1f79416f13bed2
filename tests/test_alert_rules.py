"""Tests for time series operators and alert rules on synthetic, irregularly spaced samples."""

import math
import random
from dataclasses import replace
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    at,
    read_data_files,
    save_tables,
    table,
    collect_sorted_tuples,
)
from wiresift.operators import series as operators
from wiresift.operators.alerts import EPISODE_COLUMNS, alert_episodes, annotate
from wiresift.operators.rules import CPU_UTILIZATION, STANDARD_RULES, standard_rules
from wiresift.operators.series import (
    EvaluationGrid,
    Matcher,
    deduplicate_reports,
    with_series_key,
)
from wiresift.plans.alerting import run_alert_rules
from wiresift.plans.series_store import export_text, merge_into_store, series_store
from wiresift.queries import alerts, alerts_sql, series, series_sql
from wiresift.streaming.alerts import AlertStream
from wiresift.streaming.replay import replay_batch

MINUTE = 60


def sample(seconds, value, instance="edge", metric="hrProcessorLoad", **overrides):
    defaults = dict(
        sample_seq=int(seconds), received_at=at(seconds), ts=at(seconds), kind="gauge"
    )
    return (
        dict(defaults, instance=instance, metric=metric, sample_value=value) | overrides
    )


def busy(first_minute, last_minute, instance):
    """Return per-minute CPU samples that exceed the threshold, then recover at ``last_minute``."""
    minutes = range(first_minute, last_minute + 1)
    return [
        sample(MINUTE * n, 95.0 if n < last_minute else 90.0, instance) for n in minutes
    ]


def reports(spark, rows):
    return with_series_key(table(spark, "metric_samples", rows))


@pytest.fixture(scope="module")
def irregular(spark, tmp_path_factory):
    """Write metrics sampled irregularly around an hour boundary, including edge-case values."""
    rng, rows = random.Random(5), []
    metrics = sorted({metric for rule in STANDARD_RULES for metric in rule.metrics})
    values = [0.0, 0.0, 1.0, 90.0, 95.0, 400.0, 7e3, -1.0, None, math.nan, math.inf]
    label_sets = [
        None,
        {"job": "snmp", "port": "1"},
        {"port": "1", "job": "snmp", "site": ""},
    ]
    for sample_seq in rng.sample(range(9000), 9000):
        seconds = 2700 + 15 * rng.randrange(120) + rng.choice([0, 0, 0.000001, 7.5])
        instance = rng.choice(["hub"] * 20 + ["edge", 'a"b'])
        overrides = dict(
            sample_seq=sample_seq,
            kind=rng.choice(["counter"] * 5 + ["gauge"]),
            labels=rng.choice([*label_sets, {"job": "snmp-wifi", "port": "2"}]),
            received_at=at(seconds + rng.choice([-900, 0, 1, 1, 600, 601])),
        )
        rows.append(
            sample(
                seconds, rng.choice(values), instance, rng.choice(metrics), **overrides
            )
        )
    data_dir = tmp_path_factory.mktemp("irregular")
    return str(data_dir), save_tables(spark, data_dir, metric_samples=rows + rows[:50])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (series.align_to_grid, series_sql.ALIGNED_POINTS),
        (series.combine_series, series_sql.COMBINED_POINTS),
        (series.count_changes, series_sql.STATUS_CHANGES),
        (series.instant_rate, series_sql.INSTANT_RATES),
        (series.interface_utilization_rates, series_sql.INTERFACE_UTILIZATION),
        (alerts.evaluate_alert_rules, alerts_sql.ALERT_EPISODES),
        (alerts.stream_alerts, alerts_sql.FINAL_STATE_CHANGES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_irregular_samples_match_sql(spark, irregular, query, sql):
    data_dir, connection = irregular
    assert_matches_sql(query(spark, data_dir).toArrow(), connection, sql)


def test_alert_fires_exactly_when_hold_duration_elapses(spark):
    sparse_rows = [sample(0, 99.0, "silent"), sample(5.5 * MINUTE, 99.0, "silent")]
    hold_met_rows = [*busy(0, 10, "met")[:-1], sample(10 * MINUTE + 1, 0.0, "met")]
    rows = [*busy(0, 10, "missed"), *hold_met_rows, *sparse_rows, *busy(5, 30, "open")]
    episodes_df = alert_episodes(
        reports(spark, rows), [CPU_UTILIZATION], EvaluationGrid(at(20 * MINUTE))
    )
    assert collect_sorted_tuples(
        episodes_df, "series_key", "active_since", "fired_at", "ended_at", "outcome"
    ) == [
        ('instance="met"', at(0), at(600), at(630), "resolved"),
        ('instance="missed"', at(0), None, at(600), "cancelled"),
        ('instance="open"', at(300), at(900), None, "firing"),
        ('instance="silent"', at(0), None, at(300), "cancelled"),
        ('instance="silent"', at(330), None, at(630), "cancelled"),
    ]


def test_incremental_runs_and_reruns_match_full_run(spark, tmp_path):
    rows = [
        *busy(-8, 20, "long"),
        *busy(-3, 0, "edge"),
        *busy(2, 4, "edge"),
        *busy(9, 40, "open"),
    ]
    samples_df = reports(spark, rows)
    path = f"{tmp_path}/history"
    rules = [CPU_UTILIZATION]
    other_rule = replace(CPU_UTILIZATION, name="Other", hold=timedelta(0))
    run_alert_rules(samples_df, path, end=at(1800), rules=[other_rule])
    for start, end in [
        (None, at(-10)),
        (at(-10), at(600)),
        (at(600), at(1800)),
        (at(0), at(700)),
    ]:
        history = run_alert_rules(samples_df, path, start, end, rules)
    expected_df = alert_episodes(
        samples_df, [other_rule, *rules], EvaluationGrid(at(1800))
    )
    assert collect_sorted_tuples(
        history.read(), *EPISODE_COLUMNS
    ) == collect_sorted_tuples(expected_df, *EPISODE_COLUMNS)


def test_reprocessing_with_late_samples_splits_and_merges_episodes(spark, tmp_path):
    def make_high_load(instance, last_minute=35):
        return [
            sample(MINUTE * n, 91 + n / 10, instance) for n in range(last_minute + 1)
        ]

    initial_rows = [
        *make_high_load("split"),
        *make_high_load("merged"),
        *make_high_load("cut"),
        sample(330, 0.0, "merged"),
    ]
    initial_rows += [
        sample(630, 0.0, "brief"),
        *make_high_load("at_end"),
        sample(630, 95.0, "at_end"),
    ]
    late_rows = [
        sample(330, 0.0, "split"),
        sample(330, 95.0, "merged", sample_seq=0),
        sample(300, 0.0, "cut", sample_seq=0),
        sample(590, 95.0, "brief"),
        sample(600, 0.0, "at_end", sample_seq=0),
    ]
    initial_df = reports(spark, initial_rows)
    updated_df = reports(spark, initial_rows + late_rows)
    for samples_df, start, end in [
        (initial_df, 0, 1800),
        (updated_df, 300, 600),
        (updated_df, 1800, 2100),
    ]:
        history = run_alert_rules(
            samples_df, f"{tmp_path}/h", at(start), at(end), [CPU_UTILIZATION]
        )
    expected_df = alert_episodes(
        updated_df, [CPU_UTILIZATION], EvaluationGrid(at(2100))
    )
    assert collect_sorted_tuples(
        history.read(), *EPISODE_COLUMNS
    ) == collect_sorted_tuples(expected_df, *EPISODE_COLUMNS)
    split_episode = ('instance="split"', at(360), at(960), "firing")
    assert split_episode in collect_sorted_tuples(
        history.read(), "series_key", "active_since", "fired_at", "outcome"
    )


def test_each_standard_rule_fires_just_beyond_its_threshold(spark):
    def make_samples(instance, job="snmp", **specs):
        """Yield samples every ten seconds. A tuple spec is a counter's (start, increment per sample)."""
        for metric, spec in specs.items():
            for n in range(70):
                value = spec[n % len(spec)] if isinstance(spec, list) else spec
                kind = "counter" if isinstance(spec, tuple) else "gauge"
                value = spec[0] + n * spec[1] if kind == "counter" else value
                yield sample(
                    10 * n,
                    float(value),
                    instance,
                    metric,
                    kind=kind,
                    labels={"job": job},
                )

    octets = dict(ifHCInOctets=500, ifHCOutOctets=500)
    wifi = dict(unifiVapRxPackets=(7, 100), unifiVapTxPackets=(7, 100))
    rows = [
        *make_samples(
            "over",
            **octets,
            ifSpeed=1000,
            ifInErrors=20,
            ifOutErrors=5,
            hrProcessorLoad=91,
        ),
        *make_samples(
            "over", ifInDiscards=5, ifOutDiscards=10, ifOperStatus=[1, 2], up=0, **wifi
        ),
        *make_samples("over", unifiVapRxDropped=(0, 20), unifiVapRxErrors=(0, 5)),
        *make_samples("over", unifiVapTxDropped=(0, 5), unifiVapTxErrors=(0, 5)),
        *make_samples(
            "at",
            **octets,
            ifSpeed=1112,
            ifInErrors=15,
            ifOutErrors=5,
            hrProcessorLoad=90,
        ),
        *make_samples(
            "at",
            ifInDiscards=5,
            ifOutDiscards=5,
            ifOperStatus=[1, 1, 1, 2, 2],
            up=1,
            **wifi,
        ),
        *make_samples("at", unifiVapRxDropped=(0, 10), unifiVapRxErrors=(0, 10)),
        *make_samples("at", unifiVapTxDropped=(0, 5), unifiVapTxErrors=(0, 0)),
        *make_samples("other", job="node", up=0),
    ]
    episodes_df = alert_episodes(
        reports(spark, rows), STANDARD_RULES, EvaluationGrid(at(660))
    )
    episodes_df = annotate(episodes_df, STANDARD_RULES)
    assert collect_sorted_tuples(
        episodes_df, "alertname", "active_since", "fired_at", "last_value", "summary"
    ) == [
        ("CPUUtilizationHigh", at(0), at(600), 91, "High CPU Utilization"),
        ("DroppedPacketsHigh", at(0), at(300), 0.02, "High Dropped Packets"),
        ("InterfaceFlapping", at(60), at(180), 11, "Interface Flapping Detected"),
        ("InterfaceUtilizationHigh", at(0), at(300), 1, "High Interface Utilization"),
        ("PacketErrorsHigh", at(0), at(300), 0.025, "High Packet Errors"),
        ("SNMPDeviceDown", at(0), at(600), 0, "SNMP Device over is Down"),
        ("SNMPDown", at(0), at(300), 0, "SNMP device down."),
        ("SNMPUbiquitiRxErrorRate", at(30), at(330), 0.25, "High input error rate."),
        ("SNMPUbiquitiTxErrorRate", at(30), at(330), 0.1, "High output error rate."),
    ]


def test_series_select_filter_union_and_sum_return_expected_values(spark):
    values_by_series = {
        ("in", "a", "1"): 2,
        ("in", "a", "2"): 5,
        ("out", "a", "2"): 7,
        ("out", "b", "1"): 9,
    }
    rows = [
        sample(0, float(value), host, metric, labels={'o"dd': "x", "port": port})
        for (metric, host, port), value in values_by_series.items()
    ]
    samples_df = reports(spark, rows)
    points_df = operators.align_to_grid(
        operators.pivot_metrics(samples_df, ["in", "out"]), EvaluationGrid(at(0))
    )

    selectors = {
        "second": ("in", [Matcher("port", "=~", "2|3"), Matcher("site", "=", "")])
    }
    assert collect_sorted_tuples(
        operators.select_series(samples_df, selectors), "sample_value"
    ) == [(5.0,)]
    filtered_df = operators.filter_series(points_df, {"high": ("in", ">", 2)})
    assert collect_sorted_tuples(filtered_df, "high") == [(5.0,), (None,), (None,)]
    union_df = operators.union_series(points_df, "in", "out")
    assert collect_sorted_tuples(union_df, "side", "sample_value") == [
        ("in", 2.0),
        ("in", 5.0),
        ("out", 9.0),
    ]
    assert collect_sorted_tuples(
        operators.sum_series(points_df, ["port"]), "series_key", "in", "out"
    ) == [
        ('port="1"', 2.0, 9.0),
        ('port="2"', 5.0, 7.0),
    ]
    assert (7.0,) in collect_sorted_tuples(
        operators.sum_series(points_df, ["instance"]), "in"
    )


def test_standard_rules_rejects_unknown_names():
    assert standard_rules(["CPUUtilizationHigh"]) == [CPU_UTILIZATION]
    with pytest.raises(ValueError, match="unknown rules"):
        standard_rules(["DiskFull"])


def test_stream_tracks_hold_duration_counts_late_samples_and_evicts_state(
    spark, tmp_path
):
    cpu_samples = busy(0, 15, "edge")
    late_sample = sample(4 * MINUTE + 1, 0.0, received_at=at(14 * MINUTE + 2))
    expected_changes = [(at(0), "pending"), (at(600), "firing"), (at(900), "resolved")]
    batches = [
        (cpu_samples[:13], 1),
        ([*cpu_samples[13:], late_sample, sample(3600, 1.0, "calm")], 3),
    ]
    for rows, n_final_changes in batches:
        job = AlertStream(spark, str(tmp_path), [CPU_UTILIZATION])
        replay_batch(
            table(spark, "metric_samples", rows), f"{tmp_path}/inbox", job.writer
        )
        job.process(table(spark, "metric_samples", rows), job.facts["batch_id"])
        assert (
            collect_sorted_tuples(job.changes.read(), "change_ts", "state")
            == expected_changes[:n_final_changes]
        )
    assert job.facts["late_samples"] == 1
    assert job.held(job.open_episodes).isEmpty()
    assert collect_sorted_tuples(job.held(job.recent_samples), "series_key") == [
        ('instance="calm"',)
    ]


def test_store_keeps_first_reports_regardless_of_load_order(spark, tmp_path):
    early_rows = [
        sample(0, None, sample_seq=1),
        sample(0, 2.0, sample_seq=2),
        sample(3600, 5.0),
    ]
    late_rows = [sample(0, 3.0, sample_seq=3, labels={"site": ""}), sample(30, 4.0)]
    for batch in (late_rows, early_rows, late_rows):
        merge_into_store(reports(spark, batch), f"{tmp_path}/store")
    stored_df = series_store(spark, f"{tmp_path}/store").read()
    assert collect_sorted_tuples(stored_df, "ts", "sample_value") == [
        (at(0), 2.0),
        (at(30), 4.0),
        (at(3600), 5.0),
    ]


def test_text_export_overwrites_previous_export(spark, tmp_path):
    edge_case_sample = sample(0.0019, -math.inf, metric="temp", labels={"note": 'a"\n'})
    for rows in ([sample(0, 1.0)], [edge_case_sample]):
        export_text(deduplicate_reports(reports(spark, rows)), f"{tmp_path}/text")
    expected_line = b'temp{instance="edge",note="a\\"\\n"} -Inf 1735689600001\n'
    assert b"".join(read_data_files(tmp_path / "text").values()) == expected_line
