"""Scalability tests covering physical plans, data skew and shared storage."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, save_tables, collect_sorted_tuples
from wiresift.operators import features, normalize, rules, series
from wiresift.operators.alerts import active_alerts
from wiresift.queries import alerts, snmp
from wiresift.queries import series as series_queries
from wiresift.relational import (
    ROWS_PER_TASK_SETTING,
    Dimension,
    drop_known,
    estimate_partition_count,
)
from wiresift.scratch import ScratchTables
from wiresift.session import setting
from wiresift.sources.stored import StoredTable
from wiresift.sources.tables import read_table
from wiresift.storage import shared_folder


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan):
    return Counter(re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE))


def test_logs_are_parsed_once_and_never_shuffled(spark, data_dir, plan_of):
    normalized_df = normalize.normalize(read_table(spark, data_dir, "raw_logs"))
    plan = plan_of(
        features.build_log_features(
            features.to_log_index_schema(normalized_df), layout="ecs"
        )
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_hourly_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, plan_of
):
    hour_df = features.filter_logs_by_hours(
        read_table(spark, data_dir, "indexed_logs"), at(0), at(60)
    )
    plan = plan_of(features.build_log_features(hour_df).select(*features.MODEL_INPUTS))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(event_ts.*LessThan\(event_ts", plan
    )
    assert "ReadSchema: struct<event_ts:timestamp,message:string>" in plan


def test_metrics_are_combined_on_the_grid_without_a_join(spark, data_dir, plan_of):
    samples_df = series.with_series_key(read_table(spark, data_dir, "metric_samples"))
    aligned_df = series.align_to_grid(
        series.pivot_metrics(samples_df, ["a", "b"]), series.EvaluationGrid(at(0))
    )
    plan = plan_of(series.combine_series(aligned_df, {"total": ("a", "+", "b")}))
    assert re.search(r"PushedFilters: .*In\(metric, \[a,b\]\).*LessThan\(ts", plan)
    assert [count_operators(plan)[name] for name in ("Scan", "Exchange", "Sort")] == [
        1,
        2,
        1,
    ]
    assert "Join" not in plan and plan.count("sort_array") == 1


@pytest.mark.parametrize(
    "query",
    [
        snmp.match_metrics,
        snmp.filter_dynamic_indexes,
        alerts.alert_snmp_down,
        alerts.route_alerts,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, data_dir, plan_of, query):
    assert not re.search("NestedLoop|Cartesian|Python", plan_of(query(spark, data_dir)))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_dimension_skew_join_matches_plain_join(
    spark, nothing_fits_a_broadcast, how
):
    fact_df = spark.range(4500).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, nullif(id, 1))")
    )
    dimension_df = spark.range(0, 4500, 2).selectExpr("id AS key", "-id AS detail")
    joined_df = Dimension(dimension_df, ["key"]).attach_to(fact_df, how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        fact_df.join(dimension_df, "key", how), *joined_df.columns
    )


def test_hot_key_is_distributed_across_partitions(spark, nothing_fits_a_broadcast):
    fact_df = spark.range(4000).withColumn("key", F.expr("if(id % 10 = 0, id, 0)"))
    dimension_df = spark.range(4000).selectExpr("id AS key")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        joined_df = Dimension(dimension_df, ["key"]).attach_to(fact_df)
        partition_sizes = Counter(
            collect_sorted_tuples(joined_df.select(F.spark_partition_id()))
        )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 2000


def test_existing_keys_are_dropped_without_a_broadcast(spark, nothing_fits_a_broadcast):
    incoming_df, existing_df = (
        create_df(spark, "key int", [(n,) for n in keys])
        for keys in ([3, 4, 5], [1, 4, 4])
    )
    assert collect_sorted_tuples(
        drop_known(incoming_df, existing_df, ["key"], ranged=["key"])
    ) == [(3,), (5,)]


def test_scratch_tables_prune_partitions_and_delete_only_their_own_files(
    spark, plan_of
):
    retained_df = ScratchTables(spark).store(spark.range(3))
    with ScratchTables(spark) as scratch:
        partitioned_df = scratch.store(
            spark.range(10).selectExpr("id", "id < 5 AS low"), "low"
        )
        assert re.search(
            r"PartitionFilters: \[.*low", plan_of(partitioned_df.where("low"))
        )
        files = [
            Path(uri.removeprefix("file://")) for uri in partitioned_df.inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and retained_df.count() == 3


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(series_queries.instant_rate, 2), (alerts.alert_cpu_utilization, 3)],
)
def test_series_queries_have_fixed_shuffle_count(
    spark, data_dir, plan_of, query, shuffles
):
    assert count_operators(plan_of(query(spark, data_dir)))["Exchange"] == shuffles


@pytest.fixture
def ports(spark, tmp_path):
    """Write two synthetic counter samples per port, set two rows per task, yield the port count."""
    port_count = 5 * spark.sparkContext.defaultParallelism
    base_sample = dict(
        instance="edge", metric="octets", kind="counter", received_at=at(60)
    )
    samples = [
        dict(
            base_sample,
            labels={"port": str(port)},
            ts=at(second),
            sample_value=2.0 * second,
        )
        for port in range(port_count)
        for second in (0, 30)
    ]
    samples_with_seq = [
        dict(sample, sample_seq=seq) for seq, sample in enumerate(samples)
    ]
    save_tables(spark, tmp_path, metric_samples=samples_with_seq)
    with setting(spark, ROWS_PER_TASK_SETTING, 2):
        yield port_count


def shuffle_partition_counts(plan):
    return [int(count) for count in re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)]


def test_rate_shuffle_partitions_scale_with_sample_count(
    spark, tmp_path, ports, plan_of
):
    rates_df = series_queries.instant_rate(spark, str(tmp_path))
    plan = plan_of(rates_df)
    operators = list(count_operators(plan))
    assert operators.index("Exchange") < operators.index("HashAggregate")
    assert shuffle_partition_counts(plan) == [ports] * 2
    assert collect_sorted_tuples(rates_df, "eval_ts", "rate") == [(at(30), 2)] * ports


def test_sum_initial_shuffle_partitions_scale_with_sample_count(
    spark, tmp_path, ports, plan_of
):
    sums_df = series_queries.sum_series(spark, str(tmp_path))
    assert shuffle_partition_counts(plan_of(sums_df))[:-1] == [ports] * 2
    assert collect_sorted_tuples(sums_df) == [
        ("octets", "edge", at(30), 2 * ports, ports)
    ]


def test_sum_final_shuffle_partitions_scale_with_sample_count(
    spark, tmp_path, ports, plan_of
):
    sums_df = series_queries.sum_series(spark, str(tmp_path))
    assert shuffle_partition_counts(plan_of(sums_df)) == [ports] * 3
    assert sums_df.rdd.getNumPartitions() == ports
    assert collect_sorted_tuples(sums_df) == [
        ("octets", "edge", at(30), 2 * ports, ports)
    ]


@pytest.mark.parametrize("others", [[], [rules.DEVICE_DOWN]])
def test_rule_aggregation_partitions_scale_with_sample_count(
    spark, tmp_path, ports, plan_of, others
):
    traffic_rule = replace(
        rules.WIFI_RX_ERRORS,
        metrics=("octets",),
        matchers=(series.Matcher("port", "!=", "0"),),
        condition=lambda octets: octets,
    )
    samples_df = series.with_series_key(
        read_table(spark, str(tmp_path), "metric_samples")
    )
    active_df = active_alerts(
        samples_df, [traffic_rule, *others], series.EvaluationGrid(at(30))
    )
    assert ports in shuffle_partition_counts(plan_of(active_df))
    assert collect_sorted_tuples(active_df, "series_key", "eval_ts", "alert_value") == [
        ('instance="edge"', at(30), 2 * (ports - 1))
    ]


@pytest.fixture
def crowded_splits(spark, tmp_path):
    """Write synthetic samples for 250 ports, enough for 250 tasks, in a few input splits."""
    base_sample = dict(
        instance="edge", metric="octets", kind="counter", received_at=at(60)
    )
    samples = [
        dict(
            base_sample,
            labels={"port": str(port)},
            ts=at(second),
            sample_value=2.0 * second,
        )
        for port in range(250)
        for second in (0, 30)
    ]
    samples_with_seq = [
        dict(sample, sample_seq=seq) for seq, sample in enumerate(samples)
    ]
    save_tables(spark, tmp_path, metric_samples=samples_with_seq)
    with setting(spark, ROWS_PER_TASK_SETTING, 2):
        yield str(tmp_path)


def test_rate_shuffle_partitions_are_capped_for_large_splits(
    spark, crowded_splits, plan_of
):
    rates_df = series_queries.instant_rate(spark, crowded_splits)
    assert shuffle_partition_counts(plan_of(rates_df)) == [200] * 2
    assert collect_sorted_tuples(rates_df, "eval_ts", "rate") == [(at(30), 2)] * 250


def test_sum_shuffle_partitions_are_capped_for_large_splits(
    spark, crowded_splits, plan_of
):
    sums_df = series_queries.sum_series(spark, crowded_splits)
    assert shuffle_partition_counts(plan_of(sums_df))[:-1] == [200] * 2
    assert collect_sorted_tuples(sums_df) == [("octets", "edge", at(30), 500, 250)]


@pytest.mark.parametrize(("splits", "tasks"), [(2, 200), (200, 200), (250, 500)])
def test_shuffle_partition_cap_is_lifted_for_small_splits(spark, splits, tasks):
    with setting(spark, ROWS_PER_TASK_SETTING, 2):
        assert (
            estimate_partition_count(spark.range(1000, numPartitions=splits)) == tasks
        )
        assert (
            estimate_partition_count(spark.range(0))
            == spark.sparkContext.defaultParallelism
        )


def test_concurrent_writes_preserve_output_file_writer_limit(spark, tmp_path):
    table = StoredTable(
        spark, str(tmp_path), "n int, day string", ("day",), open_files=3
    )

    def save_first(_):
        first_started.set()
        second_started.wait(1)
        observed_limits.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )

    def save_second(_):
        second_started.set()
        first_future.result(30)
        observed_limits.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )

    observed_limits = []
    first_started = Event()
    second_started = Event()
    with ThreadPoolExecutor(1) as pool:
        first_future = pool.submit(table._save, SimpleNamespace(save=save_first))
        assert first_started.wait(30)
        table._save(SimpleNamespace(save=save_second))
    assert observed_limits == ["3", "3"]


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        context.setCheckpointDir = checkpoint_dirs.append
        return SimpleNamespace(conf=settings, sparkContext=context)

    checkpoint_dirs = []
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))
    assert (
        [shared_folder(make_cluster_session({"spark.checkpoint.dir": "/shared"}))]
        == checkpoint_dirs
        == ["/shared"]
    )
