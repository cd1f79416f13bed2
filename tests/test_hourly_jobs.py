"""Tests for the batch and streaming feature and scoring jobs, using synthetic logs."""

import json

import pytest

from tests.support import (
    SimulatedCrash,
    at,
    crash,
    read_data_files,
    table,
    collect_sorted_tuples,
)
from wiresift.operators.features import build_log_features, model_rows
from wiresift.plans.anomaly_reports import report_table, run_scoring_job
from wiresift.plans.hourly_features import (
    FeatureStore,
    run_feature_job,
    run_previous_hour,
)
from wiresift.sources.stored import StoredTable
from wiresift.sources.tables import read_source
from wiresift.streaming.anomalies import HourlyAnomalyStream
from wiresift.streaming.replay import replay_batch

HOUR = 3600
FIRST, SECOND, THIRD = (
    ("2025-01-01", window) for window in ("06-07", "07-08", "08-09")
)


def log(log_id, seconds, text, indexed=None):
    message = json.dumps({"hostname": "edge", "msg": text, "severity_num": 4})
    return dict(
        log_id=log_id,
        event_ts=at(seconds),
        indexed_at=at(indexed or seconds),
        message=message,
    )


def make_hourly_logs(hour):
    """Return 60 normal logs across three peers, plus one outlier with ID ``100 * hour + 99``."""
    first_id, start = 100 * hour, hour * HOUR
    normal_logs = [
        log(first_id + n, start + n, f"peer 10.{n % 3}.0.1 up") for n in range(60)
    ]
    return [*normal_logs, log(first_id + 99, start + 99, "peer 10.0.9.1 up")]


def read_hour_files(root, window):
    return {
        path: data
        for path, data in read_data_files(root).items()
        if f"={window}" in str(path)
    }


def test_extracts_features_from_json_and_plain_text_messages(spark):
    messages = [
        "session to 192.168.001.1 RESET after Timeout",
        "Router7: reset after Duplicate routes from 999.1.1.1",
        "supply failure 😀",
        None,
    ]
    columns = (
        "log_id",
        "event_type",
        "peer_ip_int",
        "message_length",
        "has_keyword_error_int",
    )
    json_logs_df = table(
        spark, "indexed_logs", [log(n, 0, text) for n, text in enumerate(messages)]
    )
    assert collect_sorted_tuples(
        model_rows(build_log_features(json_logs_df)), *columns
    ) == [
        (0, "reset", 3232235777, 44, 1),
        (1, "Duplicate", 0, 52, 0),
        (2, None, 0, 16, 0),
        (3, None, 0, 0, 0),
    ]
    rows = [log(n, 0, "") | {"message": text} for n, text in enumerate(messages)]
    text_features_df = model_rows(
        build_log_features(table(spark, "indexed_logs", rows), layout="text")
    )
    assert collect_sorted_tuples(
        text_features_df, "log_id", "router_id", "event_type"
    ) == [
        (0, "", ""),
        (1, "Router7", "reset"),
        (2, "", ""),
    ]


def test_missing_optional_index_columns_are_read_as_null(spark, tmp_path):
    (tmp_path / "index.json").write_text(
        '{"log_id": 1, "event_ts": "2024-01-01T17:00:00Z"}'
    )
    features_df = build_log_features(
        read_source(spark, str(tmp_path), "indexed_logs", "json")
    )
    columns = "day", "hour_window", "host_json", "tags_string", "parsed_value"
    assert collect_sorted_tuples(features_df, *columns) == [
        ("2024-01-01", "23-00", None, None, None)
    ]


def test_rerun_overwrites_only_target_hour_partitions(spark, tmp_path):
    root = str(tmp_path)
    third_hour_log = log(999, 2 * HOUR, "alone")
    logs_df = table(
        spark,
        "indexed_logs",
        [*make_hourly_logs(0), *make_hourly_logs(1), third_hour_log],
    )
    store = run_feature_job(logs_df, root)
    assert collect_sorted_tuples(run_scoring_job(spark, root, at(0), at(4 * HOUR))) == [
        (*FIRST, "ready", 1),
        (*SECOND, "ready", 1),
        (*THIRD, "empty", 0),
        ("2025-01-01", "09-10", "missing", 0),
    ]
    reports = report_table(spark, root)
    assert collect_sorted_tuples(reports.read(), "log_id", "peer_ip") == [
        (99, "10.0.9.1"),
        (199, "10.0.9.1"),
    ]
    first_hour_files = read_hour_files(tmp_path, "06-07")

    run_previous_hour(logs_df.where("log_id IN (0, 100)"), root, as_of=at(2.5 * HOUR))
    run_scoring_job(spark, root, at(HOUR), at(2 * HOUR))
    assert read_hour_files(tmp_path, "06-07") == first_hour_files
    assert collect_sorted_tuples(
        store.processed.read_partitions([SECOND]), "log_id"
    ) == [(100,)]
    assert store.load_vectors([SECOND]).isEmpty()
    assert collect_sorted_tuples(reports.read(), "log_id") == [(99,)]
    profile_df = store.null_profile().where("feature = 'event_type'")
    assert collect_sorted_tuples(profile_df, "total_rows", "null_rows") == [
        (1, 1),
        (1, 1),
        (61, 61),
    ]


def test_empty_window_writes_no_output(spark, tmp_path):
    run_previous_hour(
        table(spark, "indexed_logs", make_hourly_logs(0)), str(tmp_path), at(5 * HOUR)
    )
    assert not list(tmp_path.iterdir())
    assert run_scoring_job(spark, str(tmp_path)).isEmpty()


def test_crashed_run_does_not_mark_hour_ready(spark, tmp_path, monkeypatch):
    logs_df = table(spark, "indexed_logs", make_hourly_logs(0))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(StoredTable, "append", crash)
        run_feature_job(logs_df, str(tmp_path))
    assert FeatureStore(spark, str(tmp_path)).hour_status() == {FIRST: "missing"}
    assert run_feature_job(logs_df, str(tmp_path)).hour_status() == {FIRST: "ready"}


def test_stream_scores_closed_hours_and_rescores_only_on_late_data(spark, tmp_path):
    def replay_and_get_reported_ids(rows):
        job = HourlyAnomalyStream(spark, str(tmp_path))
        replay_batch(
            table(spark, "indexed_logs", rows), f"{tmp_path}/inbox", job.writer
        )
        return [
            log_id for (log_id,) in collect_sorted_tuples(job.reports.read(), "log_id")
        ]

    assert replay_and_get_reported_ids(
        [*make_hourly_logs(0), *make_hourly_logs(1), *make_hourly_logs(2)]
    ) == [99, 199]
    second_hour_files = read_hour_files(tmp_path / "reports", "07-08")
    assert replay_and_get_reported_ids(
        [log(98, 5, "peer 10.1.9.1 up", indexed=2.5 * HOUR)]
    ) == [98, 99, 199]
    assert read_hour_files(tmp_path / "reports", "07-08") == second_hour_files
