"""Tests for device log ingestion and export. All messages, valid or malformed, are synthetic."""

import csv
import gzip
import json
import os
import re
from functools import partial

import pytest

from tests.support import (
    at,
    read_data_files,
    collect_records,
    table,
    collect_sorted_tuples,
)
from wiresift.operators.device_records import flatten_ecs, repair_records
from wiresift.operators.normalize import PARSE_FAILURE_TAG, flatten_records, normalize
from wiresift.plans import log_exports, log_intake
from wiresift.sources.json_arrays import json_array_records, unusable_array_files
from wiresift.sources.landing import read_whole_files
from wiresift.streaming.logs import normalize_stream
from wiresift.streaming.replay import replay_batch

DAY = 86_400


def raw_logs(spark, messages, first_id=0, log_type="cisco_logs"):
    common = dict(received_at=at(0), log_type=log_type, host_ip="192.0.2.9")
    numbered = enumerate(messages, first_id)
    return table(
        spark,
        "raw_logs",
        [dict(common, log_id=n, message=text) for n, text in numbered],
    )


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


def test_normalize_extracts_message_and_severity_and_flags_parse_failures(spark):
    cases = {
        '{"msg": "up", "severity_num": 3}': ("up", "error", 3, False),
        '{"msg": 7, "severity_num": "3"}': ("7", "error", 3, False),
        '{"MSG": "up", "severity_num": 9}': (None, "unknown", 9, False),
        '{"msg": "", "severity_num": "high"}': ("", "unknown", -1, False),
        "{}": (None, "unknown", -1, False),
        '<189>: {"msg": "up"}': (None, None, None, True),
        '{"msg": "up"} and more': (None, None, None, True),
        '{\n"msg": "up"\n}': (None, None, None, False),
        '[{"msg": "up"}]': (None, None, None, False),
        "plain text": (None, None, None, False),
        None: (None, None, None, False),
    }
    flat_df = flatten_records(normalize(raw_logs(spark, cases)))
    rows = collect_sorted_tuples(
        flat_df, "raw_message", "message", "level_name", "level_num", "parse_failed"
    )
    assert {row[0]: row[1:] for row in rows} == cases


def test_other_log_types_pass_through(spark):
    raw_df = raw_logs(
        spark, ['{"msg": "up", "timestamp": "2010-01-01T00:00:00"}'], log_type="syslog"
    )
    (record,) = collect_records(normalize(raw_df))
    assert record["message"] == record["raw_message"] and record["event_ts"] == at(0)
    assert collect_sorted_tuples(normalize(raw_df, log_type="syslog"), "message") == [
        ("up",)
    ]


def test_reindexing_appends_only_new_logs(spark, tmp_path):
    target = str(tmp_path / "logs")
    log_intake.index_logs(raw_logs(spark, ["{broken}", "{}"]), target)
    log_table = log_intake.index_logs(raw_logs(spark, ["{}", "{}"], first_id=1), target)
    assert collect_sorted_tuples(log_table.read(), "log_id", "tags") == [
        (0, [PARSE_FAILURE_TAG]),
        (1, []),
        (2, []),
    ]


def test_restarted_stream_writes_logs_exactly_once(spark, tmp_path):
    job = partial(
        normalize_stream, target=f"{tmp_path}/logs", checkpoint=f"{tmp_path}/progress"
    )
    replay_batch(raw_logs(spark, ["{}", None]), f"{tmp_path}/inbox", job)
    # Delete the checkpoint's commit files so Spark reprocesses the first micro-batch.
    for commit_file in (tmp_path / "progress" / "commits").iterdir():
        commit_file.unlink()
    replay_batch(raw_logs(spark, ["{}"], first_id=2), f"{tmp_path}/inbox", job)
    logs_df = log_intake.log_table(spark, f"{tmp_path}/logs").read()
    assert collect_sorted_tuples(logs_df, "log_id") == [(0,), (1,), (2,)]


def test_duplicate_json_keys_parse_without_session_config(plain_session):
    raw_df = raw_logs(plain_session, ['{"hostname": "first", "hostname": "last"}'])
    assert collect_sorted_tuples(
        flatten_records(normalize(raw_df)), "host_name", "parse_failed"
    ) == [("last", False)]


@pytest.mark.parametrize("streamed", [False, True])
def test_read_events_prunes_to_event_day_and_stray_partitions(
    spark, tmp_path, capsys, streamed
):
    def make_log(log_id, event_day, arrival_day):
        message = json.dumps({"timestamp": at(DAY * event_day + 5).isoformat()})
        received_at = at(DAY * arrival_day + 9)
        return dict(
            log_id=log_id,
            received_at=received_at,
            log_type="cisco_logs",
            message=message,
        )

    raw_df = table(
        spark,
        "raw_logs",
        [make_log(0, 0, 0), make_log(1, 0, 3), make_log(2, 0, 400), make_log(3, 1, 1)],
    )
    target = f"{tmp_path}/logs"
    if streamed:
        job = partial(
            normalize_stream, target=target, checkpoint=f"{tmp_path}/progress"
        )
        replay_batch(raw_df, f"{tmp_path}/inbox", job)
    else:
        log_intake.index_logs(raw_df, target)
    events_df = log_intake.read_events(
        log_intake.log_table(spark, target), at(0), at(3600)
    )
    assert collect_sorted_tuples(events_df, "log_id", "event_day") == list(
        enumerate(["2025-01-01"] * 2 + ["stray"])
    )
    events_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: .*IN \(2025-01-01,stray\)", capsys.readouterr().out
    )
    assert streamed or not any("2025-01-02" in path for path in events_df.inputFiles())


def test_export_skips_and_records_invalid_files(spark, landing, tmp_path):
    bodies = [
        "",
        " \n",
        '[{"msg": "cut"}',
        '{"msg": "no array"}',
        '[1, {"msg": "a\\nb"}, {}]',
    ]
    for i, body in enumerate(bodies):
        (landing / f"{i}.json").write_text(body)
    files_df = read_whole_files(spark, str(landing))
    log_exports.export_messages(files_df, f"{tmp_path}/text", f"{tmp_path}/skipped")
    skipped_df = log_exports.record_skipped_files(
        files_df, f"{tmp_path}/skipped"
    ).read()
    reasons = ["empty", "empty", "malformed", "not_an_array"]
    expected = [(f"{i}.json", reason) for i, reason in enumerate(reasons)]
    assert collect_sorted_tuples(skipped_df, "file_path", "reason") == expected
    assert b"".join(read_data_files(tmp_path / "text").values()) == b"a\nb\n"


def test_large_json_array_yields_all_records(spark, landing):
    body = json.dumps([{"msg": "x" * 10_000}] * 16_000)
    (landing / "whole.json").write_text(body)
    with gzip.open(landing / "cut.json.gz", "wt", compresslevel=1) as truncated_file:
        truncated_file.write(body[:-1])
    files_df = read_whole_files(spark, str(landing))
    assert len(body) > 150 << 20 and json_array_records(files_df).count() == 16_000
    invalid_files = collect_sorted_tuples(
        unusable_array_files(files_df), "file_path", "reason"
    )
    assert invalid_files == [("cut.json.gz", "malformed")]


def test_repair_preserves_json_literals_of_unmodified_fields(plain_session):
    record = r"""{"severity_num": 3.0, "big": 1e400, "n": 1, "n": [ 1.10,
        {"a b": " \u00e9"} ], "q\"": -0}"""
    files_df = table(
        plain_session, "landed_files", [dict(landed_at=at(0), file_body=f"[{record}]")]
    )
    preserved = (
        r"""{"severity_num":3.0,"big":1e400,"n":[1.10,{"a b":" \u00e9"}],"q\"":-0,"""
    )
    added = '"timestamp":"2025-01-01T00:00:00","severity":"informational"}'
    assert collect_sorted_tuples(
        repair_records(json_array_records(files_df)), "record_json"
    ) == [(preserved + added,)]
    assert collect_sorted_tuples(
        flatten_ecs(json_array_records(files_df)), "level_num"
    ) == [("3.0",)]


def test_csv_export_quotes_all_fields_and_round_trips(spark, landing, tmp_path):
    message = ' "quoted", back\\slash\\" é\r\nnext '
    (landing / "logs.json").write_text(
        json.dumps([{"msg": message, "hostname": ""}, {}])
    )
    files_df = read_whole_files(spark, str(landing))
    target = tmp_path / "csv"
    export = partial(
        log_exports.export_csv, files_df, str(target), f"{tmp_path}/skipped"
    )
    rows = collect_sorted_tuples(export(), *log_exports.ECS_CSV_HEADER)
    first_export = read_data_files(target)

    ((_, content),) = first_export.items()
    header, *lines = content.decode().removesuffix("\n").split("\n")
    assert next(csv.reader([header])) == list(log_exports.ECS_CSV_HEADER.values())
    quoted = [
        ",".join('"{}"'.format(field.replace('"', '""')) for field in row)
        for row in rows
    ]
    assert sorted(lines) == sorted(quoted)
    assert {row[6] for row in rows} == {message.replace("\n", " "), "unknown"}
    export()
    assert first_export.items() < read_data_files(target).items()


def test_repaired_timestamps_preserve_local_time(spark, landing, tmp_path):
    cases = {
        "2025-01-02 03:04:05.000Z": "2025-01-02T03:04:05+00:00",
        "2025-01-02T03:04:05.25-05:00": "2025-01-02T03:04:05.250000-05:00",
        "2025-02-30T00:00:00": "1970-01-01T00:00:01.500000",
        1735786800: "1970-01-01T00:00:01.500000",
    }
    (landing / "logs.json").write_text(json.dumps([{"timestamp": ts} for ts in cases]))
    os.utime(landing / "logs.json", (0, 1.5))
    files_df = read_whole_files(spark, str(landing))
    log_exports.export_repaired_logs(
        files_df, f"{tmp_path}/export", f"{tmp_path}/skipped"
    )
    lines = b"".join(read_data_files(tmp_path / "export").values()).splitlines()
    expected = [{"timestamp": ts, "severity": "informational"} for ts in cases.values()]
    assert list(map(json.loads, lines)) == expected


def test_snapshot_export_overwrites_only_matching_snapshot(spark, tmp_path):
    offsets = [-0.000001, 0, 59.999999, 60]
    logs_df = table(
        spark, "indexed_logs", [dict(event_ts=at(seconds)) for seconds in offsets]
    )
    for seconds in (120, 60, 60):
        snapshot = log_exports.export_snapshot(logs_df, str(tmp_path), at(seconds))
    assert collect_sorted_tuples(snapshot.read(), "event_ts") == [
        (at(0),),
        (at(59.999999),),
    ]
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == ["anomalies_20250101_000100.json", "anomalies_20250101_000200.json"]
