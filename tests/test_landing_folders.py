"""Tests for reading and tailing log files in landing folders. All file contents are synthetic."""

import gzip
import os
import random
import time
from collections import Counter

import pytest

from tests.support import SimulatedCrash, at, crash, table, collect_sorted_tuples
from wiresift.session import setting
from wiresift.sources.landing import (
    RANGE_BYTES_SETTING,
    read_lines,
    read_whole_files,
    write_landing_folder,
)
from wiresift.sources.steps import Step
from wiresift.streaming.logs import ndjson_follower, syslog_follower


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def poll(spark, landing, tmp_path):
    """Return a function that starts a syslog follower, polls once and reads all stored rows."""

    def restart_and_poll(*args, **kwargs):
        follower = syslog_follower(
            spark, str(landing), f"{tmp_path}/lines", *args, **kwargs
        )
        follower.poll()
        return follower.output.read()

    return restart_and_poll


def append(path, data):
    with path.open("ab") as file:
        file.write(data)


def test_files_round_trip_through_landing_folder(spark, landing):
    hosts = [None, "", "edge 1/a+b%20@é.example:514", "long" * 100]
    rows = [
        (n - 1, at(n + 0.000001), host, f"body {n}\r\n°")
        for n, host in enumerate(hosts)
    ]
    columns = "file_id", "landed_at", "source_host", "file_body"
    files_df = table(spark, "landed_files", [dict(zip(columns, row)) for row in rows])
    write_landing_folder(files_df, str(landing))
    assert (
        collect_sorted_tuples(read_whole_files(spark, str(landing)), *columns) == rows
    )


def test_byte_range_reads_preserve_line_numbers_and_offsets(spark, landing):
    rng = random.Random(1)
    lines = [rng.choice(["", "é" * 300, "a\rb", "short"]) for _ in range(400)] + [
        "x" * 2_500_000
    ]
    body, expected = b"", []
    for line_no, line in enumerate([*lines, "no ending"], 1):
        expected += [(line_no, len(body), line)] if line else []
        body += line.encode() + rng.choice([b"\n", b"\r\n"])
    (landing / "large.log").write_bytes(body.rstrip())
    with setting(spark, RANGE_BYTES_SETTING, 1000):
        lines_df = read_lines(spark, str(landing))
    assert collect_sorted_tuples(lines_df, "line_no", "byte_offset", "line") == expected
    assert lines_df.selectExpr("spark_partition_id()").distinct().count() > 4


def test_syslog_lines_are_numbered_and_ingested_once(landing, poll):
    (landing / "a.log").write_bytes(b"same\r\n\n  \nsame\rstill")
    poll(whole_files=True)
    (landing / "b.log").write_bytes(b"same\n")
    output_df = poll("relay", {"site": "north"}, whole_files=True)
    assert collect_sorted_tuples(
        output_df, "log_type", "line_no", "message", "fields"
    ) == [
        ("relay", 1, "same", {"site": "north"}),
        ("syslog", 1, "same", {}),
        ("syslog", 3, "  ", {}),
        ("syslog", 4, "same\rstill", {}),
    ]


def test_file_names_do_not_affect_ingestion(landing, poll):
    file_batches = [["20250601_1200.log"], ["20250601_1300.log", "_a b%", ".c:*"]]
    for seconds, names in enumerate(file_batches):
        for name in names:
            (landing / name).write_text(f"{name}\n")
            os.utime(landing / name, (0, at(seconds).timestamp()))
        output_df = poll()
    assert collect_sorted_tuples(output_df, "message", "received_at") == [
        (".c:*", at(1)),
        ("20250601_1200.log", at(0)),
        ("20250601_1300.log", at(1)),
        ("_a b%", at(1)),
    ]


def test_appended_rotated_and_compressed_files_are_ingested_once(
    landing, poll, monkeypatch
):
    active_log = landing / "syslog"
    rotated_log = landing / "syslog.1"
    append(active_log, b"start\ncaf\xc3")
    assert collect_sorted_tuples(poll(), "message") == [("start",)]

    append(active_log, b"\xa9\n")
    active_log.rename(rotated_log)
    append(active_log, "start\ncafé\nmore\n".encode())
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Step, "commit", crash)
        poll()
    poll()

    (landing / "syslog.2.gz").write_bytes(
        gzip.compress(rotated_log.read_bytes() + b"late\n")
    )
    active_log.replace(rotated_log)
    append(active_log, b"start\nunfinished")
    assert Counter(collect_sorted_tuples(poll(), "line_no", "message")) == {
        (1, "start"): 3,
        (2, "café"): 2,
        (3, "more"): 1,
        (3, "late"): 1,
    }


def test_ndjson_follower_streams_appended_lines(spark, landing, tmp_path):
    append(
        landing / "a.json",
        b'{"host.name": "dotted", "host": {"name": "nested"}}\n \t\n{"cut\n',
    )
    follower = ndjson_follower(spark, str(landing), f"{tmp_path}/events")
    follower.poll()
    append(
        landing / "a.json",
        b'{"host": {"name": 5}, "log.level": "info", "message": "hi"}\r\n',
    )
    query = follower.writer().trigger(processingTime="1 hour").start()
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    columns = "line_no", "host_name", "level_name", "message", "decode_failed"
    assert collect_sorted_tuples(follower.output.read(), *columns) == [
        (1, "nested", None, None, False),
        (3, None, None, '{"cut', True),
        (4, None, "info", "hi", False),
    ]
