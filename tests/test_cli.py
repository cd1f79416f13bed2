"""Tests for the command-line interface."""

import inspect
import json
from datetime import timedelta

import pytest

from tests.support import at, read_data_files, save_tables, collect_sorted_tuples
from wiresift.cli.main import COMMANDS, build_parser, main


@pytest.mark.parametrize("command", COMMANDS)
def test_parsed_options_match_command_signature(command):
    signature = inspect.signature(command)
    required = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    values = ["2025-01-01" for _ in required[1:]]
    options = vars(
        build_parser().parse_args([command.__name__.replace("_", "-"), *values])
    )
    assert options.pop("command") is command
    assert ["spark", *options] == list(signature.parameters)


def test_parses_timestamps_durations_lists_and_flags():
    def parse(line):
        return build_parser().parse_args(line.split())

    options = parse(
        "evaluate-rules a b --start 2025-01-01 --end 2025-01-01T07:00+06:00 --step 2m"
    )
    assert (options.start, options.end, options.step) == (
        at(0),
        at(3600),
        timedelta(minutes=2),
    )
    options = parse("decode-readings a b c d e --modules bgp ospf --no-wrap-counters")
    assert (options.modules, options.wrap_counters) == (["bgp", "ospf"], False)
    assert parse("notify a b --routes major=pager").routes == [("major", "pager")]
    with pytest.raises(SystemExit):
        parse("notify a b --wait soon")


def test_show_cursor_prints_streamed_cursor(spark, tmp_path, capsys):
    (tmp_path / "updates").mkdir()
    update = dict(update_seq=1, stream_name="logs", last_ingested_iso="yesterday")
    save_tables(spark, tmp_path / "updates", cursor_updates=[update])
    main(["stream-cursors", f"{tmp_path}/updates", f"{tmp_path}/cursors"])
    for stream_name in ("logs", "unknown"):
        main(["show-cursor", f"{tmp_path}/cursors", stream_name])
    assert capsys.readouterr().out == "yesterday\n"


def test_index_logs_applies_log_type_and_time_zone(spark, tmp_path):
    message = json.dumps({"timestamp": "2025-01-01 06:00:00"})
    raw_log = dict(log_id=1, received_at=at(99), log_type="lab", message=message)
    save_tables(spark, tmp_path, raw_logs=[raw_log])
    options = [
        "--log-type",
        "lab",
        "--source-zone",
        "Asia/Dhaka",
        "--target-format",
        "orc",
    ]
    main(["index-logs", f"{tmp_path}/raw_logs.parquet", f"{tmp_path}/logs", *options])
    assert collect_sorted_tuples(spark.read.orc(f"{tmp_path}/logs"), "event_ts") == [
        (at(0),)
    ]


def test_export_samples_reads_series_store(spark, tmp_path):
    sample = dict(
        sample_seq=1, ts=at(0), instance="edge", metric="up", sample_value=1.0
    )
    save_tables(spark, tmp_path, metric_samples=[sample])
    main(["merge-samples", f"{tmp_path}/metric_samples.parquet", f"{tmp_path}/store"])
    main(["export-samples", f"{tmp_path}/store", f"{tmp_path}/text"])
    exported = b"".join(read_data_files(tmp_path / "text").values())
    assert exported == b'up{instance="edge"} 1.0 1735689600000\n'
