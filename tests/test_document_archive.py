"""Tests for document ingestion and cursors. All batches, valid or malformed, are synthetic."""

import json
import random
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    at,
    crash,
    read_data_files,
    create_df,
    table,
    collect_sorted_tuples,
)
from wiresift.operators.documents import validate_lines
from wiresift.operators.horizon import deduplicate_within_horizon
from wiresift.operators.index_documents import IndexFields, index_to_documents
from wiresift.plans.cursor_table import CursorTable
from wiresift.plans.document_archive import DEDUP_STATE_SCHEMA, DocumentArchive
from wiresift.plans.hourly_features import run_feature_job
from wiresift.plans.log_intake import DocumentIndex
from wiresift.sources.key_index import KeyIndex
from wiresift.sources.steps import Step
from wiresift.sources.stored import StoredTable
from wiresift.sources.tables import read_source
from wiresift.streaming.ingest import ingest_stream
from wiresift.streaming.replay import replay_batch

HOUR = 3600


def make_envelope(doc_id, index="logs", **source):
    return json.dumps({"_index": index, "_id": doc_id, "_source": source})


def create_batches_df(spark, bodies, first_seq=1, seconds=0):
    rows = [
        dict(
            batch_seq=seq, received_at=at(seconds), batch_body=body and "\n".join(body)
        )
        for seq, body in enumerate(bodies, first_seq)
    ]
    return table(spark, "ingest_batches", rows)


def read_archived_lines(root):
    return sorted(
        ("/".join(partition.split("=")[1] for partition in path.parts[:4]), line)
        for path, content in read_data_files(root / "archive").items()
        for line in content.decode().removesuffix("\n").split("\n")
    )


def test_lines_are_trimmed_numbered_and_validated(spark):
    body = [
        "\u00a0",
        f"\u2003{make_envelope('')}\r",
        "",
        make_envelope("a") + " x",
        make_envelope(7),
        '{"_index": "i", "_id": "a", "_source": []}',
        '{"_INDEX": "i", "_id": "a", "_source": {}}',
        "null",
        r'{"_id": "\u0061", "extra": 1, "_source": {"@timestamp": {}}, "_index": "i"}',
    ]
    lines_df = validate_lines(create_batches_df(spark, [body, None, [" "]]))
    assert collect_sorted_tuples(lines_df, "line_no", "verdict", "doc_id") == [
        (1, "valid", ""),
        (3, "invalid_json", None),
        *((line_no, "invalid_envelope", None) for line_no in (4, 5, 6, 7)),
        (8, "valid", "a"),
    ]


def test_ingest_writes_receipts_rejects_and_archive_idempotently(spark, tmp_path):
    a = make_envelope("a")
    b = make_envelope("b")
    c = make_envelope("c")
    other_a = make_envelope("a", "other")
    padded = '{ "_id":"A" ,\r"_index":"logs", "_source":{"text":"\\u00e9 é"} }'
    bodies = [
        [a, b, make_envelope("a", v=2)],
        [c, "", "{oops"],
        [c, other_a, padded],
        [a, b],
        None,
    ]
    archive = DocumentArchive(spark, str(tmp_path))
    archive.ingest(create_batches_df(spark, bodies))
    assert collect_sorted_tuples(archive.receipts()) == [
        (1, True, 3, 2, 1, "2025/01/01/00", None, None),
        (2, False, None, None, None, None, 3, "invalid_json"),
        (3, True, 3, 3, 0, "2025/01/01/00", None, None),
        (4, True, 2, 0, 2, None, None, None),
        (5, False, None, None, None, None, None, "empty_body"),
    ]
    assert collect_sorted_tuples(archive.rejected_batches(), "rejected_body") == [
        (None,),
        (f"{c}\n\n{{oops",),
    ]
    expected_lines = sorted([a, b, c, other_a, padded])
    assert read_archived_lines(tmp_path) == [
        ("2025/01/01/00", line) for line in expected_lines
    ]

    files_before = read_data_files(tmp_path)
    archive.ingest(create_batches_df(spark, bodies))
    assert read_data_files(tmp_path) == files_before
    archive.ingest(create_batches_df(spark, [[a]], first_seq=6, seconds=HOUR))
    assert files_before.items() < read_data_files(tmp_path).items()
    assert len(read_archived_lines(tmp_path)) == len(expected_lines)


@pytest.mark.parametrize(
    "dies_at", [(Step, "commit"), (StoredTable, "replace_partitions")]
)
def test_ingest_can_be_retried_after_crash(spark, tmp_path, monkeypatch, dies_at):
    a, b = make_envelope("a"), make_envelope("b")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(*dies_at, crash)
        DocumentArchive(spark, str(tmp_path)).ingest(create_batches_df(spark, [[a]]))
    archive = DocumentArchive(spark, str(tmp_path))
    archive.ingest(create_batches_df(spark, [[a], [a, b]]))
    assert collect_sorted_tuples(
        archive.receipts(), "batch_seq", "written", "skipped"
    ) == [(1, 1, 0), (2, 1, 1)]
    assert [line for _, line in read_archived_lines(tmp_path)] == [a, b]


def test_deduplicates_hot_key_across_hours_in_single_scan(spark):
    rng = random.Random(3)
    rows = [
        (
            "logs",
            rng.choice(["hot", "hot", f"id{n % 9}"]),
            at(600 * rng.randrange(99)),
            n // 3,
            n,
        )
        for n in range(150)
    ]
    last_write, expected = {"hot": at(-1800)}, []
    for _, doc_id, received_at, _, line_no in sorted(rows, key=lambda row: row[2:]):
        if received_at >= last_write.get(doc_id, at(-HOUR)) + timedelta(hours=1):
            last_write[doc_id] = received_at
            expected.append((line_no,))

    lines_df = create_df(
        spark, f"{DEDUP_STATE_SCHEMA}, batch_seq bigint, line_no int", rows
    )
    state_df = create_df(spark, DEDUP_STATE_SCHEMA, [("logs", "hot", at(-1800))])
    rows_scanned = spark.sparkContext.accumulator(0)
    instrumented_df = lines_df.withColumn(
        "line_no", F.udf(lambda n: rows_scanned.add(1) or n, "int")("line_no")
    )
    deduplicated_df = deduplicate_within_horizon(
        instrumented_df, state_df, timedelta(hours=1), hot_arrivals=8
    )
    assert collect_sorted_tuples(deduplicated_df, "line_no") == sorted(expected)
    assert rows_scanned.value == len(rows)


def test_key_index_compaction_limits_tables_read_per_lookup(spark, tmp_path):
    runs_read = []

    def read_run(run):
        runs_read.append(run)
        return spark.range(10 * run, 10 * run + 10)

    index = KeyIndex(spark, str(tmp_path), "id bigint", read_run)
    incoming_df = spark.range(5, 99, 10)
    for run in range(1, 9):
        index.merge(run - 1)
        runs_read.clear()
        new_keys = [(n,) for n in range(5, 99, 10) if not 1 <= n // 10 <= run]
        assert collect_sorted_tuples(
            index.drop_known(incoming_df, run)
        ) == new_keys and runs_read == [run]
    assert len(list(tmp_path.iterdir())) == 3


def test_archived_documents_are_indexed_for_feature_job(spark, tmp_path):
    ts_field = {"@timestamp": "2025-01-01T06:00:00+06:00"}
    lines = [
        make_envelope(
            "a",
            **ts_field,
            host={"ip": 7},
            tags=[1, None, "x"],
            value=3.0,
            message={"b": [1]},
        ),
        make_envelope("b", **ts_field, host='{"ip": "text"}', tags="[1]", level=None),
        make_envelope("c", **{"@timestamp": 1735689600}),
    ]
    archive = DocumentArchive(spark, f"{tmp_path}/a")
    index = DocumentIndex(spark, f"{tmp_path}/i")
    archive.ingest(create_batches_df(spark, [lines]))
    for _ in range(2):
        index.load(archive.documents())
    columns = "doc_id", "event_ts", "host.ip", "tags", "value_text", "message"
    assert collect_sorted_tuples(index.logs.read(), *columns) == [
        ("a", at(0), "7", ["1", None, "x"], "3.0", '{"b":[1]}'),
        ("b", at(0), None, ["[1]"], None, None),
    ]
    assert collect_sorted_tuples(index.undated.read(), "line") == [(lines[2],)]
    store = run_feature_job(
        read_source(spark, index.logs.path, "indexed_logs"), f"{tmp_path}/f"
    )
    assert len(set(collect_sorted_tuples(store.processed.read(), "log_id"))) == 2


def test_loads_index_table_with_custom_field_names(spark, tmp_path):
    schema = "_index string, _id int, `@time` timestamp, `log.level` string"
    df = create_df(spark, schema, [("i", 1, at(0.25), "WARN")])
    index = DocumentIndex(spark, str(tmp_path))
    index.load(index_to_documents(df), IndexFields(time="@time", level="log.level"))
    assert collect_sorted_tuples(index.logs.read(), "event_ts", "level_text") == [
        (at(0.25), "WARN")
    ]


def test_stream_expires_dedup_keys_after_horizon(spark, tmp_path):
    a = make_envelope("a")
    b = make_envelope("b")
    c = make_envelope("c")
    for seq, (seconds, body) in enumerate(
        [(0, [a, b]), (HOUR - 1, [a, c]), (HOUR, [a, c])]
    ):
        archive = DocumentArchive(spark, str(tmp_path), horizon=timedelta(hours=1))
        job = partial(ingest_stream, archive=archive)
        replay_batch(
            create_batches_df(spark, [body], seq, seconds), f"{tmp_path}/inbox", job
        )
    archived = collect_sorted_tuples(archive.documents(), "batch_seq", "doc_id")
    assert archived == [(0, "a"), (0, "b"), (1, "c"), (2, "a")]
    assert collect_sorted_tuples(archive.remembered_keys(), "doc_id") == [
        ("a",),
        ("c",),
    ]


def test_cursor_upsert_keeps_latest_update_regardless_of_load_order(
    spark, tmp_path, monkeypatch
):
    def upsert_cursors(*updates):
        columns = "update_seq", "stream_name", "last_ingested_iso"
        cursors.upsert(
            table(spark, "cursor_updates", [dict(zip(columns, u)) for u in updates])
        )

    cursors = CursorTable(spark, str(tmp_path))
    upsert_cursors((5, "logs", "2020"), (5, "logs", "2020"), (2, "Logs", "2024"))
    upsert_cursors((4, "logs", "2025"), (3, "Logs", ""))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Step, "commit", crash)
        upsert_cursors((9, "logs", "never committed"))
    assert collect_sorted_tuples(cursors.read(), "update_seq", "last_ingested_iso") == [
        (3, ""),
        (5, "2020"),
    ]
    assert collect_sorted_tuples(cursors.lookup("Logs"), "update_seq") == [(3,)]
    assert cursors.lookup("unknown").isEmpty()
