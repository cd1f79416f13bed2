"""Test the built-in corpus queries on the test tables, and the pipeline on a synthetic corpus."""

import hashlib
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    index_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import (
    create_df,
    collect_records,
    read_table_records,
    collect_sorted_tuples,
)
from wiresift.llm import queries

QUERIES = (
    queries.near_duplicate_components,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.quality_scores,
    queries.quality_verdicts,
    queries.predicted_languages,
    queries.benchmark_overlaps,
    queries.byte_bpe_digests,
    queries.token_file_digests,
)


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_records(data_dir, "documents")
    }


@pytest.fixture(scope="module")
def rows_of(spark, data_dir):
    """Yield a function that returns selected columns of a query, keyed by its first column."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            q: pool.submit(lambda q: collect_records(q(spark, data_dir)), q)
            for q in QUERIES
        }
        yield lambda query, *columns: {
            next(iter(row.values())): tuple(map(row.__getitem__, columns))
            for row in futures[query].result()
        }


def test_quality_scores_are_accurate_on_held_out_labels(rows_of, texts, data_dir):
    predictions = rows_of(queries.quality_scores, "held_out", "predicted")
    assert {i: row[0] for i, row in predictions.items()} == {
        i: zlib.crc32(b"%d" % i) % 3 == 1 for i in texts
    }
    labels = [
        row
        for row in read_table_records(data_dir, "labels")
        if predictions[row["doc_id"]][0]
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[row["doc_id"]][1] == quality
            for row in labels
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= 0.85


def test_quality_verdicts_match_reference_counts_and_labels(rows_of, texts, data_dir):
    expected = {
        i: tuple(brute_force.quality_counts(text).values()) for i, text in texts.items()
    }
    assert (
        rows_of(queries.quality_verdicts, *brute_force.quality_counts("")) == expected
    )
    verdicts = rows_of(queries.quality_verdicts, "base_failed", "kept")
    labels = [
        row
        for row in read_table_records(data_dir, "labels")
        if row["quality"] is not None
    ]
    passed_base_rules = [row for row in labels if not verdicts[row["doc_id"]][0]]
    assert (
        np.mean(
            [verdicts[row["doc_id"]][1] == row["quality"] for row in passed_base_rules]
        )
        >= 0.98
    )


def test_predicted_languages_are_accurate_on_held_out_documents(rows_of, data_dir):
    predictions = rows_of(queries.predicted_languages, "held_out", "lang_pred")
    labelled_rows = [
        row
        for row in read_table_records(data_dir, "documents")
        if row["text"] and row["lang"]
    ]
    held_out = [row for row in labelled_rows if predictions[row["doc_id"]][0]]
    assert (
        np.mean([predictions[row["doc_id"]][1] == row["lang"] for row in held_out])
        >= 0.98
    )


def test_byte_bpe_digests(rows_of, texts):
    ids = {
        i: brute_force.byte_encoding().encode_ordinary(text or "")
        for i, text in texts.items()
    }
    assert rows_of(
        queries.byte_bpe_digests, "n_tokens", "ids_sha256", "decoded_sha256"
    ) == {
        i: (len(ids[i]), sha256(np.array(ids[i], "<u4")), sha256(text or ""))
        for i, text in texts.items()
    }


def test_token_file_digests(rows_of, texts):
    tokenizer = brute_force.tokenizer(queries.WORD_TOKENIZER_FILE)
    expected = {}
    start = 0
    for doc_id in sorted(texts):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
    assert (
        rows_of(queries.token_file_digests, "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_url_verdicts(spark, rows_of, data_dir):
    actual = rows_of(queries.url_verdicts, "host", "path", "rule", "verdict")
    rules = collect_sorted_tuples(spark.sql(queries.URL_RULES))
    for page in read_table_records(data_dir, "pages"):
        *expected, verdict = brute_force.match_url_rule(page["url"], rules)
        assert actual[page["page_id"]] in [
            (*expected, verdict or v) for v in ("allow", "block")
        ]


def test_personal_data_spans(rows_of, texts):
    kinds = ("email", "ip", "card", "phone")
    spans_by_doc_id = {
        i: ",".join(brute_force.find_base_spans(text)) for i, text in texts.items()
    }
    assert rows_of(
        queries.personal_data_spans, "base_sha256", *(f"n_{k}" for k in kinds)
    ) == {
        i: (sha256(spans), *map(spans.count, kinds))
        for i, spans in spans_by_doc_id.items()
    }


def test_benchmark_overlaps(rows_of, texts, data_dir):
    items = [
        (row["item_id"], row["text"])
        for row in read_table_records(data_dir, "benchmark")
    ]
    columns = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows_of(queries.benchmark_overlaps, *columns) == {
        i: (
            n_words,
            n_hit,
            len(matched_items),
            sha256(",".join(matched_items)),
            n_hit > 0,
        )
        for i, (n_words, n_hit, matched_items) in brute_force.benchmark_hits(
            texts, items
        ).items()
    }


def test_near_duplicate_components(rows_of, texts):
    actual = rows_of(
        queries.near_duplicate_components, "n_shingles", "component_id", "n_links"
    )
    assert actual == brute_force.jaccard_components(texts)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [generate_text(seed, 300) for seed in range(8)]
    footer = generate_text("footer", 40)
    benchmark_text = generate_text("item", 15)
    near_duplicate = clean_texts[1][:1000] + clean_texts[1][1000:].replace(" ", "\n", 1)
    corpus = [
        f"{clean_texts[0]}\n{footer}",
        clean_texts[1],
        f"{clean_texts[2]}\n{replace_random_words(footer, 0, 1)}",
        clean_texts[3].replace(" ", "### "),
        clean_texts[1],
        near_duplicate,
        f"{clean_texts[4]} {benchmark_text}",
        None,
        *clean_texts[5:],
    ]
    documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = create_df(spark, "item_id long, text string", [(0, benchmark_text)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = index_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)), "token_ids")
    decode = brute_force.byte_encoding().decode
    assert {
        i: decode(np.frombuffer(ids, "<u4").tolist()) for i, ids in encoded.items()
    } == {
        **{0: corpus[0], 1: clean_texts[1], 2: clean_texts[2]},
        **dict(enumerate(clean_texts[5:], 8)),
    }
