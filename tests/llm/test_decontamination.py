"""Tests for benchmark contamination detection using suffix arrays."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text
from tests.support import create_df, collect_sorted_tuples
from wiresift.llm.decontamination import find_contamination, remove_contaminated
from wiresift.llm.suffix_array import BREAK, ITEM_END, SuffixArray

BENCHMARK_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None)
@given(
    *(
        st.lists(st.sampled_from([sentinel, 1, 1, 1, 2]))
        for sentinel in (BREAK, ITEM_END)
    )
)
def test_finds_each_maximal_match_once(shard, benchmark):
    shard, benchmark = [*shard, BREAK], [*benchmark, ITEM_END]
    expected = []
    for i, j in np.ndindex(len(benchmark), len(shard)):
        length = next(
            n for n, (a, b) in enumerate(zip(benchmark[i:], shard[j:])) if a != b
        )
        if length >= 2 and benchmark[i - 1] != shard[j - 1]:
            expected.append((i, j, length))
    suffix_array = SuffixArray(np.array(shard), len(benchmark))
    groups = suffix_array.maximal_matches(
        np.array(benchmark), np.full(len(benchmark), 2)
    )
    assert (
        sorted((*pair, n) for *starts, n in groups for pair in zip(*starts)) == expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 900])
def test_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(5)
    long_items = [generate_text(seed, 30) for seed in range(10)]
    items = [
        *enumerate(long_items),
        *[
            (3, long_items[3]),
            (10, long_items[0][:150]),
            (11, "Tiny item!"),
            (12, "la " * 14),
        ],
        *[(13, None), (14, " ... "), (None, "École")],
    ]
    texts = [*EDGE_CASE_TEXTS, "a TINY, item; tiny itemised", "la " * 9, "la " * 5000]
    for seed in range(60):
        excerpts = [
            rng.choice(long_items).split()[rng.randrange(24) :] for _ in range(2)
        ]
        texts.append(
            f"{generate_text(99 + seed, 5)} {'-'.join(excerpts[0]).upper()}\n{' '.join(excerpts[1])}"
        )
    result_df = find_contamination(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        10,
        block_bytes,
    )
    hits = index_by_doc_id(
        result_df,
        "n_words",
        "n_hit",
        F.sort_array(F.array_distinct("passages.item_id")),
    )
    assert hits == brute_force.benchmark_hits(dict(enumerate(texts)), items)


def test_locates_longest_match_and_removes_contaminated_document(spark):
    item = generate_text("item", 40)
    texts = [
        f"{generate_text(1, 7)} {' '.join(item.split()[4:29])} {generate_text(2, 3)}",
        generate_text(3, 50),
    ]
    docs = documents(spark, texts)
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, [(8, item)])
    passage = dict(start=7, end=32, item_id="8", longest=25, longest_at=7, item_at=4)
    assert index_by_doc_id(find_contamination(docs, benchmark_df), "passages") == {
        0: [passage],
        1: [],
    }
    assert collect_sorted_tuples(remove_contaminated(docs, benchmark_df)) == [
        (1, texts[1], "en", "web")
    ]
    assert remove_contaminated(docs, benchmark_df.limit(0)).count() == 2
