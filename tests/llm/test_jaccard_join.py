"""Tests for the Jaccard self-join and its sparse matrix products."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples
from wiresift.llm.incidence import IncidenceMatrix, overlaps, smallest_connected
from wiresift.llm.jaccard_join import jaccard_join, remove_near_duplicates

RESULT_COLUMNS = ("n_shingles", "component_id", "n_links")


def test_overlaps_match_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    density = rng.choice([0, 0.01, 0.05, 0.9], 5000)
    left = rng.random((90, 5000)) < density
    right = rng.random((70, 5000)) < density
    sparse = [
        IncidenceMatrix.of_rows(np.nonzero(dense)[1], dense.sum(axis=1))
        for dense in (left, right)
    ]
    np.testing.assert_array_equal(overlaps(*sparse), left.astype(float) @ right.T)


def test_task_local_components_match_brute_force():
    src, dst = np.random.default_rng(1).integers(0, 400, (2, 300))
    expected_roots = brute_force.connected_components(range(400), zip(src, dst))
    assert smallest_connected(400, src, dst).tolist() == list(expected_roots.values())


@pytest.mark.parametrize(("width", "percent", "tile_rows"), [(5, 80, 16), (2, 45, 768)])
def test_jaccard_join_matches_brute_force(spark, width, percent, tile_rows):
    rng = random.Random(4)
    passages = [generate_text(seed, 30) for seed in range(6)]
    edit_chain = [generate_text("drift", 120)]
    for step in range(15):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *(
            replace_random_words(generate_text("family", 110), seed, seed % 4)
            for seed in range(120)
        ),
        *(" ".join(rng.sample(passages, rng.randint(3, 6))) for _ in range(60)),
        *(f"{passages[0]} {generate_text(100 + seed, seed % 9)}" for seed in range(40)),
        *edit_chain,
        *[
            "one two",
            "ONE\ttwo\n",
            "one two one",
            "a a a a a",
            "a a a a a a a",
            "É",
            "é",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    joined_df = jaccard_join(documents(spark, texts), width, percent, tile_rows)
    expected = brute_force.jaccard_components(dict(enumerate(texts)), width, percent)
    assert index_by_doc_id(joined_df, *RESULT_COLUMNS) == expected


def test_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{i}" for i in range(400_004)]
    texts = [" ".join(words), " ".join(words[:320_004]), " ".join(words[80_001:])]
    assert collect_sorted_tuples(
        remove_near_duplicates(documents(spark, texts)), "doc_id"
    ) == [(0,), (2,)]


def test_treats_rows_with_null_or_duplicate_ids_as_separate_documents(spark):
    rows = [
        (None, "a b"),
        (5, "A B"),
        (5, "c"),
        (5, "c"),
        (2, "c"),
        (None, "d"),
        (3, None),
    ]
    joined_df = jaccard_join(
        create_df(spark, DOCUMENT_SCHEMA, [(*row, None, None) for row in rows])
    )
    assert collect_sorted_tuples(
        joined_df, "text", "doc_id", "component_id", "n_links"
    ) == [
        (None, 3, 3, 0),
        ("A B", 5, 5, 1),
        ("a b", None, 5, 1),
        ("c", 2, 2, 2),
        ("c", 5, 2, 2),
        ("c", 5, 2, 2),
        ("d", None, None, 0),
    ]
