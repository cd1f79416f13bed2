"""Tests for fuzzy line deduplication and the underlying union-find."""

import random

import pytest
from pyspark.sql import functions as F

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
from wiresift.llm.components import find_roots
from wiresift.llm.line_dedup import dedupe_lines
from wiresift.llm.minhash import MinHash
from wiresift.scratch import ScratchTables

pytestmark = pytest.mark.usefixtures("no_python_workers")


def test_find_roots_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, n) for n in range(1000, 1500)),
        (7, 7),
        (900, 900),
    ]
    expected_roots = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchTables(spark) as scratch:
        roots = collect_sorted_tuples(
            find_roots(create_df(spark, "a long, b long", edges * 2), scratch)
        )
    assert roots == sorted(
        (node, root) for node, root in expected_roots.items() if node != root
    )


def test_dedupe_lines_matches_brute_force(spark):
    rng = random.Random(2)
    originals = [generate_text(seed, rng.randint(25, 60)) for seed in range(25)]
    edit_chain = [generate_text("drift", 60)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 1))
    similar_lines = [
        replace_random_words(generate_text("family", 50), seed, 1 + seed % 7)
        for seed in range(150)
    ]
    variants = [
        replace_random_words(line, seed, 1) for seed, line in enumerate(originals)
    ]
    lines = [
        *originals,
        *originals[:9],
        *variants,
        *edit_chain,
        *similar_lines,
        *["", " ", "Ok."] * 9,
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    ] + EDGE_CASE_TEXTS
    deduped_texts = index_by_doc_id(dedupe_lines(documents(spark, texts)), "text")
    assert deduped_texts == brute_force.deduplicated_lines(dict(enumerate(texts)))


def test_finds_near_duplicates_among_distinct_templated_lines(spark):
    templated_lines = [
        f"{generate_text('template', 36)} {generate_text(seed, 12)}"
        for seed in range(700)
    ]
    texts = [*templated_lines, *(line + "!" for line in templated_lines[::35])]
    deduped_texts = index_by_doc_id(dedupe_lines(documents(spark, texts)), "text")
    assert [deduped_texts[n] for n in range(len(texts))] == templated_lines + [""] * 20


def test_threshold_is_inclusive_and_line_counts_are_reported(spark):
    line = "".join(map(chr, range(0x400, 0x400 + 107)))
    reversed_line = line[::-1]
    texts = [
        f"{line}\n\n{reversed_line}",
        f"{line[:87]}\n \n{reversed_line[:86]}\n{reversed_line}",
    ]
    deduped_df = dedupe_lines(
        documents(spark, texts), minhash=MinHash(bands=20, rows=2)
    )
    assert index_by_doc_id(deduped_df, "text", "n_lines", "n_removed_lines") == {
        0: (texts[0], 2, 0),
        1: (f" \n{reversed_line[:86]}", 3, 2),
    }


def test_preserves_distinct_lines_with_null_or_duplicate_ids(spark):
    rows = [(None, "a\nb"), (1, "b\nc"), (1, "b\nc"), (1, "d\na")]
    deduped_df = dedupe_lines(
        create_df(spark, DOCUMENT_SCHEMA, [(*row, None, None) for row in rows])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (None, "a\nb"),
        (1, "c"),
        (1, "c"),
        (1, "d"),
    ]


def test_lsh_bands_have_high_recall_at_threshold(spark):
    rng, lines = random.Random(3), []
    for pair in range(1500):
        n_shingles = rng.choice([10, 40, 300])
        line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n_shingles + 7))
        lines += [(pair, 0, line), (pair, 1, line[: n_shingles * 4 // 5 + 7])]
    band_rows = collect_sorted_tuples(
        MinHash().with_bands(create_df(spark, "pair int, side int, line string", lines))
    )
    bands = {(pair, side): set(keys) for pair, side, *keys in band_rows}
    assert (
        sum(bool(bands[pair, 0] & bands[pair, 1]) for pair in range(1500))
        >= 0.985 * 1500
    )


def test_deduplicates_repetitive_lines_regardless_of_length(spark):
    phrase = f"{generate_text('refrain', 12)} "
    texts = [phrase * 3, phrase * 200, "=" * 900, "=" * 40, "-" * 900]
    deduped_texts = index_by_doc_id(dedupe_lines(documents(spark, texts)), "text")
    assert [deduped_texts[n] for n in range(len(texts))] == [
        texts[0],
        "",
        texts[2],
        "",
        texts[4],
    ]


def test_with_most_bands_is_exact_except_for_nulls_on_repetitive_lines(spark):
    minhash = MinHash()
    text = generate_text("any length", 900)
    regular_lines = [text[:length] for length in (*range(1, 110), 700, len(text))]
    lines_df = create_df(
        spark,
        "n int, line string",
        list(enumerate([*regular_lines, "=" * 900, "ab " * 400])),
    )
    exact_bands = collect_sorted_tuples(minhash.with_bands(lines_df))
    null_bands = [
        (n, *[None] * minhash.bands) for n, *_ in exact_bands[len(regular_lines) :]
    ]
    assert (
        collect_sorted_tuples(minhash.with_most_bands(lines_df))
        == exact_bands[: len(regular_lines)] + null_bands
    )

    masks = [random.Random(seed).getrandbits(64) - (1 << 63) for seed in range(40)]
    min_hashes = [
        F.expr(
            f"array_min(transform(hashes, hash -> shiftleft(hash, {shift}) ^ {mask}L))"
        )
        for shift, mask in enumerate(masks)
    ]
    hashed_df = lines_df.select("n", minhash.shingles(F.col("line")).alias("hashes"))
    bands = (
        F.xxhash64(F.lit(b), *min_hashes[b::10]).alias(f"band_{b}") for b in range(10)
    )
    assert exact_bands == collect_sorted_tuples(hashed_df.select("n", *bands))
