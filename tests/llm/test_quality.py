"""Tests for quality rules, the quality classifier and language identification."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    index_by_doc_id,
    documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples
from wiresift.llm import language_id, quality_classifier, quality_rules
from wiresift.llm.sampling import sample_labelled_docs

LABELLED_SCHEMA = "doc_id long, text string, label {}"


def generate_symbol_heavy_text(seed):
    return generate_text(seed, 60).replace(" ", " | ", 30)


def generate_low_quality_text(seed):
    text = generate_text(seed, 30 + seed % 200)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        text[:20] * 40,
    ][seed % 3]


def test_quality_metrics_match_reference_counts(spark):
    rng = random.Random(7)
    fragments = ["a", "b", "é#", "\n", "\n", " ", " ", "\r", "one two three four five "]
    texts = [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, "long line\n" * 250_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(200)]
    expected = {n: brute_force.quality_counts(text) for n, text in enumerate(texts)}
    actual = index_by_doc_id(
        quality_rules.compute_quality_metrics(documents(spark, texts)), *expected[0]
    )
    assert actual == {n: tuple(counts.values()) for n, counts in expected.items()}


@pytest.mark.parametrize("broadcast", [True, False])
def test_thresholds_are_per_group_with_fallback_for_small_groups(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_fits_a_broadcast")
    inliers = [(generate_text(n, 60), "en", "web") for n in range(300)]
    inliers += [(generate_symbol_heavy_text(n), "en", "tables") for n in range(60)]
    inliers += [
        (generate_text(0, 60), "en", "rare"),
        (generate_text(0, 60), None, None),
    ]
    outliers = [
        (generate_symbol_heavy_text(0), *group)
        for group in (("en", "web"), ("en", "rare"), (None, None))
    ]
    rows = [*inliers, *outliers, ("too short", "xx", "web")]
    docs = create_df(spark, DOCUMENT_SCHEMA, [(n, *row) for n, row in enumerate(rows)])
    assert sorted(
        index_by_doc_id(quality_rules.remove_low_quality(docs), "text")
    ) == list(range(len(inliers)))


def test_sampling_is_bounded_balanced_and_deterministic(spark):
    rows = [
        (n, f"text {n}", "rare" if n < 3 else "ab"[n % 9 == 0]) for n in range(3000)
    ]
    invalid_rows = [(None, "", "a"), (1, "", None)]
    labelled_df = create_df(
        spark, LABELLED_SCHEMA.format("string"), rows * 2 + invalid_rows
    )
    sample = collect_sorted_tuples(sample_labelled_docs(labelled_df, 60, balanced=True))
    assert Counter(label for label, *_ in sample) == {"a": 20, "b": 20, "rare": 3}
    assert sample == collect_sorted_tuples(
        sample_labelled_docs(labelled_df.repartition(7), 60, balanced=True)
    )


def test_classifier_predicts_quality_of_held_out_documents(spark):
    rows = [
        (
            n,
            *(
                (generate_low_quality_text(n), 0)
                if n % 4 == 0
                else (generate_text(n, 30 + n % 200), 1)
            ),
        )
        for n in range(600)
    ]
    labelled_df = create_df(
        spark, LABELLED_SCHEMA.format("int"), [*rows, (600, None, 0), (601, "", None)]
    )
    model = quality_classifier.fit(labelled_df.where("doc_id >= 200"), sample_size=300)
    assert len(model.vectors) == 300
    predictions = index_by_doc_id(
        quality_classifier.classify(labelled_df, model), "predicted"
    )
    assert all(predictions[doc_id] == label for doc_id, _, label in rows[:200])
    edge_case_scores = index_by_doc_id(
        quality_classifier.classify(documents(spark, EDGE_CASE_TEXTS), model), "score"
    )
    assert (
        all(0 <= score <= 1 for score in edge_case_scores.values())
        and edge_case_scores[0] == edge_case_scores[1]
    )


def test_classifier_includes_tied_neighbours_and_scores_half_without_labels(spark):
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA.format("int"),
        [(n, "same text", n // 3) for n in range(4)],
    )
    docs = documents(spark, ["same text"])
    for train_df, expected in (
        (labelled_df, (0.25, 0)),
        (labelled_df.limit(0), (0.5, 1)),
    ):
        scored_df = quality_classifier.classify(
            docs, quality_classifier.fit(train_df), neighbours=1
        )
        assert index_by_doc_id(scored_df, "score", "predicted")[0] == pytest.approx(
            expected
        )


def test_identifies_language_of_held_out_documents(spark):
    rows = [
        (n, generate_text(n, 4 + n % 90, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 150)
    ]
    invalid_rows = [(450, None, "xx"), (451, "123", "xx"), (452, "text", None)]
    labelled_df = create_df(
        spark, LABELLED_SCHEMA.format("string"), rows + invalid_rows
    )
    model = language_id.fit(
        labelled_df.where("doc_id >= 150"), sample_size=200, n_landmarks=30
    )
    assert model.languages == sorted(SYLLABLES)
    uppercase_df = labelled_df.withColumn("text", F.upper("text"))
    predictions = index_by_doc_id(
        language_id.identify_language(uppercase_df, model), "lang_pred", "score"
    )
    assert all(
        predictions[n][0] == lang and 0 < predictions[n][1] <= 1
        for n, _, lang in rows[:150]
    )
    assert predictions[450] == predictions[451] == ("und", 0)

    mixed_language_df = documents(
        spark, [f"{generate_text(0, 3, 'de')} {generate_text(0, 200_000, 'ru')}"]
    )
    assert index_by_doc_id(
        language_id.identify_language(mixed_language_df, model), "lang_pred"
    ) == {0: "ru"}


def test_language_is_undetermined_without_training_data(spark):
    model = language_id.fit(create_df(spark, LABELLED_SCHEMA.format("string"), []))
    assert index_by_doc_id(
        language_id.identify_language(documents(spark, ["text"]), model), "lang_pred"
    ) == {0: "und"}
