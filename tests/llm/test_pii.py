"""Tests for PII detection. All addresses, numbers, names and keys here are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_text
from wiresift.llm.pii import find_pii, redact
from wiresift.llm.weak_labels import fit_label_model

pytestmark = pytest.mark.usefixtures("no_python_workers")


def test_base_spans_match_reference_patterns(spark):
    rng = random.Random(8)
    fragments = [
        "a@b.example",
        "4111 1111 1111 1111",
        "192.0.2.1",
        "+1 (555) 555-0100",
        "256",
        "007",
    ]
    fragments += list("..@+-_ 1é😀\n")
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=12)) for _ in range(400)
    ]
    docs = documents(spark, texts)
    spans_by_doc_id = index_by_doc_id(find_pii(docs.union(docs)), "pii_spans")
    for doc_id, text in enumerate(texts):
        spans = [
            "{kind}:{start}:{end}".format(**span)
            for span in spans_by_doc_id[doc_id]
            if span["base"]
        ]
        assert spans == brute_force.find_base_spans(text), text


def test_long_inputs_run_in_linear_time_without_stack_overflow(spark):
    texts = ["a" * 500_000 + " @", "1 " * 250_000, "7" * 500_000, "x@" + "a." * 200_000]
    texts.append("a@b.example é " * 20_000)
    span_counts_df = find_pii(documents(spark, texts)).withColumn(
        "n", F.size("pii_spans")
    )
    assert index_by_doc_id(span_counts_df, "n") == {0: 0, 1: 0, 2: 0, 3: 1, 4: 20_000}


def test_weak_label_votes_add_spans_without_false_positives(spark):
    expected_redactions = {
        "😀 Dear Maria Musterfrau, write to maria@example.com.": "😀 Dear [NAME], write to [EMAIL].",
        "mail jo [at] example [dot] org today": "mail [EMAIL] today",
        "call (212) 555-0142 or +1 (212) 555-0143": "call [PHONE] or [PHONE]",
        'token = "a1b2c3d4e5f6a7b8c9d0e1f2a3b4"': 'token = "[SECRET]"',
        "IBAN DE89 3704 0044 0532 0130 00, SSN 123-45-6789": "IBAN [IBAN], SSN [SSN]",
        "from host 2001:db8::7 and 192.0.2.7": "from host [IP] and [IP]",
        "a@192.0.2.7 overlaps": "[EMAIL] overlaps",
    }
    clean_texts = [
        "The University Library opened in New Town at 12:30:45.",
        "commit a1b2c3d4e5f6a7b8c9d0e1f2a3b4, order 4111111111111112, part 000-12-3456",
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
    ]
    pii_df = find_pii(documents(spark, [*expected_redactions, *clean_texts]))
    results = index_by_doc_id(
        pii_df.withColumn("text", redact(F.col("text"), F.col("pii_spans"))), "text"
    )
    assert [results[n] for n in sorted(results)] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_expectation_maximisation_recovers_accuracies_without_labels():
    rng = np.random.default_rng(9)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65])
    true_labels = np.where(rng.random((50_000, 1)) < 0.4, 1, -1)
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    zeros = np.zeros(len(patterns), int)
    estimated_accuracies, _ = fit_label_model(patterns, zeros, zeros, counts)
    np.testing.assert_allclose(estimated_accuracies, accuracies, atol=0.015)
