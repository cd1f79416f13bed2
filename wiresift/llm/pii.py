"""PII detection with weak supervision, using only built-in DataFrame functions.

Regexes generate candidate spans, and format, gazetteer, context and boundary labelers vote on each.
Spark counts the vote combinations across the corpus, expectation-maximisation estimates each
labeler's accuracy from those counts, and the resulting soft labels train the final classifier.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiresift.functions.columns import case_when, let
from wiresift.llm.pii_kinds import (
    NON_PII_CUES,
    KINDS,
    PROPOSERS,
    SpanProposer,
    regex_alternation,
)
from wiresift.llm.rows import row_key, with_joined_columns
from wiresift.llm.weak_labels import fit_label_model, fit_logistic
from wiresift.relational import checkpoint

LABELERS = ("format", "gazetteer", "context", "boundary")
_SHAPE_FEATURES = ("is_long", "is_quoted", "follows_label", "starts_sentence")
_CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanModel:
    """Fitted labeler accuracies, classifier weights and per-proposer biases."""

    accuracies: dict[str, float]
    weights: dict[str, float]
    biases: list[float]

    def probability(self) -> Column:
        """Return the probability that a candidate from `propose_spans` is PII."""
        weighted_sum = sum(
            F.col(name) * weight for name, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-weighted_sum - F.lit(self.biases)[F.col("proposer")]))


def find_pii(
    docs: DataFrame, threshold: float = 0.5, model: SpanModel | None = None
) -> DataFrame:
    """Add ``pii_spans``: ``(kind, start, end, base, probability)``, sorted by kind, then start.

    Positions are zero-based code point offsets, and ``end`` is exclusive. The ``base`` spans are
    e-mail and IPv4 addresses, card numbers and international phone numbers. They are always kept if
    they pass validation and always dropped otherwise. Any other span is kept if it has a positive
    labeler vote, its probability is at least ``threshold``, and it overlaps no base span.

    If ``model`` is omitted, one is fitted on ``docs``. Null or empty text has no spans. Duplicate
    rows (same id and text) are counted once and all receive the same spans.
    """
    candidates = checkpoint(propose_spans(docs))
    accepted = _filter_accepted_spans(candidates, model or fit(candidates), threshold)
    span = F.struct("kind", "start", "end", "base", "probability").alias("span")
    ranked_span = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")), span)
    sorted_spans = F.sort_array(F.collect_list(ranked_span))["span"]
    spans_by_key = accepted.groupBy("key").agg(sorted_spans.alias("spans"))
    return with_joined_columns(
        docs,
        row_key(),
        spans_by_key,
        lambda row: {"pii_spans": F.coalesce(row["spans"], F.array())},
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace `find_pii` spans in ``text`` with tags such as ``[EMAIL]``, merging overlaps."""

    def replace_spans(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_bytes = F.substring(
                inputs["points"], 4 * start + 1, 4 * (end - start)
            )
            return F.decode(utf32_bytes, "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            # Starts and ends are sorted independently, so a span starts a new merged interval if
            # all earlier spans have ended.
            prev_end = inputs["ends"][index]
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                prev_end <= span["start"],
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = F.substr(text, F.array_max(inputs["ends"]) + 1)
        return F.concat(
            F.array_join(F.transform(inputs["starts"], build_segment), ""), suffix
        )

    starts = F.transform(
        spans, lambda s: F.struct(*(s[n].alias(n) for n in ("start", "kind")))
    )
    prepared = F.struct(
        F.encode(text, "UTF-32").alias("points"),
        F.sort_array(starts).alias("starts"),
        F.sort_array(F.array_prepend(spans["end"], 0)).alias("ends"),
    )
    return F.when(F.size(spans) > 0, let(prepared, replace_spans)).otherwise(text)


def propose_spans(docs: DataFrame) -> DataFrame:
    """Return one row per candidate span with its document ``key``, votes and shape features."""
    # Deduplicate so that identical rows are not double-counted in the running offset.
    matches = _find_matches(docs).distinct().repartition("key")
    match_window = Window.partitionBy("key", "proposer").orderBy("number")
    end = F.sum(F.col("gap") + F.length("value")).over(match_window).cast("int")
    features = _labeler_votes() | {
        name: flag.cast("int") for name, flag in _shape_features().items()
    }
    return matches.select(
        "key",
        "proposer",
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        *(column.alias(name) for name, column in features.items()),
    )


def fit(candidates: DataFrame) -> SpanModel:
    """Fit a model on all `propose_spans` rows, using base match validation as ground truth.

    Only counts are collected to the driver, with at most one row per combination of proposer,
    votes and shape features.
    """
    feature_cols = [*LABELERS, *_SHAPE_FEATURES]
    pattern_counts = sorted(
        candidates.groupBy("proposer", *feature_cols).count().collect()
    )
    table = np.array(pattern_counts, np.int64).reshape(-1, len(feature_cols) + 2)
    proposers = table[:, 0]
    features = table[:, 1:-1]
    counts = table[:, -1]
    is_base = np.array([proposer.base for proposer in PROPOSERS])[proposers]
    gold_labels = features[:, feature_cols.index("format")] * is_base
    accuracies, soft_labels = fit_label_model(
        features[:, : len(LABELERS)], proposers, gold_labels, counts
    )
    weights = fit_logistic(
        np.hstack([features, np.eye(len(PROPOSERS))[proposers]]), soft_labels, counts
    )
    return SpanModel(
        dict(zip(LABELERS, accuracies.tolist())),
        dict(zip(feature_cols, weights.tolist())),
        weights[len(feature_cols) :].tolist(),
    )


def _find_matches(docs: DataFrame) -> DataFrame:
    """Return each proposer's matches with their index, preceding gap length and context."""
    hints = list(dict.fromkeys(proposer.hint for proposer in PROPOSERS))
    text = F.col("text")
    hint_flags = F.array(*map(text.rlike, hints))
    docs_with_hints = docs.select(
        row_key().alias("key"), "text", hint_flags.alias("has")
    )

    def extract_matches(proposer_id: int, proposer: SpanProposer) -> Column:
        def with_context(values: Column, gaps: Column) -> Column:
            return F.transform(
                values,
                lambda value, index: F.struct(
                    F.lit(proposer_id).alias("proposer"),
                    index.alias("number"),
                    value.alias("value"),
                    F.length(gaps[index]).alias("gap"),
                    F.substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias(
                        "before"
                    ),
                    F.substring(gaps[index + 1], 1, 1).alias("after"),
                ),
            )

        def locate_matches(values: Column) -> Column:
            located = let(
                F.split(text, proposer.pattern), lambda gaps: with_context(values, gaps)
            )
            return F.when(F.size(values) > 0, located)

        matches = let(
            F.regexp_extract_all(text, F.lit(proposer.pattern), 0), locate_matches
        )
        return F.when(F.col("has")[hints.index(proposer.hint)], matches)

    all_matches = F.array(
        *(extract_matches(i, proposer) for i, proposer in enumerate(PROPOSERS))
    )
    return docs_with_hints.select(
        "key", F.inline(F.flatten(F.array_compact(all_matches)))
    )


def _labeler_votes() -> dict[str, Column]:
    value = F.col("value")
    left_context = F.col("before")

    def vote(is_negative: Column, is_positive: Column) -> Column:
        return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)

    def matches_pattern(pattern: str | None) -> Column:
        return value.rlike(pattern) if pattern else F.lit(False)

    def is_preceded_by(cues: str) -> Column:
        return left_context.rlike(rf"(?iU)\b{regex_alternation(cues)}\W+(?:\w+\W+)?\z")

    labeling_functions = {
        "format": lambda p: 2 * p.check(value).cast("int") - 1 if p.check else F.lit(0),
        "gazetteer": lambda p: vote(
            matches_pattern(p.excluded), matches_pattern(p.known)
        ),
        "context": lambda p: vote(is_preceded_by(NON_PII_CUES), is_preceded_by(p.cues)),
    }
    votes = {
        name: case_when(
            (F.col("proposer") == i, labeler(p)) for i, p in enumerate(PROPOSERS)
        )
        for name, labeler in labeling_functions.items()
    }
    is_mid_word = left_context.rlike(r"[\p{L}\p{N}]\z") | F.col("after").rlike(
        r"[\p{L}\p{N}]"
    )
    return votes | {"boundary": vote(is_mid_word, F.lit(False))}


def _shape_features() -> dict[str, Column]:
    left_context = F.col("before")
    return {
        "is_long": F.length("value") >= 24,
        "is_quoted": left_context.rlike(r"[\"']\z"),
        "follows_label": left_context.rlike(r"[:=][ \"']*\z"),
        "starts_sentence": left_context.rlike(r"(?:\A|\n|[.!?] )\z"),
    }


def _filter_accepted_spans(
    candidates: DataFrame, model: SpanModel, threshold: float
) -> DataFrame:
    proposer = F.col("proposer")
    is_base = F.col("base")
    scored = candidates.withColumns(
        {
            "kind": F.lit([p.kind for p in PROPOSERS])[proposer],
            "base": F.lit([p.base for p in PROPOSERS])[proposer],
        }
    ).withColumn("probability", F.when(is_base, 1.0).otherwise(model.probability()))
    is_likely_pii = (F.greatest(*LABELERS) > 0) & (F.col("probability") >= threshold)
    valid_spans = scored.where(
        F.when(is_base, F.col("format") > 0).otherwise(is_likely_pii)
    )

    doc_window = Window.partitionBy("key")
    prev_end = F.max(F.when(is_base, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps = F.coalesce(
        (prev_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return valid_spans.withColumn("overlaps", overlaps).where(
        is_base | ~F.col("overlaps")
    )
