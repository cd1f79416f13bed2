"""Quality rules with adaptive thresholds per language and source.

`compute_quality_metrics` computes simple counts for each text. `fit_thresholds` summarises their
ratios with mergeable quantile sketches and derives interquartile range (IQR) bounds.
`apply_thresholds` joins the bounds back to the documents and flags the outliers.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm import arrays
from wiresift.llm.batches import map_batches_to_struct
from wiresift.llm.rows import (
    filter_preserving_columns,
    with_struct_fields,
    with_lookup_columns,
)
from wiresift.llm.words import WHITE_SPACE, Words
from wiresift.relational import checkpoint, enrich

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WORD_CHARACTERS = bytes(range(256)).translate(None, WHITE_SPACE + _CONTINUATION_BYTES)
_COUNTS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_stutters long, n_capitals long, n_non_letters long"
)


@dataclass(frozen=True)
class RatioRule:
    """An outlier rule on ``count / per`` that flags high values, and low ones if ``two_sided``.

    ``least_spread`` is a floor on the IQR. Without it, a group in which most documents score
    exactly zero would reject every document with a nonzero score.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio as an expression over the quality metric columns."""
        return F.col(self.count) / F.greatest(F.col(self.per), F.lit(1))


RATIO_RULES = (
    RatioRule("word_length", "word_chars", "n_words", 0.75, two_sided=True),
    RatioRule("symbols", "n_symbols", "n_words", 0.025),
    RatioRule("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    RatioRule("repeated_words", "n_repeat_words", "n_words", 0.06),
    RatioRule("stutters", "n_stutters", "n_words", 0.06),
    RatioRule("capitals", "n_capitals", "word_chars", 0.05),
    RatioRule("non_letters", "n_non_letters", "word_chars", 0.06),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. All are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols``
    counts `SYMBOLS`, ``n_capitals`` A to Z, and ``n_non_letters`` ASCII digits and punctuation.
    ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier line.
    ``n_repeat_words`` counts words in repeated eight-word windows, and ``n_stutters`` counts words
    equal to the previous word. ``base_failed`` flags text that is too short or too repetitive,
    regardless of its group.
    """
    metrics = with_struct_fields(
        docs, map_batches_to_struct(_compute_counts, F.col("text"), _COUNTS_SCHEMA)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def fit_thresholds(
    metrics: DataFrame,
    rules: Sequence[RatioRule] = RATIO_RULES,
    iqr_factor: float = 4.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``(lang, source, limits)`` with the lower and upper bound of each ratio per group.

    The bounds lie ``iqr_factor`` IQRs beyond the quartiles of the group's documents that pass the
    base rules. A group with fewer than ``min_group_size`` such documents falls back to its
    language's bounds, then to the corpus-wide bounds. Null is treated as a regular language or
    source value.
    """
    quartiles = [
        F.percentile_approx(r.value(), [0.25, 0.75], 1000).alias(r.name) for r in rules
    ]
    rollup_stats = checkpoint(
        metrics.where("not base_failed")
        .rollup("lang", "source")
        .agg(F.grouping_id().alias("level"), F.count("*").alias("size"), *quartiles)
    )
    limits = F.struct(
        *(_iqr_bounds(rule, iqr_factor).alias(rule.name) for rule in rules)
    )
    limits_or_null = F.when(F.col("size") >= min_group_size, limits)
    lang_key = F.struct("lang").alias("language")
    group_limits = rollup_stats.where("level = 0").select(
        "lang", "source", lang_key, limits_or_null.alias("own")
    )
    lang_limits = rollup_stats.where("level = 1").select(
        lang_key, limits_or_null.alias("of_language")
    )
    corpus_limits = rollup_stats.where("level = 3").select(limits).scalar()
    return enrich(group_limits, lang_limits, ["language"]).select(
        "lang",
        "source",
        F.coalesce("own", "of_language", corpus_limits).alias("limits"),
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[RatioRule] = RATIO_RULES
) -> DataFrame:
    """Add ``failed_rules``, listing the ratios outside the group's bounds, and the ``kept`` flag.

    Bounds are inclusive, and any ratio passes in a group without bounds. Duplicate rows get the
    same result.
    """

    def evaluate_rules(group: Column) -> dict[str, Column]:
        failures = [
            F.when(~r.value().between(limits["low"], limits["high"]), F.lit(r.name))
            for r in rules
            for limits in [group["limits"][r.name]]
        ]
        failed_rules = F.array_compact(F.array(*failures))
        return {
            "failed_rules": failed_rules,
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
        }

    join_key = F.struct("lang", "source")
    return with_lookup_columns(
        metrics,
        join_key,
        thresholds.select(join_key.alias("key"), "limits"),
        evaluate_rules,
    )


def remove_low_quality(docs: DataFrame) -> DataFrame:
    """Fit thresholds on ``docs`` and return the rows that pass, with their columns unchanged.

    Metrics are computed twice, to fit and to apply the thresholds, which is cheaper than persisting
    the texts.
    """

    def filter_by_quality(df: DataFrame) -> DataFrame:
        metrics = compute_quality_metrics(df)
        return apply_thresholds(metrics, fit_thresholds(metrics)).where("kept")

    return filter_preserving_columns(
        docs, filter_by_quality, ("doc_id", "text", "lang", "source")
    )


def _iqr_bounds(rule: RatioRule, iqr_factor: float) -> Column:
    q1, q3 = F.col(rule.name)[0], F.col(rule.name)[1]
    margin = iqr_factor * F.greatest(q3 - q1, F.lit(rule.least_spread))
    low = q1 - margin if rule.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (q3 + margin).alias("high"))


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    n_lines, n_distinct_lines = _count_lines(words)
    hashes = words.hashes()
    is_repeated = words.in_repeated_window(hashes, REPEAT_WINDOW)
    equals_previous = ~(
        arrays.run_starts(hashes) | arrays.run_starts(arrays.row_indices(words.counts))
    )
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(_WORD_CHARACTERS),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": arrays.row_sums(is_repeated, words.offsets),
        "n_lines": n_lines,
        "n_stutters": arrays.row_sums(equals_previous, words.offsets),
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
        "n_non_letters": words.count_bytes(
            (string.digits + string.punctuation).encode()
        ),
    }


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_words = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, lengths = starts[has_words], (ends - starts)[has_words]
    text_idx = np.searchsorted(words.text_offsets, starts, "right") - 1
    keys = arrays.hash_slices(words.data, starts, lengths) + text_idx.astype(np.uint64)
    _, first_idx = np.unique(keys, return_index=True)
    n_texts = len(words.counts)
    return np.bincount(text_idx, minlength=n_texts), np.bincount(
        text_idx[first_idx], minlength=n_texts
    )
