"""Detect and remove training documents that contain benchmark text.

The corpus is split into shards of whole documents. Each task builds a suffix array of its shard and
searches it for every suffix of every benchmark item, so the corpus is never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm import arrays
from wiresift.llm.batches import WorkerCache, map_batches_to_struct
from wiresift.llm.rows import (
    filter_preserving_columns,
    row_key,
    with_struct_fields,
    with_joined_columns,
)
from wiresift.llm.suffix_array import BREAK, ITEM_END, SuffixArray
from wiresift.llm.words import NOT_ALPHANUMERIC, Words
from wiresift.relational import checkpoint, checkpoint_with_aggregates, union_all

_PASSAGE_SCHEMA = (
    "start long, end long, item_id string, longest long, longest_at long, item_at long"
)
_MATCHES_SCHEMA = f"n_words long, passages array<struct<{_PASSAGE_SCHEMA}>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``n_words``, ``passages``, ``n_hit`` (words covered by passages) and ``contaminated``.

    Words are runs of ASCII letters, digits and characters of other scripts, with A-Z lower-cased. A
    match is at least ``window`` consecutive words of an item in ``benchmark(item_id, text)``, or
    the whole item if it is shorter. A passage merges overlapping matches of one item into the word
    range ``[start, end)``. Its ``longest`` match (the first, on ties) starts at word offset
    ``longest_at`` in the document and ``item_at`` in the item.

    Null and empty texts have no words and never match. Duplicate items count once, and a null
    ``item_id`` is treated as the empty string. The benchmark is broadcast in blocks of about
    ``block_bytes``; each additional block requires another scan of the corpus.
    """
    first_block, *other_blocks = _blocks(benchmark, block_bytes)
    matches = with_struct_fields(docs, _search_block(first_block, window))
    if other_blocks:
        matches = with_joined_columns(
            matches,
            row_key(),
            _passages_by_row(docs, other_blocks, window),
            _add_passages,
        )
    with_hit_counts = matches.withColumn(
        "n_hit", _count_covered_words(F.col("passages"))
    )
    return with_hit_counts.withColumn("contaminated", F.size("passages") > 0)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the remaining rows unchanged."""
    return filter_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, window).where("not contaminated"),
    )


class _BenchmarkIndex:
    """A block of benchmark items encoded as word ids, each item terminated by `ITEM_END`."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = Words(items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True)
        encoded = words.strings().dictionary_encode()
        self._names = items["item_id"].combine_chunks()
        self._vocabulary = encoded.dictionary
        self._ids, self._starts = _append_terminators(
            encoded.indices.to_numpy() + 1, words, ITEM_END
        )
        self._item_of = arrays.row_indices(words.counts + 1)
        self._shortest = np.minimum(words.counts, window)[self._item_of]
        self._longest = words.counts.max(initial=1)

    def find_in(self, texts: pa.Array) -> dict:
        """Return the word count and matching passages for each text in a shard."""
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        # Out-of-vocabulary words can never match, so they all map to BREAK.
        word_ids = pc.add(pc.index_in(words.strings(), self._vocabulary), 1).fill_null(
            BREAK
        )
        shard, text_starts = _append_terminators(word_ids.to_numpy(), words, BREAK)
        start, end, longest, longest_at, benchmark_pos = self._passages(shard)
        text_start = text_starts[np.searchsorted(text_starts, start, "right") - 1]
        item_idx = self._item_of[benchmark_pos]
        passages = pa.record_batch(
            {
                "start": start - text_start,
                "end": end - text_start,
                "item_id": self._names.take(item_idx),
                "longest": longest,
                "longest_at": longest_at - text_start,
                "item_at": benchmark_pos - self._starts[item_idx],
            }
        )
        offsets = np.searchsorted(start, text_starts).astype(np.int32)
        return {
            "n_words": words.counts,
            "passages": pa.ListArray.from_arrays(offsets, passages.to_struct_array()),
        }

    def _passages(self, shard: np.ndarray) -> np.ndarray:
        """Find matches and merge them into passages, sorted by start and end.

        The result has five rows: passage start, passage end, and the longest match's length, shard
        offset and benchmark offset.
        """
        index = SuffixArray(shard, self._longest)
        matches = index.maximal_matches(self._ids, self._shortest)
        groups = [np.stack(np.broadcast_arrays(*group)) for group in matches]
        if not groups:
            return np.empty((5, 0), np.int64)
        benchmark_pos, start, length = np.hstack(groups)
        # Shift each item's matches into a disjoint range so one pass can merge all intervals.
        shifted = start + self._item_of[benchmark_pos] * len(shard)
        order = np.lexsort((benchmark_pos, shifted))
        benchmark_pos = benchmark_pos[order]
        start = start[order]
        length = length[order]
        shifted = shifted[order]
        starts_passage = shifted >= np.append(
            0, np.maximum.accumulate(shifted + length)[:-1]
        )
        first_idx = np.flatnonzero(starts_passage)
        best_idx = np.lexsort((-length, np.cumsum(starts_passage)))[first_idx]
        end = np.maximum.reduceat(start + length, first_idx)
        passages = np.stack(
            [
                start[first_idx],
                end,
                length[best_idx],
                start[best_idx],
                benchmark_pos[best_idx],
            ]
        )
        return passages[:, np.lexsort((end, start[first_idx]))]


def _append_terminators(
    ids: np.ndarray, words: Words, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Insert ``terminator`` after each text in ``ids``, and return the new ids and text offsets."""
    return np.insert(ids, words.offsets[1:], terminator), arrays.lengths_to_offsets(
        words.counts + 1
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text").fillna("").distinct()
    )
    total_bytes = F.sum(F.octet_length("item_id") + F.octet_length("text"))
    items, totals = checkpoint_with_aggregates(items, size=total_bytes)
    n_blocks = math.ceil((totals["size"] or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.where(block_id == i) for i in range(n_blocks)]


def _search_block(block: DataFrame, window: int) -> Column:
    table = block.toArrow()
    index_cache = WorkerCache(
        block.sparkSession, lambda: _BenchmarkIndex(table, window)
    )
    return map_batches_to_struct(
        lambda texts: index_cache.get().find_in(texts), F.col("text"), _MATCHES_SCHEMA
    )


def _passages_by_row(
    docs: DataFrame, blocks: list[DataFrame], window: int
) -> DataFrame:
    def scan_corpus(block: DataFrame) -> DataFrame:
        matches = docs.select(
            row_key().alias("key"), _search_block(block, window).alias("found")
        )
        return checkpoint(
            matches.select("key", F.explode("found.passages").alias("passage"))
        )

    by_row = union_all(map(scan_corpus, blocks)).groupBy("key")
    return by_row.agg(F.collect_set("passage").alias("passages"))


def _add_passages(more: Column) -> dict[str, Column]:
    combined = F.concat("passages", F.coalesce(more["passages"], F.array()))
    return {"passages": F.sort_array(combined)}


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by at least one passage. ``passages`` must be sorted by start."""

    def merge(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc[1], passage["end"])
        return F.array(acc[0] + max_end - F.greatest(acc[1], passage["start"]), max_end)

    return F.aggregate(passages, F.lit([0, 0]).cast("array<long>"), merge)[0]
