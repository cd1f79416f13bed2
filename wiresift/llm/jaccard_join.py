"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If A is the incidence matrix of distinct texts by shingles, ``A @ A.T`` holds all pairwise
intersection sizes. Only the parts that can contain a link (a pair that meets the similarity
threshold) are computed:

1. Shingles that occur in only one text contribute to no intersection and are dropped.
2. Prefix filtering: with shingles sorted by ascending frequency, two linked texts must share one
   within the first ``size - ceil(threshold * size) + 1`` of each. A text with no shared shingle in
   its prefix has no links.
3. Each remaining text is assigned to one row block per leader of its prefix shingles. Co-occurring
   shingles share a leader, which keeps the block count low, and any two linked texts share a block.
4. Each block is split into tiles of bounded size, and each tile pair is multiplied by one task. The
   task converts intersection sizes to links and returns one row per text rather than per pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm import arrays, shingle_counts
from wiresift.llm.batches import arrow_schema, map_batches_to_struct, record_batch
from wiresift.llm.components import find_roots
from wiresift.llm.incidence import IncidenceMatrix, overlaps, smallest_connected
from wiresift.llm.rows import (
    fingerprint,
    filter_preserving_columns,
    with_joined_columns,
)
from wiresift.relational import checkpoint, enrich
from wiresift.scratch import ScratchTables
from wiresift.session import parallelism

_PROFILE_SCHEMA = (
    "key struct<high long, low long>, text_id long, doc_id long, copies long,"
    " size long, blocks array<long>, shared binary"
)
_LINK_SCHEMA = "text_id long, root long, n_links long"
_TEXT_BYTES_PER_COLUMN_BLOCK = 8 << 20
# When sizing tiles, a text counts as one row per this many shingles, rounded up.
_SHINGLES_PER_ROW = 1024


def jaccard_join(
    docs: DataFrame, width: int = 5, min_percent: int = 80, tile_rows: int = 768
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` (the component's minimum ``doc_id``).

    Texts are split on ASCII whitespace, with A-Z lower-cased. Each text becomes a set of
    ``width``-word shingles, compared by 64-bit hash; a shorter text forms a single shingle. Two
    rows are linked if their Jaccard similarity is greater than or equal to ``min_percent`` percent.

    A text that is null or has no words has no shingles or links. Every row is a separate document,
    so duplicate rows link to each other. Rows with a null id are compared, but their id is ignored
    when choosing ``component_id``. Identical texts are deduplicated before comparison. A group of n
    distinct near-duplicates requires n^2/2 product cells, distributed across tasks in tiles of
    about ``tile_rows`` rows.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent between 1 and 100")
    spark = docs.sparkSession
    with ScratchTables(spark) as scratch:
        texts, total_bytes = scratch.store_with(
            _distinct_texts(docs), F.sum(F.octet_length("text"))
        )
        n_blocks = max(
            parallelism(spark),
            math.ceil((total_bytes or 0) / _TEXT_BYTES_PER_COLUMN_BLOCK),
        )
        multiplier = _TileMultiplier(width, min_percent, n_blocks)
        counts = scratch.store(
            shingle_counts.find_shared_shingles(texts, width, n_blocks)
        )
        profiles = scratch.store(multiplier.profiles(texts, counts))
        links = scratch.store(multiplier.links(_tile_pairs(profiles, tile_rows)))
        roots = find_roots(links.select("text_id", "root"), scratch)
        text_stats = checkpoint(_classes(profiles, links, roots))

    def build_output_columns(stats: Column) -> dict[str, Column]:
        has_words = stats["size"] > 0
        return {
            "n_shingles": stats["size"],
            "component_id": F.when(has_words, stats["component_id"]).otherwise(
                F.col("doc_id")
            ),
            "n_links": F.when(has_words, stats["n_links"]).otherwise(0),
        }

    return with_joined_columns(docs, _text_key(), text_stats, build_output_columns)


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return the rows with the minimum ``doc_id`` in each `jaccard_join` component, unchanged."""
    return filter_preserving_columns(
        docs,
        lambda df: jaccard_join(df, width, min_percent).where(
            "doc_id <=> component_id"
        ),
    )


@dataclass(frozen=True)
class _TileMultiplier:
    width: int
    min_percent: int
    n_column_blocks: int

    def profiles(self, texts: DataFrame, counts: DataFrame) -> DataFrame:
        """Compute each text's shingle count, plus row blocks and shared shingles for candidates."""
        schema = arrow_schema(_PROFILE_SCHEMA)

        def profile_chunk(chunk: pa.Table, packed_counts: pa.Table) -> pa.Table:
            input_cols = {
                name: chunk[name].combine_chunks() for name in chunk.column_names
            }
            return pa.table(
                record_batch(
                    input_cols | self._profile(input_cols["text"], packed_counts),
                    schema,
                )
            )

        by_chunk = texts.groupBy("chunk").cogroup(counts.groupBy("chunk"))
        return by_chunk.applyInArrow(profile_chunk, _PROFILE_SCHEMA)

    def links(self, tile_pairs: DataFrame) -> DataFrame:
        """Return the local component root and link count of each linked text, per tile pair."""
        schema = arrow_schema(_LINK_SCHEMA)

        def multiply_tiles(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
            return pa.table(
                record_batch(self._multiply(texts, *(k.as_py() for k in key)), schema)
            )

        return tile_pairs.groupBy("block", "low", "high").applyInArrow(
            multiply_tiles, _LINK_SCHEMA
        )

    def _profile(self, texts: pa.Array, packed_counts: pa.Table) -> dict:
        matrix = IncidenceMatrix.of_shingles(texts, self.width)
        is_shared, counts, leaders = shingle_counts.look_up(
            packed_counts, matrix.columns, self.n_column_blocks
        )
        sizes = matrix.row_sizes()
        shared = matrix.where(is_shared)
        min_overlap = -(-self.min_percent * sizes // 100)
        prefix_lengths = np.maximum(shared.row_sizes() - min_overlap + 1, 0) * (
            sizes > 0
        )

        entry_idx = np.flatnonzero(prefix_lengths[shared.rows])
        by_frequency = entry_idx[
            np.lexsort((leaders[entry_idx], counts[entry_idx], shared.rows[entry_idx]))
        ]
        offsets = arrays.lengths_to_offsets(shared.where(entry_idx).row_sizes())
        prefix_idx = by_frequency[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
        memberships = np.unique(shared.rows[prefix_idx] << 32 | leaders[prefix_idx])
        block_offsets = np.searchsorted(memberships >> 32, np.arange(len(texts) + 1))
        return {
            "size": sizes,
            "blocks": pa.LargeListArray.from_arrays(
                block_offsets, memberships & 0xFFFFFFFF
            ),
            "shared": arrays.to_binary(shared.columns[by_frequency], offsets),
        }

    def _multiply(self, texts: pa.Table, block: int, low: int, high: int) -> dict:
        ids, sizes, copies, tiles = (
            texts[name].to_numpy() for name in ("text_id", "size", "copies", "tile")
        )
        left = np.flatnonzero(tiles == low)
        right = np.flatnonzero(tiles == high)
        left_shingles, left_blocks = left_matrices = _build_tile_matrices(
            texts.take(left), block
        )
        right_shingles, right_blocks = (
            left_matrices
            if low == high
            else _build_tile_matrices(texts.take(right), block)
        )

        # Equivalent to 100 * overlap >= min_percent * union, where union = |A| + |B| - overlap.
        threshold = self.min_percent * np.add.outer(sizes[left], sizes[right])
        is_linked = (100 + self.min_percent) * overlaps(
            left_shingles, right_shingles
        ) >= threshold
        # Link each pair only in the first block it shares, to avoid double counting.
        is_linked &= overlaps(left_blocks, right_blocks) == 0
        left_idx, right_idx = np.nonzero(
            np.triu(is_linked, 1) if low == high else is_linked
        )
        src, dst = left[left_idx], right[right_idx]

        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = smallest_connected(len(ids), src, dst)
        has_links = n_links > 0
        return {
            "text_id": ids[has_links],
            "root": ids[roots[has_links]],
            "n_links": n_links[has_links],
        }


def _build_tile_matrices(
    texts: pa.Table, block: int
) -> tuple[IncidenceMatrix, IncidenceMatrix]:
    """Build incidence matrices of texts by shared shingles and by row blocks before ``block``."""
    shingles, offsets = arrays.from_binary(texts["shared"].combine_chunks(), np.uint64)
    block_lists = texts["blocks"]
    blocks = IncidenceMatrix.of_rows(
        pc.list_flatten(block_lists).to_numpy(),
        pc.list_value_length(block_lists).to_numpy(),
    )
    return IncidenceMatrix.of_rows(shingles, np.diff(offsets)), blocks.where(
        blocks.columns < block
    )


def _text_key() -> Column:
    return F.struct(*fingerprint(F.coalesce("text", F.lit(""))))


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts, assign ids, and group consecutive rows into chunks of bounded size."""
    keyed = docs.select(_text_key().alias("key"), F.col("doc_id").cast("long"), "text")
    texts = keyed.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
    )
    # Each chunk is one Python worker batch, identified by its first text_id.
    batch_position = map_batches_to_struct(
        lambda batch: {"row": np.arange(len(batch))}, F.col("text"), "row long"
    )
    with_ids = texts.withColumns(
        {"place": batch_position, "text_id": F.monotonically_increasing_id()}
    )
    return with_ids.withColumn("chunk", F.col("text_id") - F.col("place.row")).drop(
        "place"
    )


def _tile_pairs(profiles: DataFrame, tile_rows: int) -> DataFrame:
    """Assign each row block member to a tile, and replicate it for each pair with that tile."""
    members = profiles.drop("key", "doc_id").withColumn("block", F.explode("blocks"))
    weighted_rows = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_ROW))
    tile_counts = members.groupBy("block").agg(
        F.ceil(weighted_rows / tile_rows).alias("n_tiles")
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    replicated = enrich(
        members, tile_counts.where("n_tiles > 1"), ["block"], "left"
    ).select(
        *members.columns,
        F.pmod(F.xxhash64("text_id"), n_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    pair_cols = {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
    return replicated.withColumns(pair_cols).drop("other")


def _classes(profiles: DataFrame, links: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(key, size, component_id, n_links)`` for each distinct text."""
    linked = (
        links.groupBy("text_id")
        .agg(F.sum("n_links").alias("to_other_texts"))
        .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
    )
    component_ids = (
        linked.join(profiles, "text_id")
        .groupBy("root")
        .agg(F.min("doc_id").alias("least_id"))
    )
    return profiles.join(linked.join(component_ids, "root"), "text_id", "left").select(
        "key",
        "size",
        F.coalesce("least_id", "doc_id").alias("component_id"),
        (F.coalesce("to_other_texts", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
