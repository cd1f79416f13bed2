"""Compute each shingle's document frequency and return it to the chunks that contain the shingle.

Each chunk pre-aggregates its shingles and emits one packet of partial counts per block, a hash
partition of the shingles. Each block sums its partial counts and returns totals only for shingles
that occur in at least two texts. This limits skew: even a shingle found in every text adds just one
entry per chunk to its block.

Shingles are keyed by their block and 32 bits of their hash. Colliding shingles are counted
together, so counts can be overestimated but never underestimated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wiresift.llm import arrays
from wiresift.llm.batches import arrow_schema, record_batch
from wiresift.llm.incidence import IncidenceMatrix

_PACKET_SCHEMA = "chunk long, block long, keys binary, counts binary, leaders binary"
_LOW_32_BITS_MASK = 0xFFFFFFFF


def find_shared_shingles(
    texts: DataFrame, shingle_size: int, n_blocks: int
) -> DataFrame:
    """Build count packets for `look_up` from ``(chunk, text_id, text)`` rows clustered by chunk."""
    schema = arrow_schema(_PACKET_SCHEMA)

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_starts = np.flatnonzero(arrays.run_starts(batch["chunk"].to_numpy()))
            for start, stop in pairwise([*chunk_starts, len(batch)]):
                yield record_batch(
                    _count_chunk_shingles(batch[start:stop], shingle_size, n_blocks),
                    schema,
                )

    def merge_counts(packets: pa.Table) -> pa.Table:
        return pa.table(record_batch(_aggregate_block_counts(packets), schema))

    partial_counts = texts.select("chunk", "text_id", "text").mapInArrow(
        count_per_chunk, _PACKET_SCHEMA
    )
    return partial_counts.groupBy("block").applyInArrow(merge_counts, _PACKET_SCHEMA)


def look_up(
    packets: pa.Table, shingles: np.ndarray, n_blocks: int
) -> tuple[np.ndarray, ...]:
    """Return a mask of a chunk's shared ``shingles``, and the counts and leaders of those shingles.

    A shingle's leader is the minimum 32-bit text id hash among the texts that contain it.
    """
    low_bits, counts, leaders, sizes = _unpack(packets)
    shared_keys = np.repeat(packets["block"].to_numpy(), sizes) << 32 | low_bits
    order = np.argsort(shared_keys)
    keys = _keys(shingles, n_blocks)
    positions = np.searchsorted(shared_keys[order], keys)
    is_shared = np.append(shared_keys[order], -1)[positions] == keys
    match_idx = order[positions[is_shared]]
    return is_shared, counts[match_idx], leaders[match_idx]


def _keys(shingles: np.ndarray, n_blocks: int) -> np.ndarray:
    block = (shingles & _LOW_32_BITS_MASK) * n_blocks >> 32
    return (block << 32 | shingles >> 32).view(np.int64)


def _count_chunk_shingles(
    texts: pa.RecordBatch, shingle_size: int, n_blocks: int
) -> dict:
    matrix = IncidenceMatrix.of_shingles(texts["text"], shingle_size)
    id_hashes = arrays.mix(texts["text_id"].to_numpy()).astype(np.uint32)
    keys = _keys(matrix.columns, n_blocks)
    # The columns are sorted, so a stable sort by block leaves the keys sorted.
    order = np.argsort((keys >> 32).astype(np.min_scalar_type(n_blocks)), kind="stable")
    key_starts = np.flatnonzero(arrays.run_starts(keys := keys[order]))
    counts = np.diff(key_starts, append=len(keys))
    leaders = np.minimum.reduceat(id_hashes[matrix.rows[order]], key_starts)
    blocks = keys[key_starts] >> 32
    block_starts = np.flatnonzero(arrays.run_starts(blocks))
    routing_cols = {
        "chunk": np.full(len(block_starts), texts["chunk"][0].as_py()),
        "block": blocks[block_starts],
    }
    return routing_cols | _pack(
        keys[key_starts], counts, leaders, np.append(block_starts, len(blocks))
    )


def _aggregate_block_counts(packets: pa.Table) -> dict:
    keys, counts, leaders, sizes = _unpack(packets)
    # Packing each key with its index and sorting directly is faster than argsort.
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    is_run_start = arrays.run_starts(indexed_keys >> 32)
    order = indexed_keys.astype(np.uint32)
    is_shared = arrays.has_adjacent_duplicate(is_run_start) | (counts > 1)[order]
    order = order[is_shared]
    is_run_start = is_run_start[is_shared]
    key_starts = np.flatnonzero(is_run_start)
    totals = np.minimum(
        np.add.reduceat(counts[order], key_starts, dtype=np.int64), _LOW_32_BITS_MASK
    )
    min_leaders = np.minimum.reduceat(leaders[order], key_starts)

    input_order = np.argsort(order)
    entry_idx = order[input_order]
    shingle_idx = (np.cumsum(is_run_start) - 1)[input_order]
    output_sizes = np.diff(np.searchsorted(entry_idx, arrays.lengths_to_offsets(sizes)))
    routing_cols = {
        name: packets[name].to_numpy()[output_sizes > 0] for name in ("chunk", "block")
    }
    offsets = arrays.lengths_to_offsets(output_sizes[output_sizes > 0])
    return routing_cols | _pack(
        keys[entry_idx], totals[shingle_idx], min_leaders[shingle_idx], offsets
    )


def _pack(keys, counts, leaders, offsets: np.ndarray) -> dict[str, pa.Array]:
    columns = {"keys": keys, "counts": counts, "leaders": leaders}
    return {
        name: arrays.to_binary(v.astype(np.uint32), offsets)
        for name, v in columns.items()
    }


def _unpack(packets: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the flattened keys, counts and leaders, and the number of entries per packet."""
    (keys, offsets), (counts, _), (leaders, _) = (
        arrays.from_binary(packets[name].combine_chunks(), np.uint32)
        for name in ("keys", "counts", "leaders")
    )
    return keys, counts, leaders, np.diff(offsets)
