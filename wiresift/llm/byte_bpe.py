"""Byte-level BPE using the ranks in a ``.tiktoken`` file, producing the same ids as tiktoken.

Ids and offsets are packed into binary columns as little-endian unsigned 32-bit integers, so
training code can read them with ``numpy.frombuffer`` and Spark avoids per-element processing.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm import arrays
from wiresift.llm.batches import WorkerCache, map_batches_to_struct, byte_lengths
from wiresift.llm.piece_cache import TOKEN_ID_DTYPE, PieceCache
from wiresift.llm.pretokenizer import Pretokenizer
from wiresift.llm.rows import valid_text, with_struct_fields
from wiresift.storage import read_text

_ENCODED_SCHEMA = "n_tokens long, token_ids binary, token_offsets binary"
_DECODED_SCHEMA = "decoded binary"
_NO_MERGE = np.iinfo(np.int32).max
# The vectorised merge takes quadratic time in piece length, so longer pieces use a heap instead.
_MAX_VECTORIZED_LENGTH = 48


def encode(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``token_offsets`` (each token's starting byte offset).

    Null or empty text yields no tokens, and special tokens are treated as ordinary text. Ties
    between pairs merge leftmost first. Each row is encoded independently, regardless of length.
    """
    return _apply_codec(
        docs_df, ranks_path, Codec.encode, valid_text(), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null ids decode to empty bytes.

    An out-of-vocabulary id raises an error.
    """
    return _apply_codec(
        encoded_df, ranks_path, Codec.decode, F.col("token_ids"), _DECODED_SCHEMA
    )


def round_trip(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Run `encode` followed by `decode` in the same Python worker."""
    return _apply_codec(
        docs_df,
        ranks_path,
        Codec.round_trip,
        valid_text(),
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
    )


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse lines containing a base64 token and its rank into a token-to-rank mapping."""
    rows = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class Codec:
    """Encodes and decodes batches of texts, merging each distinct piece only once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._token_lengths = byte_lengths(self._tokens)
        self._pretokenizer = Pretokenizer()
        self._cache = PieceCache(_Merger(ranks).merge)

    def encode(self, texts: pa.Array) -> dict:
        """Encode a batch of texts into ``n_tokens``, ``token_ids`` and ``token_offsets``."""
        packed_ids = self._cache.encode(*self._pretokenizer.split(texts))
        ids, offsets = arrays.from_binary(packed_ids, TOKEN_ID_DTYPE)
        counts = np.diff(offsets)
        starts = arrays.lengths_to_offsets(self._token_lengths.take(ids))
        token_offsets = starts[:-1] - np.repeat(starts[offsets[:-1]], counts)
        return {
            "n_tokens": counts,
            "token_ids": packed_ids,
            "token_offsets": arrays.to_binary(token_offsets.astype("<u4"), offsets),
        }

    def decode(self, packed_ids: pa.Array) -> dict:
        """Decode a batch of packed token ids into the ``decoded`` column."""
        ids, offsets = arrays.from_binary(packed_ids, TOKEN_ID_DTYPE)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, token_offsets = arrays.from_binary(tokens)
        return {"decoded": arrays.to_binary(data, token_offsets[offsets])}

    def round_trip(self, texts: pa.Array) -> dict:
        """Encode and then decode a batch of texts, returning the columns from both steps."""
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])


class _Merger:
    """Repeatedly merges the lowest-rank adjacent pair in each piece until no merge applies."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ids = zip(*merges, (np.iinfo(np.int64).max, _NO_MERGE))
        self._pairs = np.array(pair_keys)
        self._merged = np.array(merged_ids, np.int32)
        self._merged_bytes = self._rank_of(self._byte_ids[:, None], self._byte_ids)

    def merge(self, pieces: pa.Array) -> pa.Array:
        """Return packed token ids for each piece. A piece in the vocabulary maps to a single id."""
        data, offsets = arrays.from_binary(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # A piece never has more tokens than bytes, so its ids can be written at its byte offset.
        ids = np.full(len(data), -1, np.int32)
        ids[starts] = [self._ranks.get(piece, -1) for piece in np.asarray(pieces)]
        needs_merge = ids[starts] < 0
        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        self._merge_in_lockstep(
            data, starts[needs_merge & is_short], lengths[needs_merge & is_short], ids
        )
        for index in np.flatnonzero(needs_merge & ~is_short):
            merged_ids = self._merge_by_heap(pieces[index].as_py())
            ids[starts[index] : starts[index] + len(merged_ids)] = merged_ids
        is_token = ids >= 0
        return arrays.to_binary(
            ids[is_token].astype(TOKEN_ID_DTYPE),
            arrays.lengths_to_offsets(is_token)[offsets],
        )

    def _merge_in_lockstep(self, data, starts, lengths, ids) -> None:
        """Merge pieces with equal token counts in one matrix that loses a column per merge step."""
        max_width = int(lengths.max(initial=1))
        active_starts = np.empty(0, np.int64)
        parts = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_starts = starts[lengths == width]
            new_bytes = data[new_starts[:, None] + np.arange(width)]
            active_starts = np.append(active_starts, new_starts)
            parts = np.vstack([parts, self._byte_ids[new_bytes]])
            ranks = np.vstack(
                [ranks, self._merged_bytes[new_bytes[:, :-1], new_bytes[:, 1:]]]
            )
            done = ranks.min(axis=1) == _NO_MERGE
            ids[active_starts[done, None] + np.arange(width)] = parts[done]
            active_starts = active_starts[~done]
            parts, ranks = self._merge_best_pair(parts[~done], ranks[~done])
        ids[active_starts] = parts[:, 0]

    def _merge_best_pair(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        rows = np.arange(len(parts))
        best_pos = ranks.argmin(axis=1)
        is_before_best = np.arange(ranks.shape[1]) < best_pos[:, None]
        parts = np.where(is_before_best, parts[:, :-1], parts[:, 1:])
        parts[rows, best_pos] = ranks[rows, best_pos]
        ranks = np.where(is_before_best[:, :-1], ranks[:, :-1], ranks[:, 1:])
        for stale_pos in (best_pos - 1, best_pos):
            row = np.flatnonzero((stale_pos >= 0) & (stale_pos < ranks.shape[1]))
            col = stale_pos[row]
            ranks[row, col] = self._rank_of(parts[row, col], parts[row, col + 1])
        return parts, ranks

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_MERGE
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        candidates: list[tuple[int, int, int]] = []

        def push_candidate(split: int) -> None:
            if 0 < split < len(piece):
                start = start_by_end[split]
                end = end_by_start[split]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(candidates, (rank, start, end))

        for split in range(len(piece)):
            push_candidate(split)
        while candidates:
            _, start, end = heapq.heappop(candidates)
            if end_by_start.get(split := end_by_start.get(start)) == end:
                del end_by_start[split], start_by_end[split]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]


def _apply_codec(
    df: DataFrame, ranks_path: str, method: Callable, values: Column, ddl: str
) -> DataFrame:
    ranks = parse_ranks(read_text(df.sparkSession, ranks_path))
    codec = WorkerCache(df.sparkSession, lambda: Codec(ranks))
    return with_struct_fields(
        df, map_batches_to_struct(lambda batch: method(codec.get(), batch), values, ddl)
    )
