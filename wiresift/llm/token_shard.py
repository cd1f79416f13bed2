"""A self-contained file format for token ids, with streaming writes and random-access reads.

A shard contains, in order: the `pfor` blocks, an index entry per block, a `DOCUMENT_ENTRY` per
document, and a footer with the block and document counts. All numbers are little-endian.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from wiresift.llm import arrays, pfor
from wiresift.llm.piece_cache import TOKEN_ID_DTYPE

DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<u4")])
_FOOTER = "<QQ8s"
_FOOTER_SIZE = struct.calcsize(_FOOTER)
_MAGIC = b"PFORIDS1"


class ShardWriter:
    """Streams compressed token ids to ``sink``, buffering only the indexes and one partial block."""

    def __init__(self, sink: pa.NativeFile, percentile: float) -> None:
        self._sink, self._percentile = sink, percentile
        self._blocks = bytearray()
        self._documents = bytearray()
        self._unpacked = np.empty(0, TOKEN_ID_DTYPE)
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, encoded_docs: pa.Array) -> None:
        """Append documents, given their ids and one binary value of token ids per document."""
        ids, offsets = arrays.from_binary(encoded_docs, TOKEN_ID_DTYPE)
        entries = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)]
        self._documents += np.rec.fromarrays(entries, dtype=DOCUMENT_ENTRY).tobytes()
        self.n_tokens += len(ids)
        pending = np.concatenate([self._unpacked, ids])
        full_blocks, self._unpacked = np.split(
            pending, [len(pending) // pfor.BLOCK_SIZE * pfor.BLOCK_SIZE]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Write the last block, the indexes and the footer."""
        self._write_blocks(self._unpacked)
        n_blocks = len(self._blocks) // pfor.BLOCK_ENTRY_DTYPE.itemsize
        n_documents = len(self._documents) // DOCUMENT_ENTRY.itemsize
        footer = struct.pack(_FOOTER, n_blocks, n_documents, _MAGIC)
        for section in (self._blocks, self._documents, footer):
            self._sink.write(section)

    def _write_blocks(self, ids: np.ndarray) -> None:
        if len(ids):
            payload, index = pfor.pack(ids, self._percentile)
            index["offset"] += self._sink.tell()
            self._sink.write(payload)
            self._blocks += index.tobytes()


class ShardReader:
    """Provides a shard's ``doc_ids``, their token ``offsets``, and random access to its token ids."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer_offset = source.size() - _FOOTER_SIZE
        if footer_offset < 0 or not (
            footer := source.read_at(_FOOTER_SIZE, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("not a token shard, or one that was cut off")
        n_blocks, n_documents, _ = struct.unpack(_FOOTER, footer)
        documents = self._table_before(footer_offset, n_documents, DOCUMENT_ENTRY)
        self._index = self._table_before(
            footer_offset - documents.nbytes, n_blocks, pfor.BLOCK_ENTRY_DTYPE
        )
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
        )
        self.offsets = arrays.lengths_to_offsets(documents["n_tokens"].astype(np.int64))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at ``[start, stop)``, reading only the blocks that overlap the range."""
        index = self._index[
            start // pfor.BLOCK_SIZE : -(-stop // pfor.BLOCK_SIZE)
        ].copy()
        if not len(index):
            return np.empty(0, TOKEN_ID_DTYPE)
        byte_offset = int(index["offset"][0])
        payload = self._source.read_at(pfor.block_sizes(index).sum(), byte_offset)
        index["offset"] -= byte_offset
        values = pfor.unpack(np.frombuffer(payload, np.uint8), index)
        return values[start % pfor.BLOCK_SIZE :][: stop - start]

    def _table_before(
        self, end_offset: int, n_entries: int, dtype: np.dtype
    ) -> np.ndarray:
        n_bytes = n_entries * dtype.itemsize
        return np.frombuffer(self._source.read_at(n_bytes, end_offset - n_bytes), dtype)
