"""A cache mapping words to token ids, with vectorised batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiresift.llm import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")


class PieceCache:
    """Cache of ``encode`` results for up to ``capacity`` pieces, using 64 bytes per entry.

    ``encode`` maps binary pieces to binary-packed token ids. Lookups compare the full key, so hash
    collisions and cache contents never affect results. The cache is cleared when full.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = 1 << 21
    ) -> None:
        self._encode = encode
        self._entry_in_slot = np.zeros(3 * capacity, np.int32)
        self._pieces = _BinaryArena(capacity, 16)
        self._ids = _BinaryArena(capacity, 20)

    def encode(self, pieces: pa.Array, text_offsets: np.ndarray) -> pa.Array:
        """Return the packed token ids of each text.

        ``text_offsets`` delimits each text's ``pieces``. Every piece must be non-empty.
        """
        encoded = pieces.dictionary_encode()
        ids, offsets = arrays.from_binary(
            self._look_up(encoded.dictionary).take(encoded.indices)
        )
        return arrays.to_binary(ids, offsets[text_offsets])

    def _look_up(self, unique_pieces: pa.Array) -> pa.Array:
        data, offsets = arrays.from_binary(unique_pieces)
        slots = arrays.hash_slices(data, offsets[:-1], np.diff(offsets)) % len(
            self._entry_in_slot
        )
        entries = self._entry_in_slot[slots]
        is_miss = pc.not_equal(self._pieces.take(entries), unique_pieces)
        new_pieces = unique_pieces.filter(is_miss)
        new_ids = self._encode(new_pieces)
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        self._remember(slots[np.asarray(is_miss)], new_pieces, new_ids)
        return ids

    def _remember(self, slots: np.ndarray, pieces: pa.Array, ids: pa.Array) -> None:
        if self._pieces.has_room(pieces) and self._ids.has_room(ids):
            self._entry_in_slot[slots] = self._pieces.append(pieces)
            self._ids.append(ids)
        else:
            self._entry_in_slot[:] = 0
            self._pieces.count = self._ids.count = 1


class _BinaryArena:
    """Preallocated storage for binary values. Entry 0 is reserved for the empty value."""

    def __init__(self, capacity: int, mean_bytes: int) -> None:
        self._data = np.zeros(capacity * mean_bytes, np.uint8)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self.count = 1

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), self.count, buffers).take(
            indices
        )

    def has_room(self, values: pa.Array) -> bool:
        free_bytes = len(self._data) - self._offsets[self.count]
        return (
            self.count + len(values) < len(self._offsets)
            and values.total_values_length <= free_bytes
        )

    def append(self, values: pa.Array) -> np.ndarray:
        data, offsets = arrays.from_binary(values)
        start_index = self.count
        used_bytes = self._offsets[self.count]
        self.count += len(values)
        self._data[used_bytes : used_bytes + len(data)] = data
        self._offsets[start_index : self.count + 1] = used_bytes + offsets
        return np.arange(start_index, self.count)
