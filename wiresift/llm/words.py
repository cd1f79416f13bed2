"""Vectorised word tokenisation and code point decoding of text batches into flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiresift.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words:
    """A batch of texts split into words on ``separators``, which must be ASCII and include newline.

    ``data`` holds the newline-terminated texts, delimited by ``text_offsets``. ``starts`` and
    ``lengths`` locate the words in ``data``. ``counts`` and ``offsets`` map each text to its words.
    A null text has no words. ``lower`` lower-cases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        data, offsets = arrays.from_binary(texts)
        joined = np.insert(data, offsets[1:], ord("\n")).tobytes()
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        self.text_offsets = offsets + np.arange(len(offsets))
        self._edges = np.flatnonzero(np.diff(self.is_one_of(separators), prepend=True))
        self.starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def is_one_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
        table = bytes(code in byte_values for code in range(256))
        return np.frombuffer(self.data.tobytes().translate(table), bool)

    def count_bytes(self, byte_values: bytes) -> np.ndarray:
        """Count the bytes in each text that are in ``byte_values``."""
        return np.add.reduceat(
            self.is_one_of(byte_values), self.text_offsets[:-1], dtype=np.int32
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        words_and_separators = arrays.to_binary(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.hash_slices(self.data, self.starts, self.lengths)

    def in_repeated_window(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Flag the words in any n-gram of ``width`` words that repeats within the same text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        starts = arrays.concat_ranges(self.offsets[:-1], n_windows)
        text_ids = arrays.row_indices(n_windows).astype(np.uint64)
        repeated = starts[
            arrays.is_duplicated(arrays.hash_windows(hashes, width)[starts] + text_ids)
        ]
        deltas = np.zeros(len(hashes) + 1, np.int32)
        deltas[repeated] += 1
        deltas[repeated + width] -= 1
        return np.cumsum(deltas[:-1]) > 0


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 texts into code points and per-text offsets, treating null as empty."""
    data, _ = arrays.from_binary(texts)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, arrays.lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )
