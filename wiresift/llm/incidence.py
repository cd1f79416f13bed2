"""Blocks of the sparse document by shingle matrix, and their products. These run inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wiresift.llm import arrays
from wiresift.llm.words import Words

_PRODUCTS_PER_STEP = 1 << 21
_DENSE_COLUMNS_PER_STEP = 2048
# A column that reaches more than this share of a product's cells is cheaper to multiply densely.
_DENSITY_THRESHOLD = 1 / 256


class IncidenceMatrix(NamedTuple):
    """A 0/1 matrix as the ``rows`` and ``columns`` of its ones, ordered by column."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int

    @classmethod
    def of_rows(cls, columns: np.ndarray, lengths: np.ndarray) -> IncidenceMatrix:
        """From each row's columns laid end to end. A column listed twice in a row counts once."""
        order = np.argsort(columns)
        columns = columns[order]
        rows = arrays.row_indices(lengths)[order]
        firsts = arrays.run_starts(columns)
        shared = np.flatnonzero(arrays.has_adjacent_duplicate(firsts))
        cells = np.sort(np.cumsum(firsts[shared]) << 32 | rows[shared])
        rows[shared] = cells & 0xFFFFFFFF
        distinct = firsts | arrays.run_starts(rows)
        return cls(rows[distinct], columns[distinct], len(lengths))

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int) -> IncidenceMatrix:
        """Columns are 64-bit hashes of ``width`` words in a row, or of all of a shorter text."""
        words = Words(texts, lower=True)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
        counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
        starts = arrays.lengths_to_offsets(words.counts + width - 1)[:-1]
        shingles = arrays.hash_windows(padded, width)[
            arrays.concat_ranges(starts, counts)
        ]
        return cls.of_rows(shingles, counts)

    def where(self, kept: np.ndarray) -> IncidenceMatrix:
        """The matrix with only some of its ones."""
        return IncidenceMatrix(self.rows[kept], self.columns[kept], self.n_rows)

    def row_sizes(self) -> np.ndarray:
        """The number of ones in each row."""
        return np.bincount(self.rows, minlength=self.n_rows)


def overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """``left`` times the transpose of ``right``: how many columns each pair of rows shares."""
    left_starts = np.flatnonzero(arrays.run_starts(left.columns))
    left_counts = np.diff(left_starts, append=len(left.columns))
    right_starts = np.searchsorted(right.columns, left.columns[left_starts])
    right_counts = (
        np.searchsorted(right.columns, left.columns[left_starts], "right")
        - right_starts
    )
    result = np.zeros((left.n_rows, right.n_rows), np.int64)
    products = left_counts * right_counts
    is_dense = products > _DENSITY_THRESHOLD * result.size

    dense = np.flatnonzero(is_dense)
    for first in range(0, len(dense), _DENSE_COLUMNS_PER_STEP):
        some = dense[first : first + _DENSE_COLUMNS_PER_STEP]
        left_part = _dense_columns(left, left_starts[some], left_counts[some])
        right_part = _dense_columns(right, right_starts[some], right_counts[some])
        result += (left_part @ right_part.T).astype(np.int64)

    sparse = np.flatnonzero(~is_dense & (products > 0))
    steps = np.flatnonzero(
        arrays.run_starts(np.cumsum(products[sparse]) // _PRODUCTS_PER_STEP)
    )
    for some in np.split(sparse, steps)[1:]:
        column = np.repeat(some, left_counts[some])
        left_rows = left.rows[
            arrays.concat_ranges(left_starts[some], left_counts[some])
        ]
        right_rows = right.rows[
            arrays.concat_ranges(right_starts[column], right_counts[column])
        ]
        cells = np.repeat(left_rows, right_counts[column]) * right.n_rows + right_rows
        result += np.bincount(cells, minlength=result.size).reshape(result.shape)
    return result


def smallest_connected(
    n_nodes: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each node, the smallest one that the links between ``first`` and ``second`` reach."""
    root = np.arange(n_nodes)
    while len(first):
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while ((above := root[root]) != root).any():
            root = above
        apart = root[first] != root[second]
        first = root[first[apart]]
        second = root[second[apart]]
    return root


def _dense_columns(
    matrix: IncidenceMatrix, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    dense = np.zeros((matrix.n_rows, len(starts)), np.float32)
    dense[
        matrix.rows[arrays.concat_ranges(starts, counts)], arrays.row_indices(counts)
    ] = 1
    return dense
