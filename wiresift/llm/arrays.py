"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each row. An empty row sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def has_adjacent_duplicate(is_run_start: np.ndarray) -> np.ndarray:
    """Given a `run_starts` mask, return a mask of the values that equal an adjacent value."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    order = np.argsort(values)
    mask = np.empty(len(values), bool)
    mask[order] = has_adjacent_duplicate(run_starts(values[order]))
    return mask


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + _GOLDEN_RATIO
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each slice of the byte array ``data``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_lanes(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        lanes = uint64_view[positions] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return mix(lanes + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO)

    hashes = hash_lanes(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    tail_lane_counts = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, tail_lane_counts)
    lane_offsets = 8 * concat_ranges(1, tail_lane_counts)
    tail_hashes = hash_lanes(
        starts[slice_indices] + lane_offsets, lengths[slice_indices] - lane_offsets
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(tail_lane_counts)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padded past the end."""
    windows = hashes.copy()
    for offset in range(1, width):
        windows *= _GOLDEN_RATIO
        windows[:-offset] += hashes[offset:]
    return mix(windows)


def from_binary(
    array: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, ...]:
    """Unpack a string or binary array into flat values and row offsets. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into one binary value. This is the inverse of `from_binary`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
