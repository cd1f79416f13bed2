"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values relative to their minimum. The low bits are bit-packed at the width
required by a chosen percentile. Wider values are stored as patches after the packed bits: first
their positions, one byte each, then their high bits, at the byte width required by the largest.
"""

from __future__ import annotations

import numpy as np

from wiresift.llm import arrays

BLOCK_SIZE = 256
BLOCK_ENTRY_DTYPE = np.dtype(
    [
        ("offset", "<i8"),
        ("minimum", "<u4"),
        ("width", "u1"),
        ("n_patches", "u1"),
        ("patch_bytes", "u1"),
    ]
)


def pack(values: np.ndarray, percentile: float = 0.9) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` as a payload and block index, padding the last block with the last value."""
    blocks = (
        np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge")
        .astype("<u4")
        .reshape(-1, BLOCK_SIZE)
    )
    index = np.zeros(len(blocks), BLOCK_ENTRY_DTYPE)
    index["minimum"] = blocks.min(axis=1)
    blocks -= index["minimum"][:, None]
    kth = int(percentile * (BLOCK_SIZE - 1))
    index["width"] = _bit_length(np.partition(blocks, kth, axis=1)[:, kth])

    high_bits = blocks >> index["width"][:, None]
    patch_indices = np.flatnonzero(high_bits != 0)
    index["n_patches"] = np.bincount(patch_indices // BLOCK_SIZE, minlength=len(blocks))
    index["patch_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    offsets = arrays.lengths_to_offsets(block_sizes(index))
    index["offset"] = offsets[:-1]

    payload = np.empty(offsets[-1], np.uint8)
    for width, block_ids, windows in _cells_by_width(payload, index):
        windows[index["offset"][block_ids]] = _pack_bits(blocks[block_ids], width)
    position_offsets, high_offsets, byte_mask = _patch_layout(index)
    payload[position_offsets] = patch_indices % BLOCK_SIZE
    payload[high_offsets] = (
        high_bits.ravel()[patch_indices].view(np.uint8).reshape(-1, 4)[byte_mask]
    )
    return payload, index


def unpack(payload: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Decode the blocks of ``payload`` referenced by ``index``, including any padding."""
    blocks = np.empty((len(index), BLOCK_SIZE), "<u4")
    for width, block_ids, windows in _cells_by_width(payload, index):
        blocks[block_ids] = _unpack_bits(windows[index["offset"][block_ids]], width)
    position_offsets, high_offsets, byte_mask = _patch_layout(index)
    high_bytes = np.zeros(byte_mask.shape, np.uint8)
    high_bytes[byte_mask] = payload[high_offsets]
    rows = arrays.row_indices(index["n_patches"])
    blocks[rows, payload[position_offsets]] |= (
        high_bytes.ravel().view("<u4") << index["width"][rows]
    )
    blocks += index["minimum"][:, None]
    return blocks.ravel()


def block_sizes(index: np.ndarray) -> np.ndarray:
    """Return the encoded size of each block in bytes."""
    return _packed_sizes(index) + index["n_patches"].astype(np.int64) * (
        1 + index["patch_bytes"]
    )


def _packed_sizes(index: np.ndarray) -> np.ndarray:
    return index["width"].astype(np.int64) * (BLOCK_SIZE // 8)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _cells_by_width(payload: np.ndarray, index: np.ndarray):
    """Yield each bit width, its block ids, and a sliding-window view of ``payload``.

    Row i of the view starts at byte i and spans the packed bits of one block.
    """
    for width in np.unique(index["width"]).tolist():
        size = width * BLOCK_SIZE // 8
        windows = np.lib.stride_tricks.as_strided(
            payload, (len(payload) - size + 1, size), (1, 1)
        )
        yield width, np.flatnonzero(index["width"] == width), windows


def _patch_layout(index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return offsets of patch positions and high bytes, and a mask of each patch's stored bytes."""
    counts = index["n_patches"].astype(np.int64)
    patch_starts = index["offset"] + _packed_sizes(index)
    byte_mask = np.arange(4) < np.repeat(index["patch_bytes"], counts)[:, None]
    high_offsets = arrays.concat_ranges(
        patch_starts + counts, counts * index["patch_bytes"]
    )
    return arrays.concat_ranges(patch_starts, counts), high_offsets, byte_mask


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low ``width`` bits of each value.

    Every 32 values fill ``width`` words, so the same 32 shifts are vectorised across all blocks.
    """
    lanes = (blocks & (1 << width) - 1).reshape(-1, 32).T.copy()
    words = np.zeros((width + 1, lanes.shape[1]), "<u4")
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, 32)
        words[word] |= values << shift
        if shift + width > 32:
            words[word + 1] |= values >> 32 - shift
    return words[:width].T.ravel().view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    lanes = np.zeros((32, len(packed) * BLOCK_SIZE // 32), "<u4")
    if width:
        words = packed.ravel().view("<u4").reshape(-1, width).T.copy()
        for lane in range(32):
            word, shift = divmod(lane * width, 32)
            lanes[lane] = words[word] >> shift
            if shift + width > 32:
                lanes[lane] |= words[word + 1] << 32 - shift
    return (lanes & (1 << width) - 1).T.reshape(-1, BLOCK_SIZE)
