"""Patched frame-of-reference (PFOR) block compression for unsigned 32-bit integers.

Based on Zukowski, Héman, Nes and Boncz, "Super-scalar RAM-CPU cache compression" (ICDE 2006). Each
block stores 128 values as deltas from the block minimum:

    base        4 bytes, little-endian: the block minimum
    width       1 byte: bit width of the delta at the chosen percentile
    exceptions  1 byte: number of deltas that do not fit in `width` bits
    high_bytes  1 byte: number of bytes used for each exception's high bits
    planes      one 16-byte bit plane for each of the `width` low bits, least significant first
    patches     per exception, 1 byte for its position and `high_bytes` for its high bits
"""

from __future__ import annotations

from math import ceil

import numpy as np

from gridorders.llm.arrays import lengths_to_offsets, parent_indices

BLOCK_SIZE = 128

_VALUE_DTYPE = np.dtype("<u4")
_HEADER_DTYPE = np.dtype(
    [
        ("base", _VALUE_DTYPE),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("high_bytes", "u1"),
    ]
)
_PLANE_BYTES = BLOCK_SIZE // 8
_BLOCKS_PER_BATCH = 1024


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _sliding_windows(buffer: np.ndarray, size: int) -> np.ndarray:
    """Return a view whose row `i` contains the `size` bytes starting at offset `i`."""
    writeable = buffer.flags.writeable
    return np.lib.stride_tricks.sliding_window_view(buffer, size, writeable=writeable)


def _patch_positions(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and patch byte offset of each exception."""
    exception_offsets = lengths_to_offsets(headers["exceptions"])
    block_ids = parent_indices(exception_offsets)
    patch_starts = (
        starts
        + _HEADER_DTYPE.itemsize
        + _PLANE_BYTES * headers["width"].astype(np.int64)
    )
    index_in_block = np.arange(len(block_ids)) - exception_offsets[block_ids]
    return block_ids, patch_starts[block_ids] + index_in_block * (
        1 + headers["high_bytes"][block_ids]
    )


def _encode(blocks: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    widths = _bit_lengths(
        sorted_blocks[:, ceil(BLOCK_SIZE * percentile / 100) - 1] - bases
    )
    deltas = blocks - bases[:, None]
    high_bits = deltas >> widths[:, None]
    high_bytes = (_bit_lengths((sorted_blocks[:, -1] - bases) >> widths) + 7) // 8
    n_exceptions = np.count_nonzero(high_bits, axis=1)
    headers = np.rec.fromarrays(
        [bases, widths, n_exceptions, high_bytes], _HEADER_DTYPE
    )

    sizes = (
        _HEADER_DTYPE.itemsize
        + _PLANE_BYTES * widths.astype(int)
        + n_exceptions * (1 + high_bytes)
    )
    starts = lengths_to_offsets(sizes)[:-1]
    buffer = np.zeros(sizes.sum(), np.uint8)
    _sliding_windows(buffer, _HEADER_DTYPE.itemsize)[starts] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    for width in set(widths.tolist()) - {0}:
        block_ids = np.flatnonzero(widths == width)
        octets = (
            deltas[block_ids]
            .view(np.uint8)
            .reshape(-1, BLOCK_SIZE, 4)
            .transpose(2, 0, 1)
        )
        octets = np.ascontiguousarray(octets[: ceil(width / 8)])
        planes = [
            np.packbits(octets[bit // 8] & (1 << bit % 8), axis=1)
            for bit in range(width)
        ]
        plane_starts = starts[block_ids] + _HEADER_DTYPE.itemsize
        _sliding_windows(buffer, _PLANE_BYTES * width)[plane_starts] = np.hstack(planes)

    patch_blocks, patch_offsets = _patch_positions(headers, starts)
    exception_indices = np.flatnonzero(high_bits != 0)
    buffer[patch_offsets] = exception_indices % BLOCK_SIZE
    for byte in range(high_bytes.max()):
        mask = high_bytes[patch_blocks] > byte
        buffer[patch_offsets[mask] + 1 + byte] = (
            high_bits.ravel()[exception_indices[mask]] >> 8 * byte
        )
    return buffer, sizes


def _decode(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    headers = _sliding_windows(buffer, _HEADER_DTYPE.itemsize)[starts].view(
        _HEADER_DTYPE
    )[:, 0]
    widths = headers["width"]
    high_bytes = headers["high_bytes"]
    blocks = np.zeros((len(starts), BLOCK_SIZE), _VALUE_DTYPE)
    for width in set(widths.tolist()) - {0}:
        block_ids = np.flatnonzero(widths == width)
        packed = _sliding_windows(buffer, _PLANE_BYTES * width)[
            starts[block_ids] + _HEADER_DTYPE.itemsize
        ]
        planes = (
            packed.reshape(-1, width, _PLANE_BYTES)
            .transpose(1, 0, 2)
            .reshape(width, -1)
        )
        octets = np.zeros((ceil(width / 8), len(block_ids) * BLOCK_SIZE), np.uint8)
        for bit, plane in enumerate(planes):
            octets[bit // 8] += np.unpackbits(plane) * np.uint8(1 << bit % 8)
        low_bits = sum(
            octet.astype(_VALUE_DTYPE) << 8 * i for i, octet in enumerate(octets)
        )
        blocks[block_ids] = low_bits.reshape(-1, BLOCK_SIZE)

    patch_blocks, patch_offsets = _patch_positions(headers, starts)
    high_bits = np.zeros(len(patch_offsets), _VALUE_DTYPE)
    for byte in range(high_bytes.max()):
        mask = high_bytes[patch_blocks] > byte
        high_bits[mask] |= (
            buffer[patch_offsets[mask] + 1 + byte].astype(_VALUE_DTYPE) << 8 * byte
        )
    blocks.ravel()[patch_blocks * BLOCK_SIZE + buffer[patch_offsets]] |= (
        high_bits << widths[patch_blocks]
    )
    return (blocks + headers["base"][:, None]).ravel()


def encode_blocks(
    values: np.ndarray, percentile: float = 90
) -> tuple[bytes, np.ndarray]:
    """Encode `values` and return the encoded bytes and the start offset of each block.

    The final block is padded by repeating its last value.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile must be above 0 and at most 100")
    buffers, sizes = [], [np.zeros(0, int)]
    for start in range(0, len(values), BLOCK_SIZE * _BLOCKS_PER_BATCH):
        batch = values[start : start + BLOCK_SIZE * _BLOCKS_PER_BATCH].astype(
            _VALUE_DTYPE, copy=False
        )
        blocks = np.pad(batch, (0, -len(batch) % BLOCK_SIZE), "edge").reshape(
            -1, BLOCK_SIZE
        )
        buffer, block_sizes = _encode(blocks, percentile)
        buffers.append(buffer)
        sizes.append(block_sizes)
    return b"".join(buffers), lengths_to_offsets(np.concatenate(sizes))[:-1]


def decode_blocks(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in `starts`, which may select any of the blocks."""
    values = np.empty(len(starts) * BLOCK_SIZE, _VALUE_DTYPE)
    for i in range(0, len(starts), _BLOCKS_PER_BATCH):
        batch_starts = starts[i : i + _BLOCKS_PER_BATCH].astype(np.int64)
        values[i * BLOCK_SIZE : (i + len(batch_starts)) * BLOCK_SIZE] = _decode(
            buffer, batch_starts
        )
    return values
