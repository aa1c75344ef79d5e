"""Helpers for converting between Arrow and NumPy within a task, in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

type Batches = Iterator[pa.RecordBatch]

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_ROW_OVERHEAD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    strings = values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def find(
    sorted_values: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in ascending `sorted_values`, returning a match mask and matched indices."""
    if not len(sorted_values):
        return np.zeros(len(values), bool), np.zeros(0, np.int64)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    found = sorted_values[indices] == values
    return found, indices[found]


def flatten_binary(
    values: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings into one `dtype` array and return it with the string offsets."""
    if not len(values):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]).astype(np.int64) // data.itemsize


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat `data` and `offsets`. Inverse of `flatten_binary`."""
    offset_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_groups(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of `values` delimited by `offsets` into one binary string."""
    data, value_offsets = flatten_binary(values)
    return binary_array(data, value_offsets[offsets])


def flatten_list(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into its elements and list offsets, treating null lists as empty."""
    return values.flatten(), lengths_to_offsets(
        values.value_lengths().fill_null(0).to_numpy()
    )


def list_array(data: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat `data` and `offsets`. Inverse of `flatten_list`."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), data)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _lengths(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Batches:
    """Regroup rows into batches of about `target_size` bytes or list elements of `column`.

    A batch may exceed the target, but by less than the size of its last row.
    """
    pending, pending_size = [], 0
    for batch in batches:
        offsets = pending_size + lengths_to_offsets(
            _lengths(batch[column]) + _ROW_OVERHEAD
        )
        for start, stop in pairwise(run_offsets(offsets[:-1] // target_size)):
            pending.append(batch.slice(start, stop - start))
            if offsets[stop] // target_size > offsets[start] // target_size:
                yield pa.concat_batches(pending)
                pending = []
        pending_size = offsets[-1] % target_size
    if pending:
        yield pa.concat_batches(pending)
