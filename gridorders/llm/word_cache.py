"""Word-level tokenisation cache, so that a worker encodes each distinct word only once.

GPT-2-style pre-tokenisation patterns never match across the start of a whitespace run, or from a
letter into sentence punctuation. Texts are split at those boundaries.
"""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridorders.llm.arrays import (
    binary_array,
    flatten_binary,
    hash_values,
    concat_groups,
)

# The GPT-2 pre-tokenisation pattern.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Token ids are serialised as binary strings of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_NUM_SLOTS = 1 << 22
_CAPACITY_BYTES = 40 << 20


def _build_split_table() -> np.ndarray:
    """Build a lookup table of splittable byte pairs, indexed by second byte * 256 + first byte."""
    table = np.zeros((256, 256), bool)
    table[list(b" \n"), ord(" ") + 1 :] = True
    table[np.ix_(list(b".,;:!?"), list(string.ascii_letters.encode()))] = True
    return table.ravel()


_CAN_SPLIT = _build_split_table()
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(character.encode()[-2:], "little")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, including leading whitespace, and each text's word offset."""
    data, offsets = flatten_binary(texts)
    byte_pairs = data[1:].astype(np.uint16) << 8 | data[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _CAN_SPLIT.take(byte_pairs)
    non_ascii = np.flatnonzero(is_boundary[2:] & (data[1:] >= 0x80))
    is_boundary[
        non_ascii[np.isin(byte_pairs[non_ascii], _UNICODE_SPACE_SUFFIXES)] + 2
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """Caches the result of `encode_words` for each word. The cache is cleared when full.

    Words and ids are stored in two Arrow arrays, which use a quarter of the memory of a dict.
    """

    def __init__(self, encode_words: Callable[[list[str]], pa.Array]) -> None:
        self._encode_words = encode_words
        self._reset()

    def _reset(self) -> None:
        self._words = self._ids = pa.array([b""])
        self._row_of_slot = np.zeros(_NUM_SLOTS, np.int32)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CAPACITY_BYTES:
            self._reset()
        slots = (hash_values(words) % _NUM_SLOTS).astype(np.intp)
        rows = self._row_of_slot[slots]
        is_miss = pc.not_equal(self._words.take(rows), words)
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        if len(misses):
            new_words = words.take(misses)
            rows[misses] = len(self._words) + np.arange(len(misses))
            self._row_of_slot[slots[misses]] = rows[misses]
            ids = self._encode_words(
                new_words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, ids])
        return self._ids.take(rows)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        words, offsets = cut_words(texts)
        encoded = words.dictionary_encode()
        return concat_groups(
            self._ids_of(encoded.dictionary).take(encoded.indices), offsets
        )
