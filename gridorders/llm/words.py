"""Split batches of texts into words."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridorders.llm.arrays import binary_array, flatten_binary, lengths_to_offsets

_SPACE = ord(" ")
_ASCII_UPPERCASE = string.ascii_uppercase.encode()
_ASCII_WHITESPACE = b" \t\n\x0b\x0c\r"
_ASCII_NON_WORD = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_UNICODE_NON_WORD_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Text `i` consists of the entries of `distinct` at `codes[offsets[i] : offsets[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def _split(
    texts: pa.Array, separators: bytes, capitals: bytes = _ASCII_UPPERCASE
) -> Words:
    data, offsets = flatten_binary(texts)
    table = bytes.maketrans(
        capitals + separators, capitals.lower() + b" " * len(separators)
    )
    normalised = data.tobytes().translate(table)
    in_word = np.frombuffer(normalised, np.uint8) != _SPACE
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:])
    word_bytes = np.frombuffer(normalised.translate(None, b" "), np.uint8)
    encoded = binary_array(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace, preserving case."""
    return _split(texts, _ASCII_WHITESPACE, capitals=b"")


def split_on_whitespace_lowercase(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and lowercase ASCII letters."""
    return _split(texts, _ASCII_WHITESPACE)


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_NON_WORD_PATTERN, " "
    )
    return _split(cleaned, _ASCII_NON_WORD)
