"""Encode text as token ids using a `tokenizers` vocabulary file."""

from __future__ import annotations

from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridorders.llm.arrays import binary_array, flatten_binary, lengths_to_offsets
from gridorders.llm.word_cache import TOKEN_ID_DTYPE, WordCache

_WORDS_PER_CALL = 64
_PROBE_TEXT = "It's a  test,\n\n  (of) cuts: 1234 años?! A\u00a0 b \t\r\nc's...d; <|endoftext|> E. \n"


class TextEncoder:
    """Caching encoder that matches `tokenizers` output with `add_special_tokens=False`.

    Falls back to encoding whole texts if a probe text shows that tokens span word boundaries.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        encode_cached = WordCache(self._encode_words).encode
        probe = pa.array([_PROBE_TEXT])
        encodings_match = encode_cached(probe).equals(self._encode_whole(probe))
        self._encode = encode_cached if encodings_match else self._encode_whole

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
            pa.binary(),
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        ids, counts = [], []
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
            )
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE)
        return binary_array(flat_ids, lengths_to_offsets(np.concatenate(counts)))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and text offsets."""
        ids, offsets = flatten_binary(self._encode(texts), TOKEN_ID_DTYPE)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return this worker's cached encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)
