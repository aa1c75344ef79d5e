"""Incrementally decode token ids to text, handling UTF-8 characters split across tokens."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa

from gridorders.llm.arrays import concat_groups

_REPLACEMENT = "\ufffd".encode()
_CONTINUATION_BYTES = range(0x80, 0xC0)
# Well-formed UTF-8 sequences (Unicode table 3-7) as (lead bytes, continuation byte ranges).
_VALID_SEQUENCES = (
    (range(0x00, 0x80), ()),
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: continuations for leads, continuations in _VALID_SEQUENCES for lead in leads
}


@lru_cache(maxsize=1 << 16)
def advance(pending: bytes, content: bytes) -> tuple[bytes, bytes]:
    """Decode `content`, resuming from `pending`, the buffered bytes of an incomplete character.

    Returns the new pending bytes and the completed characters. Invalid sequences become U+FFFD.
    """
    decoded = bytearray()
    for byte in content:
        if (
            pending
            and byte not in _CONTINUATIONS_BY_LEAD_BYTE[pending[0]][len(pending) - 1]
        ):
            decoded += _REPLACEMENT
            pending = b""
        if not pending and byte not in _CONTINUATIONS_BY_LEAD_BYTE:
            decoded += _REPLACEMENT
            continue
        pending += bytes([byte])
        if len(pending) > len(_CONTINUATIONS_BY_LEAD_BYTE[pending[0]]):
            decoded += pending
            pending = b""
    return pending, bytes(decoded)


class StreamDecoder:
    """Streaming decoder for the vocabulary `ranks`, which maps each token's bytes to its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        # Out-of-vocabulary ids decode to U+FFFD. The extra last entry covers ids above the maximum.
        self._tokens = [_REPLACEMENT] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            self._tokens[rank] = token
        self._token_array = pa.array(self._tokens, pa.binary())
        self._is_fragment = np.array(
            [advance(b"", t) != (b"", t) for t in self._tokens]
        )

    def step(self, pending: bytes, token_id: int) -> tuple[bytes, bytes]:
        """Decode one token and return the new pending bytes and the completed characters.

        Pass b"" as `pending` at the start of a stream.
        """
        return advance(pending, self._tokens[min(token_id, len(self._tokens) - 1)])

    @staticmethod
    def finish(pending: bytes) -> bytes:
        """Flush the stream, returning U+FFFD if it ends with an incomplete character."""
        return _REPLACEMENT if pending else b""

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each token stream delimited by `offsets` to a string.

        A token made of complete characters decodes to itself and always resets the decoder state,
        so only runs of fragment tokens are decoded one token at a time.
        """
        indices = np.minimum(ids, len(self._tokens) - 1).astype(np.int32)
        continues_run = np.append(self._is_fragment.take(indices), False)
        fragment_positions = np.flatnonzero(continues_run)
        continues_run[offsets] = False
        steps = zip(
            indices[fragment_positions].tolist(),
            continues_run[fragment_positions + 1].tolist(),
        )
        pending, decoded = b"", []
        for token_id, has_next_fragment in steps:
            pending, characters = self.step(pending, token_id)
            if not has_next_fragment:
                pending, characters = b"", characters + self.finish(pending)
            decoded.append(characters)
        indices[fragment_positions] = len(self._tokens) + np.arange(
            len(fragment_positions)
        )
        lookup_table = pa.concat_arrays(
            [self._token_array, pa.array(decoded, pa.binary())]
        )
        return concat_groups(lookup_table.take(indices), offsets).view(pa.string())
