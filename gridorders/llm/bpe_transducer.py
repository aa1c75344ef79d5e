"""Byte-pair encoding as a lazily determinised finite-state transducer.

For any continuation of the input, the token covering the last byte read must start at a position
where the bytes from there on are a prefix of some token. The preceding tokens are the encoding of
the input up to that position. Each such position is a thread of a nondeterministic transducer, with
those tokens as its delayed output. A deterministic state is a set of threads, and the longest
common prefix of their outputs is emitted. The required lookahead is bounded by the vocabulary
alone: see Berglund and van der Merwe, "Formalizing BPE tokenization" (2023).
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from itertools import pairwise

START = 0

_UNMERGEABLE = sys.maxsize


class Transducer:
    """Encodes byte strings using `ranks`, which maps each token to its id and merge priority.

    A state is keyed by its pending (not yet emitted) bytes, which determine its threads. States and
    transitions are cached on first use; the cache is cleared when it exceeds `max_transitions`.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 400_000
    ) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._ranks = ranks
        self._token_sizes = {rank: len(token) for token, rank in ranks.items()}
        self._extensible = {
            token[:size] for token in ranks for size in range(1, len(token))
        }
        self._max_transitions = max_transitions
        self._reset()

    def _reset(self) -> None:
        self._state_of = {b"": START}
        self._undecided = [b""]
        self._final_output: list[tuple[int, ...]] = [()]
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Encode `data` as a complete input by repeatedly merging the pair with the lowest rank."""
        if data in self._state_of:
            return self._final_output[self._state_of[data]]
        get_rank = self._ranks.get
        parts = [data[pos : pos + 1] for pos in range(len(data))]
        pair_ranks = [
            get_rank(left + right, _UNMERGEABLE) for left, right in pairwise(parts)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _UNMERGEABLE:
            pos = pair_ranks.index(min_rank)
            parts[pos] += parts.pop(pos + 1)
            del pair_ranks[pos]
            if pos:
                pair_ranks[pos - 1] = get_rank(
                    parts[pos - 1] + parts[pos], _UNMERGEABLE
                )
            if pos < len(pair_ranks):
                pair_ranks[pos] = get_rank(parts[pos] + parts[pos + 1], _UNMERGEABLE)
        return tuple(map(get_rank, parts))

    def _determinise(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        data = self._undecided[state] + bytes([byte])
        full_output = common_prefix = self._merge(data)
        for pos in range(len(data)):
            if common_prefix and data[pos:] in self._extensible:
                delayed_output = self._merge(data[:pos])
                while common_prefix != delayed_output[: len(common_prefix)]:
                    common_prefix = common_prefix[:-1]
        pending = data[sum(map(self._token_sizes.get, common_prefix)) :]
        next_state = self._state_of.setdefault(pending, len(self._undecided))
        if next_state == len(self._undecided):
            self._undecided.append(pending)
            self._final_output.append(full_output[len(common_prefix) :])
        transition = self._transitions[state << 8 | byte] = next_state, common_prefix
        return transition

    def feed(self, state: int, data: bytes, output: list[int]) -> int:
        """Consume `data` from `state`, append emitted ids to `output`, and return the new state."""
        get_transition = self._transitions.get
        for byte in data:
            state, emitted = get_transition(state << 8 | byte) or self._determinise(
                state, byte
            )
            output += emitted
        return state

    def finish(self, state: int, output: list[int]) -> None:
        """Flush the pending ids of `state` to `output` at the end of the input."""
        output += self._final_output[state]

    def encode(self, piece: bytes, output: list[int]) -> None:
        """Append the ids of a complete piece. As in tiktoken, an exact token match is not split."""
        if piece in self._ranks:
            output.append(self._ranks[piece])
            return
        if len(self._transitions) > self._max_transitions:
            self._reset()
        self.finish(self.feed(START, piece, output), output)
