"""Apply BPE merges to many pieces of text at once using an inverted index of token pairs.

The pieces are concatenated into one doubly linked list. The index maps the rank of each mergeable
pair to all of its positions. Ranks that occur are processed in ascending order, each touching only
its own positions, and every merge adds the two pairs it creates to the index. Runtime is roughly
linear in the text size, regardless of piece length.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from gridorders.llm.arrays import run_offsets

_NO_RANK = _NO_TOKEN = -1
_ID_BITS = 32


class Merges:
    """BPE merge table: token IDs of the 256 bytes, and (left, right, merged) IDs in rank order."""

    def __init__(
        self, byte_ids: Sequence[int], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        token_ranks = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        for rank, (left, right, _) in enumerate(merges):
            if (
                max(token_ranks.get(left, _NO_RANK), token_ranks.get(right, _NO_RANK))
                >= rank
            ):
                raise ValueError(f"Merge {rank} uses a token that a later merge makes")
        self.byte_ids = np.array(byte_ids, np.int32)
        self.results = [merged for _, _, merged in merges]
        self.ranks = {
            (a << _ID_BITS) + b: rank for rank, (a, b, _) in enumerate(merges)
        }
        pairs = ((left << _ID_BITS) + right for left in byte_ids for right in byte_ids)
        self.byte_pair_ranks = np.array(
            [self.ranks.get(p, _NO_RANK) for p in pairs], np.int32
        )


class PairIndex:
    """Tokens and pair positions for the pieces of `content` delimited by `offsets`."""

    def __init__(
        self, merges: Merges, content: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._merges = merges
        ranks = merges.byte_pair_ranks.take(
            content.astype(np.int32) << 8 | np.roll(content, -1)
        )
        # Insert a sentinel before and after each piece so that no pair crosses a piece boundary.
        self._gaps = offsets + np.arange(len(offsets))
        self._tokens = np.insert(merges.byte_ids.take(content), offsets, _NO_TOKEN)
        self._rank_at = np.insert(ranks, offsets, _NO_RANK)
        self._rank_at[self._gaps - 1] = _NO_RANK

        positions = np.flatnonzero(self._rank_at != _NO_RANK)
        entries = np.sort(self._rank_at[positions].astype(np.int64) << 32 | positions)
        ranks, positions = entries >> 32, entries.astype(np.int32)
        self.occurrences = {
            int(ranks[start]): array("i", positions[start:stop].tobytes())
            for start, stop in pairwise(run_offsets(ranks).tolist())
        }

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the flattened token IDs and per-piece offsets."""
        tokens = memoryview(self._tokens)
        rank_at = memoryview(self._rank_at)
        next_links = memoryview(np.arange(1, len(tokens) + 1, dtype=np.int32))
        prev_links = memoryview(np.arange(-1, len(tokens) - 1, dtype=np.int32))
        occurrences = self.occurrences
        get_rank = self._merges.ranks.get
        rank_heap = sorted(occurrences)

        def index_pair(pos: int, left: int, right: int) -> None:
            rank = rank_at[pos] = get_rank((left << _ID_BITS) + right, _NO_RANK)
            if rank in occurrences:
                occurrences[rank].append(pos)
            elif rank != _NO_RANK:
                occurrences[rank] = array("i", [pos])
                heappush(rank_heap, rank)

        while rank_heap:
            rank = heappop(rank_heap)
            merged = self._merges.results[rank]
            # If pairs overlap, merge the leftmost. Skip stale entries whose pair has since changed.
            for pos in sorted(occurrences.pop(rank)):
                if rank_at[pos] == rank:
                    prev_pos = prev_links[pos]
                    right_pos = next_links[pos]
                    next_pos = next_links[pos] = next_links[right_pos]
                    prev_links[next_pos] = pos
                    tokens[pos], tokens[right_pos], rank_at[right_pos] = (
                        merged,
                        _NO_TOKEN,
                        _NO_RANK,
                    )
                    index_pair(prev_pos, tokens[prev_pos], merged)
                    index_pair(pos, merged, tokens[next_pos])
        remaining = np.flatnonzero(self._tokens != _NO_TOKEN)
        return self._tokens[remaining], np.searchsorted(remaining, self._gaps)
