"""BM25 search over a single shard's inverted index using block-max WAND.

Based on Broder, Carmel, Herscovici, Soffer and Zien (CIKM 2003) and Ding and Suel, "Faster top-k
document retrieval using block-max indexes" (SIGIR 2011), with blocks aligned on document numbers as
in Dimopoulos, Nepomnyachiy and Suel (WSDM 2013).

Lists whose score upper bounds sum to less than the threshold cannot produce a hit on their own and
are non-essential. The rest are essential. A pivot is a document whose score from the essential
lists, plus the non-essential upper bounds, reaches the threshold. Non-essential cursors skip to a
pivot only if it also passes a check against their block maxima, and skipped postings are never
read. To vectorise with NumPy, all pivots in a window of documents are processed together, and the
threshold is raised between windows.

A posting's gain (its score contribution) is the product of two fixed-point numbers: the term weight
and the posting's impact. Gains sum exactly in any order, so pruning and sharding never affect ties.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridorders.llm.arrays import lengths_to_offsets, run_offsets
from gridorders.llm.top_k import TopKHits

WEIGHT_UNIT = 2.0**-20
IMPACT_UNIT = 2.0**-20

_BLOCK = 8
# A list gets skip entries if it averages at least one posting per this many documents.
_SKIP_SPACING = 32
# Cap non-essential lists at this fraction of the threshold, or most documents would be pivots.
_LAG_FRACTION = 0.6
_FIRST_WINDOW, _WINDOW_GROWTH = 512, 16
_INFINITY = 1 << 62


class PostingLists(NamedTuple):
    """Concatenated posting lists for `terms`, in ascending term order.

    `holders` is each term's document frequency: its number of entries in `documents` and `counts`.
    """

    terms: np.ndarray
    holders: np.ndarray
    documents: np.ndarray
    counts: np.ndarray


@dataclass
class SearchStats:
    """Cumulative work counters for all searches of an index."""

    postings_read: int = 0
    pivots: int = 0
    fully_scored: int = 0


class _SkipTable:
    """The maximum gain, first posting offset and document bitmask per block of each long list."""

    def __init__(self, lists: PostingLists, gains: np.ndarray, size: int) -> None:
        is_long = lists.holders >= size / _SKIP_SPACING
        self.blocks = -(-size // _BLOCK)
        self.rows = np.where(is_long, (np.cumsum(is_long) - 1) * self.blocks, -1)
        posting_idx = np.flatnonzero(is_long.repeat(lists.holders))
        blocks, bit_positions = np.divmod(lists.documents.take(posting_idx), _BLOCK)
        slots = self.rows[is_long].repeat(lists.holders[is_long]) + blocks
        starts = run_offsets(slots)[:-1]

        def scatter(values: np.ndarray, dtype: type) -> np.ndarray:
            table = np.zeros(is_long.sum() * self.blocks, dtype)
            table[slots[starts]] = values
            return table

        self.maxima = scatter(
            np.maximum.reduceat(gains.take(posting_idx), starts), np.int64
        )
        self._firsts = scatter(posting_idx[starts], np.int32)
        self._masks = scatter(
            np.bitwise_or.reduceat(1 << bit_positions, starts), np.uint8
        )

    def seek(
        self, rows: np.ndarray, documents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each list contains each document and, if so, the posting's offset."""
        slots = rows[:, None] + documents // _BLOCK
        bits = (1 << documents % _BLOCK).astype("u1")
        masks = self._masks.take(slots)
        return masks & bits != 0, self._firsts.take(slots) + np.bitwise_count(
            masks & bits - 1
        )


class ShardIndex:
    """A shard's posting lists and their per-posting `gains`.

    `searched_before` is the number of documents that have already contributed to the query
    thresholds. The larger it is, the more slowly thresholds rise and the larger the windows can be.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        lists: PostingLists,
        gains: np.ndarray,
        searched_before: int,
    ) -> None:
        self._doc_ids, self._gains = doc_ids, gains
        self._postings = memoryview(np.column_stack([lists.documents, gains]))
        self._skips = _SkipTable(lists, gains, len(doc_ids))
        offsets = lengths_to_offsets(lists.holders)
        upper_bounds = np.maximum.reduceat(gains, offsets[:-1])
        # Lists with the most postings relative to their upper bound become non-essential first.
        skip_costs = np.where(
            self._skips.rows >= 0, upper_bounds // lists.holders, _INFINITY
        )

        # Each list's cursor position at the window boundaries.
        edges = [offsets[:-1]]
        stop = max(_FIRST_WINDOW, _WINDOW_GROWTH * searched_before)
        while stop < len(doc_ids):
            edges.append(
                offsets[:-1] + np.add.reduceat(lists.documents < stop, offsets[:-1])
            )
            stop *= _WINDOW_GROWTH
        edges.append(offsets[1:])
        self._headers = np.column_stack(
            [skip_costs, upper_bounds, self._skips.rows, *edges]
        )
        self.effort = SearchStats()

    def search(
        self, lists: np.ndarray, top_k: TopKHits, query: int, min_score: int = 0
    ) -> None:
        """Search the posting `lists` of `query` and offer every potential top hit to `top_k`.

        `min_score` is a score that enough documents elsewhere are already known to reach.
        """
        headers = self._headers.take(lists, axis=0)
        skip_costs, upper_bounds, rows, *edges = headers.take(
            headers[:, 0].argsort(), axis=0
        ).T
        upper_bounds = upper_bounds[: skip_costs.searchsorted(_INFINITY)].cumsum()
        for cursors, ends in pairwise(edges):
            threshold = int(max(top_k.scores[query, -1], min_score, 1))
            split = upper_bounds.searchsorted(int(_LAG_FRACTION * threshold))
            scores = self._advance(cursors[split:], ends[split:])
            (pivots,) = (
                scores >= threshold - (upper_bounds[split - 1] if split else 0)
            ).nonzero()
            self.effort.pivots += len(pivots)
            block_max = self._skips.maxima.take(
                rows[:split, None] + pivots // _BLOCK
            ).sum(axis=0)
            pivots = pivots[scores.take(pivots) + block_max >= threshold]
            if len(pivots):
                scores = scores.take(pivots) + self._catch_up(rows[:split], pivots)
                if (hits := scores >= threshold).any():
                    top_k.offer(query, scores[hits], self._doc_ids[pivots[hits]])

    def _advance(self, cursors: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Sum the essential lists' gains per document, scanning from `cursors` to `ends`."""
        postings = self._postings
        scores = np.zeros(len(self._doc_ids), np.int64)
        buffer = b"".join(
            [postings[a:b] for a, b in zip(cursors.tolist(), ends.tolist())]
        )
        documents, gains = np.frombuffer(buffer, np.int64).reshape(-1, 2).T
        self.effort.postings_read += len(documents)
        np.add.at(scores, documents, gains)
        return scores

    def _catch_up(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Sum the non-essential lists' gains for each pivot, using the skip table."""
        has_posting, cursors = self._skips.seek(rows, pivots)
        self.effort.fully_scored += len(pivots)
        self.effort.postings_read += cursors.size
        return (self._gains.take(cursors, mode="clip") * has_posting).sum(axis=0)
