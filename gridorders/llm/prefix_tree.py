"""A trie for Jaccard similarity search over sets that share a global token order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from gridorders.llm.arrays import counted, find

_CELLS_AT_ONCE = 1 << 22


class _Node(NamedTuple):
    """A trie node with the tokens on its incoming `edge` and pruning bounds for its subtree."""

    edge: np.ndarray
    ending: list[int]
    children: list[_Node]
    smallest_size: int
    most_remaining: int


class PrefixTree:
    """A path-compressed trie that stores each set as a path of ascending tokens.

    A set's size may exceed its number of listed tokens, since tokens unique to that set can be
    omitted. Each set must list at least one token.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._sizes = sizes
        self._tokens = counted(np.concatenate(sets))[0]
        self._roots: list[_Node] = []
        paths = [np.searchsorted(self._tokens, tokens) for tokens in sets]
        sorted_ids = sorted(
            range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        stack = [(self._roots, sorted_ids, 0)]
        while stack:
            siblings, set_ids, depth = stack.pop()
            for _, (*branch,) in groupby(set_ids, key=lambda i: paths[i][depth]):
                first, last = paths[branch[0]], paths[branch[-1]]
                min_len = min(len(first), len(last))
                prefix_len = int(
                    np.argmax(np.append(first[:min_len] != last[:min_len], True))
                )
                terminal_ids = [i for i in branch if len(paths[i]) == prefix_len]
                max_len = max(len(paths[i]) for i in branch)
                node = _Node(
                    first[depth:prefix_len],
                    terminal_ids,
                    [],
                    sizes[branch].min(),
                    max_len - prefix_len,
                )
                siblings.append(node)
                stack.append((node.children, branch[len(terminal_ids) :], prefix_len))

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        has_token = np.zeros((len(self._tokens), len(probes)), bool)
        for probe_id, tokens in enumerate(probes):
            has_token[find(self._tokens, tokens)[1], probe_id] = True
        cumulative_counts = np.cumsum(has_token, axis=0, dtype=np.int32)
        # overlap / (a + b - overlap) >= t is equivalent to overlap >= (a + b) * t / (1 + t).
        numer, denom = (threshold / (1 + threshold)).as_integer_ratio()

        probe_ids = np.arange(len(probes))
        initial_overlap = np.zeros(len(probes), np.int64)
        stack = [(root, probe_ids, initial_overlap) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + has_token[node.edge].take(active, axis=1).sum(axis=0)
            remaining = (
                cumulative_counts[-1, active] - cumulative_counts[node.edge[-1], active]
            )
            max_overlap = overlap + np.minimum(remaining, node.most_remaining)
            can_match = (
                max_overlap * denom >= (sizes[active] + node.smallest_size) * numer
            )
            active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_id in node.ending:
                    yield set_id, active[
                        overlap * denom >= (sizes[active] + self._sizes[set_id]) * numer
                    ]
                stack += [(child, active, overlap) for child in node.children]

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for matches with a similarity of at least `threshold`.

        Probes traverse the trie in batches. Their overlap with a prefix is computed once for all
        sets that share it. A subtree is pruned for a probe when its maximum possible overlap is
        below what the subtree's smallest set requires. That maximum is the current overlap plus
        the lesser of the probe's remaining token count and the subtree's longest remaining path.
        """
        batch_size = max(1, _CELLS_AT_ONCE // len(self._tokens))
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_id, probe_ids in self._traverse(
                probes[batch], sizes[batch], threshold
            ):
                yield set_id, start + probe_ids
