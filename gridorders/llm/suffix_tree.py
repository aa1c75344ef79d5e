"""Suffix trees with constant-time longest common extension (LCE) queries.

Construction follows Ukkonen, "On-line construction of suffix trees" (Algorithmica 1995). The LCE of
two suffixes is the string depth of their lowest common ancestor, found by a range minimum query on
an Euler tour. See Bender and Farach-Colton, "The LCA problem revisited" (LATIN 2000).
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np

from gridorders.llm.arrays import lengths_to_offsets, parent_indices

# End-of-sequence sentinel. Sorts before every other symbol.
TERMINATOR = 0

_ROOT = 0


class RangeMinimumTable:
    """Sparse table for range minimum queries spanning up to `max_length` elements of `values`."""

    def __init__(self, values: np.ndarray, max_length: int) -> None:
        self._table = np.empty((int(max_length).bit_length(), len(values)), np.int32)
        self._table[0] = values
        for level, (lower, upper) in enumerate(pairwise(self._table)):
            half = 1 << level
            np.minimum(lower[:-half], lower[half:], out=upper[:-half])
            upper[-half:] = lower[-half:]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range."""
        levels = np.frexp(ends - starts + 1)[1] - 1
        return np.minimum(
            self._table[levels, starts], self._table[levels, ends + 1 - (1 << levels)]
        )

    def next_below(self, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start whose value is below its limit.

        The caller must ensure that such an index exists.
        """
        indices = starts.copy()
        for level in reversed(range(len(self._table))):
            indices += (self._table[level].take(indices) >= limits) * (1 << level)
        return indices


def _build_suffix_trees(
    symbols: list[int], bounds: list[int]
) -> tuple[list[dict[int, int]], list[int]]:
    """Return each internal node's edges, keyed by first symbol, and its string depth.

    An edge target is an internal node id, or ~p for the leaf of the suffix starting at p. A node's
    path label begins at its `label_start`. Node 0 is a virtual root above the per-sequence roots.
    """
    children = [{}]
    depth = [0]
    label_start = [0]
    suffix_link = [_ROOT]
    for start, stop in pairwise(bounds):
        node = root = children[_ROOT][start] = len(children)
        children.append(root_edges := {})
        depth.append(0)
        label_start.append(start)
        suffix_link.append(root)
        suffix = start
        for end, symbol in enumerate(symbols[start:stop], start):
            unlinked = _ROOT
            # The active point is symbols[suffix:end], which lies at or below `node`.
            while suffix < end:
                edges = children[node]
                first_symbol = symbols[suffix + depth[node]]
                if first_symbol not in edges:
                    edges[first_symbol] = ~suffix
                    suffix_link[unlinked], unlinked = node, _ROOT
                else:
                    child = edges[first_symbol]
                    match_length = end - suffix
                    if child > 0 and depth[child] <= match_length:
                        node = child
                        continue
                    next_symbol = symbols[
                        (label_start[child] if child > 0 else ~child) + match_length
                    ]
                    if next_symbol == symbol:
                        suffix_link[unlinked] = node
                        break
                    edges[first_symbol] = suffix_link[unlinked] = unlinked = len(
                        children
                    )
                    children.append({next_symbol: child, symbol: ~suffix})
                    depth.append(match_length)
                    label_start.append(suffix)
                    suffix_link.append(root)
                suffix, node = suffix + 1, suffix_link[node]
            else:
                # The active point is the root, so any edge starting with the symbol is a match.
                if symbol not in root_edges:
                    root_edges[symbol] = ~end
                    suffix += 1
    return children, depth


def _euler_tour(
    nodes: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's entry and exit step in an Euler tour of the tree.

    `nodes` must list every node except 0, with siblings adjacent and in order. Each step is linked
    to its predecessor, then ranked by pointer jumping.
    """
    n_nodes = len(nodes) + 1
    is_first_child = np.diff(parents, prepend=-1) != 0
    is_last_child = np.diff(parents, append=-1) != 0
    predecessors = np.tile(np.arange(n_nodes), 2)
    predecessors[nodes] = np.where(is_first_child, parents, n_nodes + np.roll(nodes, 1))
    predecessors[n_nodes + parents[is_last_child]] = n_nodes + nodes[is_last_child]
    steps = np.ones(2 * n_nodes, np.int64)
    steps[_ROOT] = 0
    while predecessors.any():
        steps += steps.take(predecessors)
        predecessors = predecessors.take(predecessors)
    return steps[:n_nodes], steps[n_nodes:]


class SuffixForest:
    """One suffix tree per sequence in `symbols`. Every sequence must end in `TERMINATOR`."""

    def __init__(self, symbols: np.ndarray) -> None:
        bounds = [0, *(np.flatnonzero(symbols == TERMINATOR) + 1).tolist()]
        children, depth = _build_suffix_trees(symbols.tolist(), bounds)
        self._offsets = lengths_to_offsets(np.fromiter(map(len, children), np.int64))
        self._parents, n_edges = parent_indices(self._offsets), self._offsets[-1]
        labels = np.fromiter(chain.from_iterable(children), np.int64, n_edges)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, children)), np.int64, n_edges
        )
        self._targets = targets.take(np.argsort(self._parents << 32 | labels))

        # Exclude leaves from the tour: the LCA of two leaves is the LCA of their parents.
        is_internal = self._targets > 0
        nodes = self._targets[is_internal]
        parents = self._parents[is_internal]
        self._entered, self._left = _euler_tour(nodes, parents)
        depths = np.array(depth)
        tour = np.zeros(2 * len(depth), np.int32)
        tour[self._entered], tour[self._left[nodes]] = depths, depths[parents]
        self._tour = RangeMinimumTable(tour, (self._left - self._entered)[1:].max())
        self._step_of_suffix = np.empty(len(symbols), np.int64)
        self._step_of_suffix[~self._targets[~is_internal]] = self._entered.take(
            self._parents[~is_internal]
        )

    def common_extensions(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of distinct positions in the same sequence."""
        left = self._step_of_suffix[left]
        right = self._step_of_suffix[right]
        return self._tour.between(np.minimum(left, right), np.maximum(left, right))

    def suffix_ranks(self) -> np.ndarray:
        """Return ranks that order the suffixes of each sequence lexicographically."""
        is_internal = self._targets > 0
        # A leaf sorts at the exit step of its nearest preceding internal sibling, or at its
        # parent's entry step if it has none.
        prev_internal = np.maximum.accumulate(np.arange(len(is_internal)) * is_internal)
        steps = np.where(
            prev_internal >= self._offsets.take(self._parents),
            self._left.take(self._targets.take(prev_internal)),
            self._entered.take(self._parents),
        )
        suffix_array = ~self._targets[~is_internal].take(
            np.argsort(steps[~is_internal], kind="stable")
        )
        ranks = np.empty(len(suffix_array), np.int32)
        ranks[suffix_array] = np.arange(len(suffix_array))
        return ranks
