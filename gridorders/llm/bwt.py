"""Duplicate substring detection using a suffix array and its Burrows-Wheeler transform.

The LCP array is computed as in Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest
common prefix array based on the Burrows-Wheeler transform" (2013), but only up to a threshold.
The text is treated as cyclic, so it needs no sentinel and may contain arbitrary bytes.
"""

from __future__ import annotations

import numpy as np

from gridorders.llm.arrays import concat_ranges


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of `text`, sorted by at least their first `depth` bytes.

    Each pass sorts by as many of the previous pass's ranks as fit into 64 bits.
    """
    ranks = text.astype(np.uint64)
    bits = 8
    sorted_depth = 1
    while True:
        keys = ranks.copy()
        for step in range(1, 64 // bits):
            keys <<= bits
            keys |= np.roll(ranks, -step * sorted_depth)
        order = np.argsort(keys)
        sorted_depth = sorted_depth * (64 // bits)
        if sorted_depth >= depth:
            return order
        keys = keys.take(order)
        ranks[order] = np.cumsum(
            np.append(False, keys[1:] != keys[:-1]), dtype=np.uint64
        )
        bits = max(8, int(ranks[order[-1]]).bit_length())


def lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `threshold`.

    Each pass extends the intervals of all strings of one length backwards by every preceding byte.
    The first interval to end at a row sets that row's LCP to the current length, and only those
    intervals are extended further. Values are therefore assigned in increasing order, and rows
    still unassigned at `threshold` have an LCP of at least `threshold`.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[order] = np.arange(size)
    same_byte = np.diff(bwt.take(order)) == 0
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[order[1:]] = np.where(same_byte, order[:-1], -1)
    next_occurrence[order[:-1]] = np.where(same_byte, order[1:], size)

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(threshold):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        first_rows = rows.compress(prev_occurrence.take(rows) < starts.repeat(widths))
        last_rows = rows.compress(next_occurrence.take(rows) >= ends.repeat(widths))
        # The new intervals are disjoint, so sorting starts and ends separately keeps them paired.
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        unassigned = np.flatnonzero(lcp.take(ends) == threshold)
        starts = starts.take(unassigned)
        ends = ends.take(unassigned)
        lcp[ends] = length
    return lcp[:size]


def substring_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Assign each position an equivalence class id based on the `length` bytes starting there."""
    order = suffix_array(text, length)
    classes = np.empty(len(text), np.int32)
    classes[order] = np.cumsum(lcp_array(text.take(order - 1), length) < length) - 1
    return classes
