"""Segment texts by minimizer so that identical windows fall in segments with the same anchor.

A window's anchor is the hash of its minimizer (its smallest k-gram by hash), so it depends only on
the window's bytes. A segment is a run of consecutive windows with the same anchor. Based on Roberts
et al., "Reducing storage requirements for biological sequence comparison" (2004).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridorders.llm.arrays import GOLDEN_GAMMA, counted, run_offsets

_MAX_GRAM = 32
_WINDOWS_PER_BATCH = 1 << 14
_POSITION_MASK = np.uint64((1 << 32) - 1)


class Segments(NamedTuple):
    """Per-segment arrays: text `row`, `start` in that text, `size`, `anchor` and anchor count."""

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    uses: np.ndarray


def _gram_hashes(content: np.ndarray, gram_size: int) -> np.ndarray:
    """Compute a polynomial hash of every k-gram. `gram_size` must be a power of two."""
    hashes, span = content * GOLDEN_GAMMA, 1
    while span < gram_size:
        hashes = (
            hashes[:-span] * np.uint64(pow(int(GOLDEN_GAMMA), span, 1 << 64))
            + hashes[span:]
        )
        span *= 2
    return hashes


def _find_minimizers(
    content: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first window and hash of each run of windows with the same leftmost minimizer."""
    gram_size = min(_MAX_GRAM, 1 << (max(1, window_size // 2).bit_length() - 1))
    hashes = _gram_hashes(content, gram_size)
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    grams_per_window = window_size - gram_size + 1
    while step := min(span, grams_per_window - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    run_starts = run_offsets(minima)[:-1]
    return run_starts, hashes[minima[run_starts] & _POSITION_MASK]


def split_into_segments(
    content: np.ndarray, offsets: np.ndarray, window_size: int
) -> Segments:
    """Segment the texts delimited by `offsets`. Each text must contain at least one window.

    Every window belongs to exactly one segment. Two windows can be identical only if their anchor
    has at least two `uses`, either within one segment or across two.
    """
    run_starts, anchors = [], []
    for start in range(0, len(content) - window_size + 1, _WINDOWS_PER_BATCH):
        local_starts, hashes = _find_minimizers(
            content[start : start + _WINDOWS_PER_BATCH + window_size - 1], window_size
        )
        run_starts.append(start + local_starts)
        anchors.append(hashes)
    run_starts = np.concatenate(run_starts)
    past_last_window = offsets[1:] - window_size + 1

    split_points = counted(
        np.concatenate([run_starts, offsets[:-1], past_last_window])
    )[0]
    row = np.searchsorted(offsets, split_points[:-1], side="right") - 1
    in_bounds = split_points[:-1] < past_last_window[row]
    row = row[in_bounds]
    starts = split_points[:-1][in_bounds]
    stops = split_points[1:][in_bounds]
    anchor = np.concatenate(anchors)[
        np.searchsorted(run_starts, starts, side="right") - 1
    ]

    # In periodic text the minimizer's position keeps changing but its hash does not, so merge
    # adjacent runs with the same anchor.
    is_boundary = (np.diff(anchor) != 0) | (np.diff(row) != 0)
    is_boundary |= np.diff(starts // _WINDOWS_PER_BATCH) != 0
    bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    first, last = bounds[:-1], bounds[1:] - 1
    return Segments(
        row=row[first],
        start=starts[first] - offsets[row[first]],
        size=stops[last] - starts[first] + window_size - 1,
        anchor=anchor[first].view(np.int64),
        uses=np.diff(bounds),
    )
