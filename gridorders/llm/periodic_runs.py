"""Detect periodic runs of words in text, such as the output of a looping generator or scraper.

Every run contains a Lyndon root: a rotation of its period that is a Lyndon word. Under either the
symbol order or its reverse, that root is the longest Lyndon word starting at its position. See
Bannai, I, Inenaga, Nakashima, Takeda and Tsuruta, "The 'runs' theorem" (SIAM J. Comput. 2017).
Each position therefore yields two candidate roots, which are extended in both directions using
suffix trees of the text and the reversed text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from gridorders.llm.arrays import Batches, list_array, rebatch
from gridorders.llm.documents import doc_id, map_batches, sanitized_text
from gridorders.llm.suffix_tree import TERMINATOR, RangeMinimumTable, SuffixForest
from gridorders.llm.words import split_on_whitespace

# Small batches keep the suffix trees in the CPU cache.
_BATCH_BYTES = 256 << 10
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint,"
    " runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
)


class Runs(NamedTuple):
    """Parallel arrays describing runs, sorted by sequence, start offset and period."""

    sequences: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def _lyndon_ends(
    symbols: np.ndarray, ranks: np.ndarray, max_length: int
) -> Iterator[np.ndarray]:
    """Yield the end of the longest Lyndon word at each position, once per symbol order.

    Each word ends where the next smaller suffix starts.
    """
    for keys in ranks, len(ranks) - ranks:
        keys = np.where(symbols == TERMINATOR, -1, keys)
        ends = np.arange(1, len(keys))
        extendable = np.flatnonzero((keys[1:] > keys[:-1]) & (keys[:-1] >= 0))
        ends[extendable] = RangeMinimumTable(keys, max_length).next_below(
            extendable + 2, keys[extendable]
        )
        yield ends


def maximal_runs(
    codes: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: float
) -> Runs:
    """Find the maximal runs in the sequences of `codes` delimited by `offsets`.

    Each run is reported with its smallest period and must span at least `min_length` symbols and
    `min_exponent` periods. `min_exponent` must be at least 2.
    """
    symbols = np.insert(codes + 1, offsets, TERMINATOR)
    forward = SuffixForest(symbols)
    backward = SuffixForest(symbols[::-1])
    runs = []
    for ends in _lyndon_ends(
        symbols, forward.suffix_ranks(), np.diff(offsets).max(initial=1)
    ):
        roots = np.flatnonzero(
            (symbols.take(ends) == symbols[:-1]) & (symbols[:-1] != TERMINATOR)
        )
        ends = ends[roots]
        right_ext = forward.common_extensions(roots, ends)
        left_ext = backward.common_extensions(len(symbols) - roots, len(symbols) - ends)
        periods = ends - roots
        lengths = left_ext + periods + right_ext
        # Deduplicate by reporting each run only at its first root.
        mask = (left_ext < periods) & (
            lengths >= np.maximum(min_length, min_exponent * periods)
        )
        runs.append(np.stack([roots - left_ext, lengths, periods])[:, mask])
    runs = np.concatenate(runs, axis=1)
    starts, lengths, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    sequence_starts = offsets + np.arange(len(offsets)) + 1
    sequences = np.searchsorted(sequence_starts, starts, side="right") - 1
    return Runs(sequences, starts - sequence_starts[sequences], lengths, periods)


def _retained_word_indices(runs: Runs, offsets: np.ndarray) -> np.ndarray:
    """Return the indices of the words left after dropping all but the first period of each run."""
    starts = offsets[runs.sequences] + runs.starts
    size = offsets[-1] + 1
    start_counts = np.bincount(starts + runs.periods, minlength=size)
    end_counts = np.bincount(starts + runs.lengths, minlength=size)
    return np.flatnonzero(np.cumsum(start_counts - end_counts)[:-1] == 0)


def _detect_runs(batches: Batches, min_length: int, min_exponent: float) -> Batches:
    for batch in rebatch(batches, "text", _BATCH_BYTES):
        words = split_on_whitespace(batch["text"])
        runs = maximal_runs(words.codes, words.offsets, min_length, min_exponent)
        run_structs = pa.StructArray.from_arrays(
            runs[1:], ["start", "length", "period"]
        )
        retained_indices = _retained_word_indices(runs, words.offsets)
        retained_words = words.distinct.cast(pa.string()).take(
            words.codes[retained_indices]
        )
        words_by_doc = list_array(
            retained_words, retained_indices.searchsorted(words.offsets)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "runs": list_array(
                    run_structs, runs.sequences.searchsorted(range(len(batch) + 1))
                ),
                "collapsed": pc.binary_join(words_by_doc, " "),
            }
        )


def find_periodic_runs(
    documents: DataFrame, min_length: int = 24, min_exponent: float = 3
) -> DataFrame:
    """Return `doc_id`, `n_words`, the periodic `runs` and the `collapsed` text for each row.

    Text is split on ASCII whitespace and words are compared exactly. A run is a span of words that
    cannot be extended without breaking its smallest `period`. It has a `start` (a zero-based word
    offset) and a `length` of at least `min_length` words and `min_exponent` periods. Runs may nest
    and overlap, and are sorted by start, then period. `collapsed` drops all but the first period of
    each run and joins the remaining words with single spaces.

    Null or empty text has no words and collapses to the empty string. Each text is processed by a
    single task regardless of length, using 300 to 800 bytes of memory per word. There is no
    shuffle, so null ids, duplicate ids and duplicate rows pass through. Other columns are ignored,
    and empty input produces no rows.
    """
    if min_exponent < 2:
        raise ValueError("A run has at least two periods")
    texts = documents.select(doc_id(), sanitized_text())
    return map_batches(
        texts,
        _detect_runs,
        _RESULT_SCHEMA,
        min_length=min_length,
        min_exponent=min_exponent,
    )


def most_repetitive(runs: Column) -> Column:
    """Return the run with the highest exponent (length / period), or null if there are no runs.

    Exponents are compared exactly, and ties resolve to the first run.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        is_higher = run["length"] * best["period"] > best["length"] * run["period"]
        return when(is_higher, run).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_exponent)
