"""Tests for suffix trees and periodic runs against brute-force comparison of all position pairs."""

import re
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridorders.llm.arrays import lengths_to_offsets
from gridorders.llm.periodic_runs import find_periodic_runs, maximal_runs
from gridorders.llm.queries import periodic_run_digests
from gridorders.llm.suffix_tree import TERMINATOR, SuffixForest
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

SEQUENCES = st.lists(st.lists(st.integers(1, 3), max_size=40), min_size=1, max_size=4)


def brute_force(words, min_length=24, min_exponent=3):
    """Find maximal runs by trying every period, keeping the smallest period for each span."""
    periods = {}
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(codes[period:] == codes[:-period], prepend=0, append=0)
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop - start + period >= max(min_length, min_exponent * period):
                periods.setdefault((start, stop - start + period), period)
    return sorted(
        ((*span, q) for span, q in periods.items()), key=lambda run: (run[0], run[2])
    )


def expected_digests(doc_id, words):
    runs = brute_force(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    dropped_positions = {
        pos for start, length, q in runs for pos in range(start + q, start + length)
    }
    lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    collapsed = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    metrics = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        doc_id,
        len(runs),
        *metrics,
        *(sha256(t.encode()).hexdigest() for t in (lines, collapsed)),
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fibonacci_word(steps):
    previous, current = ["a"], ["a", "b"]
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@settings(max_examples=200, deadline=None, database=None)
@given(sequences=SEQUENCES)
def test_common_extensions_and_suffix_ranks_match_brute_force(sequences):
    terminated_sequences = [[*sequence, TERMINATOR] for sequence in sequences]
    forest = SuffixForest(np.concatenate(terminated_sequences))
    for offset, symbols in zip(
        lengths_to_offsets(list(map(len, terminated_sequences))), terminated_sequences
    ):
        pairs = np.array(list(combinations(range(len(symbols)), 2)), int).reshape(-1, 2)
        actual = forest.common_extensions(*(offset + pairs).T)
        assert actual.tolist() == [
            len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs
        ]
        order = np.argsort(forest.suffix_ranks()[offset : offset + len(symbols)])
        assert [symbols[pos:] for pos in order] == sorted(
            symbols[pos:] for pos in range(len(symbols))
        )


@settings(max_examples=400, deadline=None, database=None)
@given(
    sequences=SEQUENCES,
    min_length=st.integers(0, 6),
    exponent=st.sampled_from([2, 2.5, 3]),
)
def test_every_run_is_found_once_with_its_smallest_period(
    sequences, min_length, exponent
):
    codes = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    runs = maximal_runs(
        codes, lengths_to_offsets(list(map(len, sequences))), min_length, exponent
    )
    assert list(zip(*runs)) == [
        (sequence_idx, *run)
        for sequence_idx, sequence in enumerate(sequences)
        for run in brute_force(sequence, min_length, exponent)
    ]


def test_digests_of_nested_tied_and_borderline_runs(spark, chance):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(["la"] * count) for count in (23, 24)),
        *(" ".join((list("abcdefghij") * 3)[:count]) for count in (29, 30)),
        "La la " * 12,
        "x\ty\n" * 15 + "stop " + "é é " * 15 + "end " + "u v " * 15,
        ("no " * 30 + "yes ") * 4 + "no yes " * 20,
        " ".join(fibonacci_word(12)),
        f"{generate_text(chance, 300)} {f'{generate_text(chance, 17)} ' * 5}{generate_text(chance, 200)}",
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (3, texts[-2]), (3, texts[-2])]
    expected = sort_rows(
        expected_digests(doc_id, split_words(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(periodic_run_digests(documents(spark, rows))) == expected
    )
    assert max(row[1] for row in expected) > 5


def test_finds_runs_at_end_of_very_long_texts(spark, chance):
    prefix = " ".join(
        word for word, _ in groupby(generate_text(chance, 150_000).split())
    )
    rows = [(1, prefix + " A B C" * 9), (2, "a " * 100_000 + "b " * 100_000)]
    assert collect_sorted_tuples(
        find_periodic_runs(documents(spark, rows)), "runs", "collapsed"
    ) == sort_rows(
        [([(0, 100_000, 1), (100_000, 100_000, 1)], "a b")]
        + [([(len(prefix.split()), 27, 3)], prefix + " A B C")]
    )


def test_empty_input_returns_no_rows_and_exponent_below_two_is_rejected(spark):
    assert find_periodic_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="two periods"):
        find_periodic_runs(documents(spark, []), min_exponent=1)
