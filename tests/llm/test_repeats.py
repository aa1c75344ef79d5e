"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridorders.llm.bwt import lcp_array, substring_classes, suffix_array
from gridorders.llm.documents import doc_key
from gridorders.llm.repeats import remove_repeats, deduplicate_substrings
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def brute_force(rows, length):
    """Return (doc_id, size in bytes, removed spans, retained bytes) for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        content = (text or "").encode()
        duplicate_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            duplicate_mask[start : start + length] |= (
                content[start : start + length] in seen
            )
            seen.add(content[start : start + length])
        runs = (
            list(run)
            for is_duplicate, run in groupby(range(len(content)), duplicate_mask.item)
            if is_duplicate
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        retained_bytes = np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = doc_id, len(content), spans, retained_bytes
    return sort_rows(results[row] for row in rows)


def removed(spark, rows, length, **options):
    results = remove_repeats(documents(spark, rows), length, **options).collect()
    return sort_rows(
        (i, size, list(map(tuple, spans)), retained_bytes)
        for i, size, spans, retained_bytes in results
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 255]), min_size=1, max_size=300),
    st.integers(1, 40),
)
def test_interval_expansion_computes_lcp_up_to_threshold(values, length):
    text = np.array(values, np.uint8)
    cyclic_text = bytes(values) * 41
    windows = [cyclic_text[start : start + length] for start in range(len(values))]
    order = suffix_array(text, length)
    ordered_windows = [windows[start] for start in order]
    assert ordered_windows == sorted(windows)
    expected = [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(ordered_windows, ordered_windows[1:])
        ),
    ]
    assert lcp_array(text[order - 1], length).tolist() == expected
    classes = substring_classes(text, length).tolist()
    assert len(set(zip(classes, windows))) == len(set(classes)) == len(set(windows))


@pytest.mark.parametrize("route_bytes", [1 << 20, 400])
def test_removes_all_but_first_occurrence(spark, chance, many_slices, route_bytes):
    passage = generate_text(chance, 60)
    original = generate_text(chance, 300)
    long_text = generate_text(chance, 40_000)
    threshold_text = "".join(chance.choices("0123456789", k=100))
    texts = [
        f"{generate_text(chance, 20)} {passage} {generate_text(chance, 20)}"
        for _ in range(40)
    ]
    texts += (
        [original] * 30
        + [replace_random_words(chance, original, 8) for _ in range(10)]
        + [long_text, long_text]
    )
    texts += [
        threshold_text[:50],
        threshold_text[50:],
        threshold_text,
        f"<{threshold_text[:99]}>",
        f"<{threshold_text}>",
        "short",
        "short",
    ]
    texts += ["ab" * 20_000, "z" * 101, "é" * 80, generate_text(chance, 40) * 3]
    chance.shuffle(texts)
    rows = generate_edge_case_rows(chance) + list(enumerate(texts, 1000))
    assert removed(spark, rows, 100, route_bytes=route_bytes) == brute_force(rows, 100)


@pytest.mark.parametrize("length", [1, 12])
def test_short_repeats_over_a_small_alphabet(spark, chance, length):
    rows = [
        (i, "".join(chance.choices("aab", k=chance.randint(0, 90)))) for i in range(60)
    ]
    assert removed(spark, rows, length, route_bytes=2000) == brute_force(rows, length)


def test_duplicate_doc_id_ties_are_broken_by_smallest_doc_key(spark, chance):
    passage = generate_text(chance, 50)
    docs_df = documents(spark, [(1, f"[{passage}]"), (1, f"({passage})")])
    first, second = (row.text.encode() for row in docs_df.orderBy(doc_key()).collect())
    actual = {row.kept for row in remove_repeats(docs_df).collect()}
    assert actual == {first, second[:1] + second[-1:]}


def test_deduplication_preserves_schema_and_utf8_boundaries(spark, chance):
    passage = generate_text(chance, 50)
    # "é" and "è" share a leading UTF-8 byte, so the repeat ends mid-character.
    rows = [
        (1, f"x{passage}é one"),
        (2, f"two {passage}è end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "n_chars", "kept"
    ) == [
        (*rows[0], len(rows[0][1]), "extra"),
        (2, "two  end", 8, "extra"),
        (4, None, None, "extra"),
        (5, "", 0, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert removed(spark, [], 100) == []
