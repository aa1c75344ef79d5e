"""Tests for the prefix-tree similarity join, using an all-pairs comparison as the reference."""

import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from gridorders.llm import jaccard, prefix_tree
from gridorders.llm.jaccard import (
    near_duplicate_groups,
    similar_sets,
    remove_near_duplicates,
)
from gridorders.llm.shingles import build_ordered_sets
from gridorders.llm.tallies import ButterflyNetwork
from gridorders.llm.visits import needed_visits
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    replace_random_words,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)


def shingles(text, length=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(1, len(words) - length + 1)) if words else []
    return frozenset(tuple(words[start : start + length]) for start in starts)


def meets_jaccard_threshold(left, right, threshold=Fraction(3, 4)):
    if min(len(left), len(right)) < threshold * max(len(left), len(right)):
        return False
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force(rows, length=5, threshold=Fraction(3, 4)):
    sets = [shingles(text, length) for _, text in rows]
    groups = np.arange(len(rows))
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(sets[left], sets[right], threshold):
            groups[groups == groups[left]] = groups[right]
    member_ids = [
        [rows[row_idx][0] for row_idx in np.flatnonzero(groups == group)]
        for group in groups
    ]
    min_ids = [min(set(ids) - {None}, default=None) for ids in member_ids]
    return sort_rows(
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, sets, min_ids)
    )


def generate_near_duplicates(rng):
    """Generate duplicates, borderline clusters, a transitive chain, and pairs at and just below the threshold."""
    texts = ["Few Words", "few\twords ", "few words more", "ÉCOLE", "école"]
    for words, max_edits, count in [
        (200, 4, 50),
        (200, 6, 30),
        (40, 1, 12),
        (900, 25, 8),
    ]:
        original = generate_text(rng, words)
        texts += [
            replace_random_words(rng, original, rng.randint(1, max_edits))
            for _ in range(count)
        ]
    chain = generate_text(rng, 500).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 400, 13)]
    for prefix_length in [34, 33] * 15:
        words = generate_text(rng, 44).split()
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    texts += [texts[9]] * 40
    rng.shuffle(texts)
    return list(enumerate(texts, 1000))


def generate_templated_texts(rng, count, fields=12, values=6):
    """Generate (doc_id, text) rows, filling each template field with one of `values` eight-word phrases."""
    phrases = [[generate_text(rng, 8) for _ in range(values)] for _ in range(fields)]
    return [(i, " ".join(map(rng.choice, phrases))) for i in range(count)]


def test_prefix_tree_matches_brute_force(chance, monkeypatch):
    monkeypatch.setattr(prefix_tree, "_CELLS_AT_ONCE", 500)
    sets = [
        frozenset(chance.sample(range(12), chance.randint(1, 12))) for _ in range(150)
    ]
    tokens = [np.array(sorted(token_set)) for token_set in sets]
    sizes = np.array(list(map(len, sets)))
    tree = prefix_tree.PrefixTree(tokens[:90], sizes[:90])
    for threshold in Fraction(1, 3), Fraction(3, 4), Fraction(1):
        actual = {
            (a, b) for a, hits in tree.matches(tokens, sizes, threshold) for b in hits
        }
        pairs = ((a, b) for a in range(90) for b in range(150))
        assert actual == {
            (a, b)
            for a, b in pairs
            if meets_jaccard_threshold(sets[a], sets[b], threshold)
        }


@pytest.mark.parametrize(
    ("words", "threshold", "tree_sets"), [(5, "0.75", 4), (2, "0.9", 256)]
)
def test_groups_are_connected_components_of_similarity_graph(
    spark, chance, words, threshold, tree_sets
):
    rows = generate_near_duplicates(chance) + generate_edge_case_rows(chance)
    rows.append((None, rows[0][1]))
    groups_df = near_duplicate_groups(
        documents(spark, rows), words, float(threshold), tree_sets
    )
    assert collect_sorted_tuples(groups_df) == brute_force(
        rows, words, Fraction(threshold)
    )


def test_returns_all_similar_pairs_of_distinct_sets(spark, chance, many_slices):
    rows = generate_near_duplicates(chance)
    pairs_df, members_df = similar_sets(documents(spark, rows), tree_sets=8)
    key_by_doc_id = dict(collect_sorted_tuples(members_df))
    sets = {key_by_doc_id[doc_id]: shingles(text) for doc_id, text in rows}
    assert len(sets) == len(set(sets.values()))
    expected = (
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    )
    assert collect_sorted_tuples(pairs_df) == sort_rows(expected)


def test_finds_all_templated_pairs_when_posting_lists_span_many_tiles(
    spark, chance, monkeypatch
):
    monkeypatch.setattr("gridorders.llm.visits._TILE_SIDE", 40)
    # Set sizes fall on both sides of 64, where the bitmap width changes.
    rows = [
        (i, text.split(" ", i % 7)[-1])
        for i, text in generate_templated_texts(chance, 700, fields=9, values=2)
    ]
    pairs_df, members_df = similar_sets(documents(spark, rows), tree_sets=2)
    sets = {
        key: shingles(rows[doc_id][1])
        for doc_id, key in collect_sorted_tuples(members_df)
    }
    expected = [
        (a, b)
        for a, b in combinations(sorted(sets), 2)
        if meets_jaccard_threshold(sets[a], sets[b])
    ]
    assert (
        collect_sorted_tuples(pairs_df) == sort_rows(expected) and len(expected) > 700
    )


def test_texts_sharing_only_template_phrases_require_few_visits(
    spark, chance, monkeypatch
):
    def spy_needed_visits(*args):
        visit_counts.append((visits_df := needed_visits(*args)).count())
        return visits_df

    visit_counts = []
    monkeypatch.setattr(jaccard, "needed_visits", spy_needed_visits)
    near_duplicate_groups(documents(spark, generate_templated_texts(chance, 4000)))
    assert visit_counts[0] < 100


@pytest.mark.parametrize("chunks", [7_500, 250_000, 25_000_000])
def test_chunk_fan_out_is_bounded_regardless_of_corpus_size(chunks):
    network = ButterflyNetwork.serving(chunks, 512)
    hashes = np.random.default_rng(1).integers(2**64, size=500_000, dtype=np.uint64)
    assert (
        chunks <= network.size < 1.02 * chunks
        and network.counts(5, hashes).num_rows <= 512
    )


def test_multi_stage_count_aggregation_preserves_shingle_order(
    spark, chance, monkeypatch
):
    docs_df = documents(spark, generate_near_duplicates(chance))
    monkeypatch.setattr("gridorders.llm.tallies._CHUNK_BYTES", 3000)
    expected = collect_sorted_tuples(build_ordered_sets(docs_df, 5, Fraction(3, 4)))
    monkeypatch.setattr("gridorders.llm.tallies._MAX_FAN_OUT", 5)
    assert (
        collect_sorted_tuples(build_ordered_sets(docs_df, 5, Fraction(3, 4)))
        == expected
    )


def test_deduplication_breaks_ties_by_remaining_columns(spark):
    rows = [(1, "same text", source) for source in ("web", "books", "news")]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert collect_sorted_tuples(remove_near_duplicates(docs_df)) == [rows[1]]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, chance):
    text = generate_text(chance, 200)
    other_text = generate_text(chance, 200)
    expected = [
        (2, replace_random_words(chance, text, 1)),
        (7, other_text),
        (8, None),
        (9, None),
        (None, "no id"),
    ]
    docs_df = documents(spark, [(5, text), (None, text), (7, other_text), *expected])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and collect_sorted_tuples(
        deduplicated_df, "doc_id", "text"
    ) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
