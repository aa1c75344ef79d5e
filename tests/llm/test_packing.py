"""Tests for sequence packing against exhaustive search, per-item best fit and reference token IDs."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridorders.llm.bin_plan import best_fit_decreasing, plan_bins, reduce_by_dominance
from gridorders.llm.documents import tokenizer_file
from gridorders.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpora import (
    generate_edge_case_rows,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def optimal_bin_count(sizes, capacity):
    @cache
    def search(item_idx, residual_capacities):
        if item_idx == len(sizes):
            return len(residual_capacities)
        next_states = {(*residual_capacities, capacity - sizes[item_idx])} | {
            (
                *residual_capacities[:bin_idx],
                residual - sizes[item_idx],
                *residual_capacities[bin_idx + 1 :],
            )
            for bin_idx, residual in enumerate(residual_capacities)
            if residual >= sizes[item_idx]
        }
        return min(search(item_idx + 1, tuple(sorted(state))) for state in next_states)

    return search(0, ())


def expand_bin_patterns(patterns):
    return [
        [size for size, count in size_counts for _ in range(count)]
        for size_counts, n_bins in patterns
        for _ in range(n_bins)
    ]


def test_dominance_reduction_preserves_optimal_bin_count(chance):
    cardinalities = set()
    for _ in range(1500):
        capacity = chance.randint(8, 40)
        min_size = chance.randint(1, capacity // 3)
        max_size = chance.randint(capacity // 2, capacity)
        sizes = sorted(
            (chance.randint(min_size, max_size) for _ in range(8)), reverse=True
        )
        counts = np.bincount(sizes, minlength=capacity + 1)
        fixed_bins = expand_bin_patterns(reduce_by_dominance(counts))
        remaining_sizes = np.repeat(np.arange(capacity + 1), counts)[::-1].tolist()
        assert sorted(sum(fixed_bins, remaining_sizes), reverse=True) == sizes
        assert all(sum(bin_items) <= capacity for bin_items in fixed_bins)
        assert len(fixed_bins) + optimal_bin_count(
            remaining_sizes, capacity
        ) == optimal_bin_count(sizes, capacity)
        cardinalities.update(map(len, fixed_bins))
    assert cardinalities == {1, 2, 3}


def test_bulk_best_fit_matches_per_item_best_fit(chance):
    for _ in range(200):
        sizes = chance.choices([chance.randint(1, 50) for _ in range(8)], k=120)
        loads = []
        for size in sorted(sizes, reverse=True):
            feasible_loads = [load for load in loads if load + size <= 50]
            if feasible_loads:
                loads[loads.index(max(feasible_loads))] += size
            else:
                loads.append(size)
        bins = expand_bin_patterns(
            best_fit_decreasing(np.bincount(sizes, minlength=51))
        )
        assert sorted(map(sum, bins)) == sorted(loads)
        assert sorted(sum(bins, [])) == sorted(sizes)


def test_plan_size_is_bounded_for_a_trillion_pieces(chance):
    histogram = {size: chance.randrange(10**9) for size in range(1, 2049)}
    fixed_patterns, best_fit_patterns = plan_bins(histogram, 2048)
    packed_counts = Counter()
    for size_counts, n_bins in fixed_patterns + best_fit_patterns:
        packed_counts.update({size: count * n_bins for size, count in size_counts})
    assert (
        packed_counts == histogram
        and len(fixed_patterns + best_fit_patterns) < 4 * 2048
    )


def test_every_token_is_packed_once_without_gaps(spark, chance):
    rows = generate_edge_case_rows(chance, 120)
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    rows += [(900, " a" * 511), (901, " a" * 512), (902, " a" * 1023)]
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 512 or 512, len(ids), 512)]
        for piece, (start, piece_tokens) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes())
            )

    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), path, capacity=512), capacity=512
    )
    packed_rows = packed_df.orderBy("offset").collect()
    assert sort_rows(tuple(row[:5]) for row in packed_rows) == sort_rows(expected)
    sequences = defaultdict(bytes)
    for row in packed_rows:
        assert row.offset * 4 == len(sequences[row.sequence_id])
        sequences[row.sequence_id] += row.ids
    assert max(map(len, sequences.values())) <= 512 * 4
    assert len(sequences) <= 1.01 * sum(row.length for row in packed_rows) / 512 + 1
    assert (
        dict(collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, many_slices):
    lengths_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, id % 97 + 1, 30) AS length"
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            pack_pieces(
                with_conflicting_columns(lengths_df.repartition(n_partitions)), 100
            )
        )
        for n_partitions in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len({row[-3:-1] for row in single_partition_rows}) == 3000
    )


def test_packing_supports_map_and_variant_columns(spark):
    columns = (
        "50 AS length",
        "map('k', id) AS notes",
        "parse_json(string(id)) AS `raw.json`",
    )
    packed_df = pack_pieces(spark.range(6).selectExpr(*columns), 100)
    assert collect_sorted_tuples(packed_df, "sequence_id", "offset") == [
        (n // 2, n % 2 * 50) for n in range(6)
    ]


def test_empty_input_returns_no_pieces(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), tokenizer_file("byte_bpe_50k.json")
    )
    assert pack_pieces(pieces_df).count() == 0


@pytest.mark.parametrize("length", [None, 0, 101])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        plan_bins({length: 1}, 100)
