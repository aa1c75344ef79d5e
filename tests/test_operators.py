"""Tests for the generic operators against brute-force reference results."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, spark_partition_id

from gridorders.operators import ordered
from gridorders.operators.components import connected_components
from gridorders.operators.joins import flag_membership, lookup, lookup_with_default
from gridorders.operators.projection import utm_to_lat_lon
from gridorders.operators.rows import latest_per_key, find_duplicate_rows
from gridorders.operators.runs import condense_events, merge_spans
from gridorders.operators.similarity import bucket_pairs, similar_items
from gridorders.storage import save_pass
from tests.builders import collect_multiset, make_df, collect_tuples

START = datetime(2025, 1, 1)

# Skewed distribution: a hot key, a null key and a few low-frequency keys.
KEYS = ["hot"] * 12 + [None] * 3 + list("abcde")


@pytest.fixture
def chance():
    return random.Random(7)


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key bigint", [(1,), (None,)])
    lookup_df = make_df(spark, "key bigint, name string", [(1, "one"), (None, "none")])
    assert set(collect_tuples(lookup(df, lookup_df, ["key"]))) == {
        (1, "one"),
        (None, None),
    }
    assert set(collect_tuples(lookup(df, lookup_df, ["key"], match_nulls=True))) == {
        (1, "one"),
        (None, "none"),
    }


def test_flag_membership_does_not_fan_out_or_match_nulls(spark):
    df = make_df(spark, "key bigint", [(1,), (1,), (2,), (None,)])
    members_df = make_df(spark, "key bigint", [(1,), (1,), (None,)])
    flagged_df = flag_membership(df, members_df, ["key"], "member")
    assert collect_multiset(flagged_df) == {
        (1, True): 2,
        (2, False): 1,
        (None, False): 1,
    }


def test_lookup_default_applies_to_unmatched_keys_but_not_null_keys(spark):
    df = make_df(spark, "id bigint, key string", enumerate(["a", "b", None]))
    lookup_df = make_df(spark, "key string, value double", [("a", 7.0), (None, 8.0)])
    salt_collisions_df = df.selectExpr("string(xxhash64(id)) AS key", "9D AS value")
    result_df = lookup_with_default(
        df, lookup_df.union(salt_collisions_df), "key", "value", 0.0, salt="id"
    )
    assert collect_multiset(result_df, "key", "value") == {
        ("a", 7.0): 1,
        ("b", 0.0): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_latest_per_key_returns_whole_row_regardless_of_partitioning(spark, partitions):
    rows = [
        (1, 5, None),
        (1, None, 9),
        (1, 5, 2),
        (1, 4, 8),
        (2, None, None),
        (2, None, None),
    ]
    df = make_df(spark, "key bigint, a bigint, b bigint", rows).repartition(partitions)
    assert collect_multiset(latest_per_key(df, ["key"], ["a", "b"])) == {
        (1, 5, 2): 1,
        (2, None, None): 1,
    }


def test_find_duplicate_rows_matches_exactly_and_is_idempotent(spark):
    df = make_df(
        spark,
        "id bigint, text string",
        enumerate(["a", "a", "A", "a ", None, None, "", ""]),
    )
    duplicates_df = find_duplicate_rows(df, ["text"])
    assert sorted(collect_tuples(duplicates_df)) == [
        (0, "a"),
        (1, "a"),
        (6, ""),
        (7, ""),
    ]
    assert collect_multiset(
        find_duplicate_rows(duplicates_df, ["text"])
    ) == collect_multiset(duplicates_df)


def test_find_duplicate_rows_keeps_infrequent_duplicates_and_avoids_hot_key_skew(
    spark, settings, many_slices
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    value_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 900 ELSE id END AS value"
    duplicates_df = find_duplicate_rows(
        spark.range(0, 9000, 1, 8).selectExpr("id", value_expr), ["value"]
    )
    assert sorted(collect_tuples(duplicates_df, "id")) == [
        (id_,) for id_ in range(9000) if id_ % 3 != 2
    ]
    assert (
        max(collect_multiset(duplicates_df.select(spark_partition_id())).values())
        < 1000
    )


def test_scan_in_order_carries_state_across_partitions(spark, many_slices, chance):
    rows = [
        (chance.choice(KEYS), pos, chance.choice([None] * 9 + [pos]))
        for pos in range(400)
    ]
    scanned_df = ordered.scan_in_order(
        make_df(spark, "key string, place bigint, value bigint", rows),
        ["key"],
        [desc("place")],
        before=ordered.SumBefore("value"),
        after=ordered.SumAfter("value"),
        last=ordered.LastBefore("value"),
    )
    actual = collect_tuples(scanned_df)
    assert len(actual) == len(rows)
    for key, pos, _, sum_before, sum_after, last_value in actual:
        values = [value for k, _, value in rows if k == key and value is not None]
        preceding = [value for value in values if value > pos]
        assert (sum_before, last_value) == (
            sum(preceding),
            min(preceding, default=None),
        )
        assert sum_after == sum(value for value in values if value < pos)


def test_global_row_number_is_contiguous_and_avoids_skew_on_duplicates(
    spark, many_slices
):
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 1234) AS value"
    )
    numbered_df = ordered.with_global_row_number(df, [desc("value")], "place")
    values = sorted((value for (value,) in collect_tuples(df)), reverse=True)
    assert collect_tuples(numbered_df) == list(enumerate(values, start=1))
    assert (
        max(collect_multiset(numbered_df.select(spark_partition_id())).values()) < 1200
    )


def test_quantiles_are_exact(spark, many_slices, chance):
    rows = [
        (chance.choice(KEYS), chance.choice([None, 1.0, chance.random()]))
        for _ in range(500)
    ]
    rows.append(("single", 3.0))
    df = make_df(spark, "key string, value double", rows)
    actual = collect_tuples(
        ordered.exact_quantiles(df, ["key"], "value", low=0.0, half=0.5, high=0.9)
    )
    assert len(actual) == len(set(KEYS)) + 1
    for key, *stats in actual:
        values = [value for k, value in rows if k == key and value is not None]
        expected = [
            len(values),
            np.mean(values),
            max(values),
            *np.quantile(values, [0, 0.5, 0.9]),
        ]
        assert stats == pytest.approx(expected)


def test_trailing_sums_respect_window_bounds_and_exclude_expired_outliers(
    spark, many_slices, chance
):
    def random_time():
        return START + timedelta(
            days=chance.randrange(40), microseconds=chance.randrange(2)
        )

    lookback = timedelta(days=7)
    events = [
        (chance.choice("aab"), random_time(), float(chance.randrange(9)))
        for _ in range(300)
    ]
    events.append(("a", START, math.inf))
    query_points = list({(chance.choice("abc"), random_time()) for _ in range(100)})
    sums_df = ordered.trailing_sums(
        make_df(spark, "key string, time timestamp_ntz", query_points),
        make_df(spark, "key string, time timestamp_ntz, value double", events),
        ["key"],
        "time",
        lookback,
        ["value"],
    )
    assert sorted(collect_tuples(sums_df)) == sorted(
        (
            key,
            end,
            sum(
                value
                for k, time, value in events
                if k == key and end - lookback <= time < end
            ),
        )
        for key, end in query_points
    )


def test_sessions_split_only_when_max_gap_is_exceeded(spark, chance):
    max_gap = timedelta(hours=36)
    events = [
        (
            chance.choice("ab"),
            START + timedelta(hours=12 * chance.randrange(200), microseconds=offset),
        )
        for offset in [0, 0, 1] * 60
    ]
    sessions = defaultdict(list)
    for key, time in sorted(events):
        if not sessions[key] or time - sessions[key][-1][-1] > max_gap:
            sessions[key].append([])
        sessions[key][-1].append(time)

    events_df = make_df(spark, "key string, time timestamp_ntz", events)
    spans_df = condense_events(
        events_df, ["key"], "time", max_gap, count("*").alias("events")
    )
    merged_df = merge_spans(spans_df, ["key"], max_gap, F.sum("events"))
    expected = [
        (key, times[0], times[-1], len(times))
        for key in sessions
        for times in sessions[key]
    ]
    assert sorted(collect_tuples(merged_df)) == expected


@pytest.mark.parametrize("at_once", [100, 1_000_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, chance, at_once
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    edges = [(node, node + 1) for node in range(3000)]
    edges += [(9000, leaf) for leaf in range(8000, 8500)]
    edges += [
        (-chance.randrange(1, 400), -chance.randrange(1, 400)) for _ in range(250)
    ]
    edges += [(7000, 7000), (1, 0), (1, 0)]

    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), at_once
    )
    assert sorted(collect_tuples(result_df)) == sorted(
        (node, min(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_similarity_join_recall_across_set_sizes(spark, chance, threshold):
    sets = set()
    for size in [1, 2, 4, 5, 9, 10, 20, 33, 39, 40, 41, 45, 50, 120]:
        base_tokens = chance.sample(range(150), size)
        for _ in range(12):
            prefix = base_tokens[: size - chance.randint(0, size // 4)]
            sets.add(
                frozenset(
                    prefix + chance.sample(range(400), chance.randint(0, size // 4 + 1))
                )
            )
    sets = list(sets) + list(sets)[:20]
    df = make_df(
        spark, "id bigint, text string", enumerate(" ".join(map(str, s)) for s in sets)
    )
    items_df = df.selectExpr(
        "id AS item", "cast(split(text, ' ') AS array<bigint>) AS tokens"
    )
    expected = [
        (a, b, similarity)
        for b in range(len(sets))
        for a in range(b)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    assert sorted(
        collect_tuples(similar_items(items_df, threshold, miss_rate=1e-6))
    ) == sorted(expected)
    actual = set(collect_tuples(similar_items(items_df, threshold)))
    assert {pair for pair in expected if pair[2] == 1} <= actual <= set(expected)
    assert len(actual) >= 0.99 * len(expected)


def test_candidate_pairs_grow_roughly_linearly_for_templated_sets(spark):
    def count_candidate_pairs(num_sets):
        value_expr = "pmod(xxhash64(id, n div 2), 6)"
        tokens_expr = (
            f"transform(sequence(0, 22), n -> xxhash64(n, {value_expr})) AS tokens"
        )
        templated_df = spark.range(num_sets, numPartitions=4).selectExpr(
            "id", tokens_expr
        )
        return bucket_pairs(templated_df, 0.8, 0.002, save_pass).count()

    small_count = count_candidate_pairs(10_000)
    large_count = count_candidate_pairs(40_000)
    assert large_count <= 6 * small_count and large_count < 40_000


def test_large_buckets_are_split_without_losing_pairs(spark):
    # All sets share 40 tokens. Sets with 4 extra tokens match each other; those with 7 do not.
    extra_tokens = "transform(sequence(1, if(id < 150, 4, 7)), n -> 100 + 10 * id + n)"
    items_df = spark.range(900).selectExpr(
        "id AS item", f"concat(sequence(1L, 40L), {extra_tokens}) AS tokens"
    )
    expected = {(a, b, 40 / 48): 1 for b in range(150) for a in range(b)}
    assert collect_multiset(similar_items(items_df, 0.8, miss_rate=1e-6)) == expected


@pytest.mark.parametrize("threshold", [0.6, 0.8, 1])
def test_similarity_join_is_exact_for_small_sets_with_rare_tokens(
    spark, chance, threshold
):
    base_sets = [
        chance.sample(range(300), size) for size in range(1, 20) for _ in range(3)
    ]
    sets = [
        {*tokens[start:], -extra}
        for tokens in base_sets
        for start in range(4)
        for extra in (1, 2)
    ]
    df = make_df(
        spark, "id bigint, text string", enumerate(" ".join(map(str, s)) for s in sets)
    )
    items_df = df.selectExpr(
        "id AS item", "cast(split(text, ' ') AS array<bigint>) AS tokens"
    )
    expected = {
        (a, b, similarity): 1
        for b in range(len(sets))
        for a in range(b)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    }
    # LSH banding would drop many pairs at this miss rate.
    assert (
        collect_multiset(similar_items(items_df, threshold, miss_rate=0.9)) == expected
    )


def test_similarity_join_finds_all_matches_for_hot_token_pair(spark):
    # All sets share 18 tokens. Sets with 1 extra token match every set; those with 3 match only
    # the sets with 1.
    extra_tokens = "transform(sequence(1, if(id < 260, 1, 3)), n -> 100 + 10 * id + n)"
    items_df = spark.range(300).selectExpr(
        "id AS item", f"concat(sequence(1L, 18L), {extra_tokens}) AS tokens"
    )
    pairs = [(a, b) for a in range(260) for b in range(a + 1, 300)]
    expected = {(a, b, 18 / (20 if b < 260 else 22)): 1 for a, b in pairs}
    assert collect_multiset(similar_items(items_df, 0.8, miss_rate=1e-6)) == expected


def latlon_to_utm(latitude, longitude, zone):
    """Convert degrees to UTM using Snyder's power series, independent of the code under test."""
    semi_major_axis, e2 = 6378137.0, 0.00669437999014
    ep2, phi = e2 / (1 - e2), math.radians(latitude)
    normal_radius = semi_major_axis / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    a = math.radians(longitude - (6 * zone - 183)) * math.cos(phi)
    steps = np.linspace(0, phi, 20_001)
    arc = np.trapezoid(
        semi_major_axis * (1 - e2) / (1 - e2 * np.sin(steps) ** 2) ** 1.5, steps
    )
    east = (
        a
        + (1 - t + c) * a**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * a**5 / 120
    )
    north = a**2 / 2 + (5 - t + 9 * c + 4 * c * c) * a**4 / 24
    north += (61 - 58 * t + t * t + 600 * c - 330 * ep2) * a**6 / 720
    northing = 0.9996 * (arc + normal_radius * math.tan(phi) * north)
    return 500_000 + 0.9996 * normal_radius * east, northing + (
        10_000_000 if latitude < 0 else 0
    )


@pytest.mark.parametrize(("zone", "south"), [(22, True), (33, False)])
def test_utm_to_lat_lon_inverts_reference_projection(spark, chance, zone, south):
    points = [
        (
            chance.uniform(1, 70) * (-1 if south else 1),
            6 * zone - 183 + chance.uniform(-3, 3),
        )
        for _ in range(50)
    ]
    utm_df = make_df(
        spark,
        "easting double, northing double",
        [latlon_to_utm(*p, zone) for p in points],
    )
    np.testing.assert_allclose(
        collect_tuples(utm_to_lat_lon(utm_df, zone, south)), points, rtol=0, atol=1e-8
    )


def test_utm_to_lat_lon_returns_null_unless_both_coordinates_are_finite(spark):
    points = [(673000.0, 7186000.0), (None, 1.0), (1.0, math.nan), (math.inf, 1.0)]
    valid_row, *invalid_rows = collect_tuples(
        utm_to_lat_lon(
            make_df(spark, "easting double, northing double", points), 22, True
        )
    )
    assert valid_row == pytest.approx((-25.432907758, -49.279683113), abs=1e-9)
    assert invalid_rows == [(None, None)] * 3
