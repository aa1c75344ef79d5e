"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Shingle sets are deduplicated before the join. Sets that could have a match are indexed in prefix
trees of bounded size, and the join runs in two stages:

1. Sets that share a MinHash value are bucketed into a tree and joined with each other. This finds
   most edges and merges even a very large cluster of near-duplicates in linear time.
2. Each set probes the trees that may contain a match from another group. The `visits` module prunes
   the other trees using exact bounds, so no edge between two groups is missed.

Sets are identified by 64-bit hashes, and shingles by hashes of at least 56 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from gridorders.llm.arrays import flatten_list, columns_to_numpy
from gridorders.llm.documents import doc_key, run_frugally
from gridorders.llm.prefix_tree import PrefixTree
from gridorders.llm.shingles import build_ordered_sets
from gridorders.llm.visits import needed_visits
from gridorders.operators.components import connected_components, map_to_components
from gridorders.operators.joins import lookup
from gridorders.operators.rows import first_per_key
from gridorders.storage import Saver, save_pass, scratch_tables

_TOKENS_PER_SET = 2048
_EDGE_SCHEMA = "a bigint, b bigint"


def _find_matches(
    rows: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each `stored` row's index with the indices of the `probing` rows that match it."""
    tokens, offsets = flatten_list(rows["tokens"].combine_chunks())
    sets = np.split(tokens.to_numpy(), offsets[1:-1])
    sizes = rows["n_shingles"].to_numpy()
    build_idx, probe_idx = map(
        np.flatnonzero, columns_to_numpy(rows, "stored", "probing")
    )
    tree = PrefixTree([sets[row] for row in build_idx], sizes[build_idx])
    for idx, matches in tree.matches(
        [sets[row] for row in probe_idx], sizes[probe_idx], threshold
    ):
        yield build_idx[idx], probe_idx[matches]


def _spanning_edges(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return edges from each group to the smallest group ID in its connected component.

    The edges are independent of row order, so task retries produce the same result.
    """
    original = rows["group"].to_numpy()
    groups = original.copy()
    for idx, matches in _find_matches(rows, threshold):
        if (groups[matches] != groups[idx]).any():
            connected = np.append(groups[matches], groups[idx])
            groups[np.isin(groups, connected)] = connected.min()
    return pa.table({"a": original, "b": groups}).filter(original != groups)


def _all_edges(rows: pa.Table, threshold: Fraction) -> pa.Table:
    keys = rows["group"].to_numpy()
    pairs = [
        (idx, row) for idx, matches in _find_matches(rows, threshold) for row in matches
    ]
    edges = np.sort(keys[np.array(pairs, int).reshape(-1, 2)], axis=1)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]}).filter(
        edges[:, 0] != edges[:, 1]
    )


class _SimilarityJoin:
    """Join stages over the distinct sets in `doc_sets`, the output of `build_ordered_sets`."""

    def __init__(
        self, doc_sets: DataFrame, threshold: Fraction, tree_sets: int, save: Saver
    ):
        self._threshold, self._save = threshold, save
        self._tree_weight = tree_sets * _TOKENS_PER_SET
        distinct = doc_sets.filter("size(tokens) > 0").dropDuplicates(["set_key"])
        weight = greatest(size("tokens"), lit(_TOKENS_PER_SET))
        self.sets = save(
            distinct.drop("doc_id", "doc_key").withColumn("weight", weight)
        )

    def _split_counts(self, rows: DataFrame, key: str) -> DataFrame:
        """Count the `sets` per `key` and the weight-bounded partitions (`parts`) they need."""
        n_partitions = ceil(F.sum("weight") / self._tree_weight).alias("parts")
        return rows.groupBy(key).agg(n_partitions, count("*").alias("sets"))

    @staticmethod
    def _part(key: str) -> Column:
        return pmod(xxhash64("set_key", key), col("parts"))

    def _in_trees(self, rows: DataFrame) -> DataFrame:
        """Assign each bucket (`site`) a `tree`, salting oversized buckets across several trees."""
        with_counts = lookup(rows, self._split_counts(rows, "site"), ["site"], "inner")
        return with_counts.withColumn(
            "tree", xxhash64("site", self._part("site"))
        ).drop("parts")

    def _search(self, assignments: DataFrame, every_pair: bool = False) -> DataFrame:
        """Build each `tree` from its `stored` sets and probe it with its `probing` sets."""
        threshold = self._threshold
        edge_fn = _all_edges if every_pair else _spanning_edges
        rows = assignments.select("set_key", "group", "tree", "stored", "probing").join(
            self.sets.select("set_key", "n_shingles", "tokens"), "set_key"
        )
        trees = rows.groupBy("tree")
        return trees.applyInArrow(
            lambda tree: run_frugally(edge_fn, tree, threshold), _EDGE_SCHEMA
        )

    def links_among_neighbours(self) -> DataFrame:
        """Return edges connecting similar sets that share a MinHash value."""
        bucketed = self.sets.selectExpr("set_key", "weight", "explode(sketch) AS site")
        columns = {"group": col("set_key"), "stored": lit(True), "probing": lit(True)}
        return self._search(
            self._in_trees(bucketed).filter("sets > 1").withColumns(columns)
        )

    def _homes(self, grouped: DataFrame) -> DataFrame:
        """Assign each set to one `tree`. Large groups get dedicated trees they need not probe."""
        with_counts = lookup(
            grouped, self._split_counts(grouped, "group"), ["group"], "inner"
        )
        bucket = "if(parts > 1, `group`, sketch[0]) AS site"
        assigned = self._in_trees(
            with_counts.selectExpr("set_key", "weight", "`group`", bucket)
        )
        return self._save(assigned.select("set_key", "weight", "group", "tree"))

    def links_across(self, grouped: DataFrame, every_pair: bool = False) -> DataFrame:
        """Return edges connecting groups with similar sets; `grouped` maps sets to a `group`."""
        assigned = self._homes(grouped)
        needed = needed_visits(self.sets, assigned, self._threshold, self._save)
        probes = self._save(
            needed.join(assigned.drop("tree"), "set_key").select(assigned.columns)
        )
        # To limit skew, replicate heavily probed trees and spread the probes across the replicas.
        replicas = self._split_counts(probes, "tree")
        all_salts = explode(sequence(lit(0), col("parts") - 1))
        build = lookup(assigned, replicas, ["tree"], "inner").withColumn(
            "part", all_salts
        )
        probe = lookup(probes, replicas, ["tree"], "inner").withColumn(
            "part", self._part("tree")
        )
        combined = build.selectExpr("*", "true AS stored").union(
            probe.selectExpr("*", "false")
        )
        columns = {"tree": xxhash64("tree", "part"), "probing": ~col("stored")}
        return self._search(combined.withColumns(columns), every_pair)


def _exact_threshold(threshold: float, shingle_size: int) -> Fraction:
    if not 0 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _group_documents(
    documents: DataFrame, shingle_size: int, threshold: float, tree_sets: int
) -> DataFrame:
    """Return each `doc_key` with its `doc_id`, `n_shingles` and its group's `first` ID and key."""
    exact_threshold = _exact_threshold(threshold, shingle_size)
    with scratch_tables(documents.sparkSession) as save:
        doc_sets = save(build_ordered_sets(documents, shingle_size, exact_threshold))
        join = _SimilarityJoin(doc_sets, exact_threshold, tree_sets, save)
        initial = connected_components(join.links_among_neighbours())
        grouped = map_to_components(
            join.sets.withColumn("group", col("set_key")), "group", initial
        )
        final = connected_components(join.links_across(grouped))

        group_expr = "if(n_shingles > 0, set_key, doc_key) AS `group`"
        unmerged = doc_sets.selectExpr("doc_key", "doc_id", "n_shingles", group_expr)
        merged = map_to_components(
            map_to_components(unmerged, "group", initial), "group", final
        )
        first_doc = F.min(struct(col("doc_id").isNull(), "doc_id", "doc_key")).alias(
            "first"
        )
        return save_pass(
            lookup(merged, merged.groupBy("group").agg(first_doc), ["group"])
        )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    tree_sets: int = 256,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles` and `component_id` for each row.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's shingles are
    its distinct n-grams of `shingle_size` words, or its whole word sequence if that is shorter. Two
    documents match if their shingle sets have a Jaccard similarity of at least `threshold`. Texts
    that are null or have no words match nothing, and texts of any length are compared in full.

    `component_id` is the smallest ID in the connected component, and is null only if all its IDs
    are null. Every input row is returned, including those with null or duplicate IDs. Other columns
    are ignored, and empty input returns no rows. `tree_sets` bounds the size of a prefix tree and
    does not affect the result.
    """
    grouped = _group_documents(documents, shingle_size, threshold, tree_sets)
    labeled = lookup(documents.select(doc_key()), grouped, ["doc_key"])
    return labeled.selectExpr("doc_id", "n_shingles", "first.doc_id AS component_id")


def remove_near_duplicates(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    tree_sets: int = 256,
) -> DataFrame:
    """Keep the row with the smallest ID in each of the `near_duplicate_groups`, with all columns.

    Rows with the same ID and text are deduplicated even if they have no words. Ties go to the row
    whose other columns sort first when serialized as JSON.
    """
    grouped = _group_documents(documents, shingle_size, threshold, tree_sets)
    rows = documents.select(struct("*").alias("row"), doc_key())
    deduplicated = first_per_key(
        rows, ["doc_key"], [to_json(col("row").dropFields("text"))]
    )
    representatives = grouped.filter("doc_key = first.doc_key")
    return deduplicated.join(representatives, "doc_key", "left_semi").select("row.*")


def similar_sets(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    tree_sets: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Find all pairs of distinct shingle sets that match as defined in `near_duplicate_groups`.

    Returns pairs of set keys (`a` < `b`), and each document's `doc_id` and `set_key`. A cluster of
    n near-duplicates has about n * n / 2 pairs, so prefer `near_duplicate_groups` when possible.
    """
    exact_threshold = _exact_threshold(threshold, shingle_size)
    with scratch_tables(documents.sparkSession) as save:
        doc_sets = save(build_ordered_sets(documents, shingle_size, exact_threshold))
        join = _SimilarityJoin(doc_sets, exact_threshold, tree_sets, save)
        pairs = join.links_across(
            join.sets.withColumn("group", col("set_key")), every_pair=True
        )
        return save_pass(pairs.distinct()), save_pass(
            doc_sets.select("doc_id", "set_key")
        )
