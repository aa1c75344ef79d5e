"""Merkle manifest of a corpus: one root that commits to every row, with short inclusion proofs.

The rows of each group, such as a language, form the leaves of one tree in ascending `doc_id` order.
The roots of these trees are the leaves of a top tree. All digests are SHA-256 in lowercase hex, and
a parent is the hash of its children's concatenated hex digests. A manifest folder has two tables:

    log    every node, with its postorder `position` in its tree; see `postorder_log`
    trees  each group's index, size and subroot; written last, so it acts as the commit marker

Each builder processes one aligned block of a few hundred nodes, regardless of group size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
)

from gridorders.llm.arrays import Batches
from gridorders.llm.documents import doc_id, map_batches, run_frugally, ship_library
from gridorders.llm.postorder_log import TreeShape, completed_nodes
from gridorders.operators.joins import flag_membership, lookup
from gridorders.operators.ordered import with_global_row_number
from gridorders.operators.rows import union_by_name
from gridorders.storage import save_pass, scratch_tables

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TOP_TREE = -1

_NODES_PER_BUILDER = 512
_BLOCKS_PER_BATCH = 1024
_LOG_SCHEMA = (
    "tree bigint, n_leaves bigint, position bigint, level bigint, node bigint, digest string,"
    " doc_id bigint, is_root boolean"
)
_ADDRESS_SCHEMA = "tree bigint, block bigint, source bigint, position bigint"
_LEAF_PROOF_SCHEMA = (
    "tree bigint, doc_id bigint, leaf string, presented string,"
    " proof array<struct<left: string, right: string>>"
)
_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Hash a row's `fields`, encoding each as `<byte length>:<text>`, or `-` if null."""
    values = [col(name).cast("string") for name in fields]
    framed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in framed)), 256)


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a `leaf` digest and the sibling digests in its `proof`."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def _builder_levels(fan_out: int) -> int:
    return TreeShape(_NODES_PER_BUILDER, fan_out).height


def _append_block(block: pa.Table, fan_out: int, base: int) -> pa.Table:
    """Build one block's log entries, skipping non-leaf `base` nodes, which are already logged."""
    columns = block.sort_by("node").to_pydict()
    shape = TreeShape(columns["n_leaves"][0], fan_out)
    doc_ids = iter(columns["doc_id"])
    nodes = zip(columns["node"], columns["digest"])
    completed = completed_nodes(shape, base, base + _builder_levels(fan_out), nodes)
    levels, indices, digests = zip(
        *(node for node in completed if not 0 < node[0] == base)
    )
    return pa.table(
        {
            "tree": columns["tree"][:1] * len(levels),
            "n_leaves": [shape.n_leaves] * len(levels),
            "position": list(map(shape.position, levels, indices)),
            "level": levels,
            "node": indices,
            "digest": digests,
            "doc_id": pa.array(
                [None if level else next(doc_ids) for level in levels], pa.int64()
            ),
            "is_root": [level == shape.height for level in levels],
        }
    )


def _build_tier(nodes: DataFrame, fan_out: int, base: int) -> DataFrame:
    blocks = nodes.selectExpr(
        "*", f"node div {fan_out ** _builder_levels(fan_out)} AS block"
    )
    grouped = blocks.groupBy("tree", "block")
    return grouped.applyInArrow(
        lambda block: run_frugally(_append_block, block, fan_out, base), _LOG_SCHEMA
    )


def _write_trees(leaves: DataFrame, max_shape: TreeShape, prefix: str) -> DataFrame:
    """Build the trees over `leaves` and append them to the log, one tier at a time.

    Returns their root nodes.
    """
    tiers: list[DataFrame] = []
    for base in range(0, max(1, max_shape.height), _builder_levels(max_shape.fan_out)):
        nodes = tiers[-1].filter(f"level = {base} AND NOT is_root") if tiers else leaves
        _build_tier(nodes, max_shape.fan_out, base).write.parquet(f"{prefix}-{base}")
        tiers.append(
            leaves.sparkSession.read.schema(_LOG_SCHEMA).parquet(f"{prefix}-{base}")
        )
    return union_by_name(tiers).filter("is_root")


def _proof_path(
    tree: int, subtree: TreeShape, top: TreeShape, level: int, node: int
) -> Iterator[tuple[int, TreeShape, int, int]]:
    """Yield (tree, shape, level, index) from a node up through its subroot and the top tree."""
    yield from ((tree, subtree, *step) for step in subtree.path(level, node))
    yield from ((TOP_TREE, top, *step) for step in top.path(0, tree))


def _list_sibling_addresses(batches: Batches, top: TreeShape) -> Batches:
    """Yield the log addresses of the proof siblings shared by all leaves of each block."""
    levels = _builder_levels(top.fan_out)
    for batch in batches:
        for chunk in pa.table(batch).to_batches(_BLOCKS_PER_BATCH):
            rows = []
            for tree, n_leaves, block in zip(*chunk.to_pydict().values()):
                subtree = TreeShape(n_leaves, top.fan_out)
                for source, shape, level, node in _proof_path(
                    tree, subtree, top, levels, block
                ):
                    left, right = shape.siblings(level, node)
                    rows += [
                        (tree, block, source, position) for position in left + right
                    ]
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), ["tree", "block", "source", "position"]
                )


def _extract_proofs(asked: pa.Table, entries: pa.Table, top: TreeShape) -> pa.Table:
    """Build proofs for one block's requested leaves by looking up log `entries` by position."""
    columns = entries.to_pydict()
    digests = dict(zip(zip(columns["source"], columns["position"]), columns["digest"]))

    @cache
    def get_siblings(
        source: int, shape: TreeShape, level: int, node: int
    ) -> tuple[str, ...]:
        sides = shape.siblings(level, node)
        return tuple(
            "".join(digests[source, position] for position in side) for side in sides
        )

    proofs = []
    if asked.num_rows:
        tree = asked["tree"][0].as_py()
        subtree = TreeShape(asked["n_leaves"][0].as_py(), top.fan_out)
        for node in asked["node"].to_pylist():
            proofs.append(
                [
                    get_siblings(*step)
                    for step in _proof_path(tree, subtree, top, 0, node)
                ]
            )
    leaves = asked.select(["tree", "doc_id", "leaf", "presented"])
    return leaves.append_column("proof", pa.array(proofs, _PROOF_TYPE))


class Manifest:
    """Reader for a manifest written by `write_manifest`. `root` is None if it has no rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        trees = spark.read.parquet(f"{folder}/trees")
        top_row = trees.filter(f"tree = {TOP_TREE}").first()
        self.root = top_row["subroot"]
        self.fields = tuple(top_row["fields"])
        self._top = TreeShape(top_row["n_leaves"], top_row["fan_out"])
        self.trees = trees.filter(f"tree != {TOP_TREE}").drop("fan_out", "fields")

    @property
    def log(self) -> DataFrame:
        """All nodes, with `tree`, `position`, `level`, `node`, `digest` and each leaf's `doc_id`."""
        reader = self._spark.read.schema(_LOG_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self._folder}/log")

    def _leaves(self) -> DataFrame:
        leaves = self.log.filter(f"level = 0 AND tree != {TOP_TREE}")
        return leaves.selectExpr("tree", "n_leaves", "node", "doc_id", "digest AS leaf")

    def _prove(self, leaves: DataFrame) -> DataFrame:
        """Build proofs from each block's log range, fetching upper siblings once per block."""
        top = self._top
        levels = _builder_levels(self._top.fan_out)
        requested = leaves.selectExpr("*", f"node div {top.fan_out**levels} AS block")
        blocks = requested.select("tree", "n_leaves", "block").distinct()
        addresses = map_batches(
            blocks, _list_sibling_addresses, _ADDRESS_SCHEMA, top=top
        )

        in_block = expr(f"level < {levels} AND tree != {TOP_TREE}")
        entry_columns = "tree AS source", "position", "digest"
        upper_nodes = self.log.filter(~in_block).selectExpr(*entry_columns)
        block_expr = f"node div bigint(pow({top.fan_out}, {levels} - level)) AS block"
        block_nodes = self.log.filter(in_block).selectExpr(
            "tree", block_expr, *entry_columns
        )
        entries = block_nodes.union(
            lookup(addresses, upper_nodes, ["source", "position"], "inner")
        )

        cogrouped = requested.groupBy("tree", "block").cogroup(
            entries.groupBy("tree", "block")
        )
        proofs = cogrouped.applyInArrow(
            lambda block, log: run_frugally(_extract_proofs, block, log, top),
            _LEAF_PROOF_SCHEMA,
        )
        with_subroots = lookup(proofs, self.trees.select("tree", "subroot"), ["tree"])
        root = lit(self.root).cast("string").alias("root")
        return with_subroots.select(
            "doc_id", "leaf", "subroot", root, "proof", "presented"
        )

    def proofs(self, requested: DataFrame | None = None) -> DataFrame:
        """Return inclusion proofs for all recorded rows, or those with a `doc_id` in `requested`.

        The columns are `doc_id`, `leaf`, `subroot`, `root` and `proof`. A proof lists the
        concatenated `left` and `right` sibling digests from the leaf up. See `root_from_proof`.
        """
        leaves = self._leaves()
        if requested is not None:
            doc_ids = requested.select(doc_id()).distinct()
            leaves = lookup(leaves, doc_ids, ["doc_id"], "left_semi", match_nulls=True)
        return self._prove(leaves.selectExpr("*", "leaf AS presented")).drop(
            "presented"
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the rows added or changed since the manifest was written, with all columns."""
        rows = documents.select(
            struct("*").alias("row"), leaf_digest(self.fields).alias("leaf")
        )
        recorded = self._leaves().select("leaf").distinct()
        return lookup(rows, recorded, ["leaf"], "left_anti").select("row.*")

    def verify(self, documents: DataFrame) -> DataFrame:
        """Check whether each recorded row is still present and unchanged in `documents`.

        Returns the columns of `proofs` plus `folded_root`, recomputed from the current row and its
        recorded siblings, and `verified`, which is true if that matches the root. The current row
        is an exact match if one exists, otherwise the `unlisted` row with the same ID and smallest
        digest. Deleted rows have a null `folded_root`. Duplicate counts are not compared.
        """
        with scratch_tables(self._spark) as save:
            digests = documents.select(doc_id(), leaf_digest(self.fields).alias("leaf"))
            current = save(digests.distinct())
            recorded = self._leaves()
            changed = lookup(
                current, recorded.select("leaf").distinct(), ["leaf"], "left_anti"
            )
            fallbacks = changed.groupBy("doc_id").agg(F.min("leaf").alias("presented"))
            flagged = flag_membership(recorded, current, ["leaf"], "intact")
            matched = lookup(flagged, fallbacks, ["doc_id"], match_nulls=True)
            current_digest = expr("if(intact, leaf, presented)")
            leaves = save_pass(
                matched.withColumn("presented", current_digest).drop("intact")
            )
        proofs = self._prove(leaves).withColumn(
            "folded_root", root_from_proof("presented", "proof")
        )
        return proofs.selectExpr("*", "folded_root <=> root AS verified").drop(
            "presented"
        )


def write_manifest(
    documents: DataFrame,
    folder: str,
    group_column: str = "lang",
    fields: Sequence[str] = DOCUMENT_FIELDS,
    fan_out: int = 8,
) -> Manifest:
    """Write a manifest of every row's `fields` to `folder`, which must not already contain one.

    Groups are sorted bytewise, nulls first. The root of a single-leaf tree is that leaf. Every row
    becomes a leaf, including duplicates; null IDs sort first, and ties are broken by digest. Null
    and empty values hash differently, and texts of any length are hashed in full in the task that
    reads them. Other columns are ignored. Empty input produces a manifest with no rows or root.
    """
    if fan_out < 2:
        raise ValueError("A node must have room for two children")
    spark = documents.sparkSession
    ship_library(spark)
    with scratch_tables(spark) as save:
        key = col(group_column).cast("string").alias("key")
        digests = save(
            documents.select(key, doc_id(), leaf_digest(fields).alias("digest"))
        )
        numbered = with_global_row_number(digests, digests.columns, "number")
        extents = F.min("number").alias("first"), count("*").alias("n_leaves")
        groups = with_global_row_number(
            numbered.groupBy("key").agg(*extents), ["first"], "tree"
        )
        groups = save(groups.withColumn("tree", col("tree") - 1))
        n_trees, max_leaves = groups.selectExpr(
            "count(*)", "coalesce(max(n_leaves), 0)"
        ).first()

        leaves = lookup(
            numbered, groups, ["key"], "inner", match_nulls=True
        ).selectExpr("tree", "n_leaves", "number - first AS node", "digest", "doc_id")
        subroots = _write_trees(
            leaves, TreeShape(max_leaves, fan_out), f"{folder}/log/groups"
        )
        top_exprs = f"{TOP_TREE}L AS tree", f"{n_trees}L AS n_leaves"
        leaves = subroots.selectExpr(
            "tree AS node", *top_exprs, "digest", "bigint(null) AS doc_id"
        )
        root = _write_trees(leaves, TreeShape(n_trees, fan_out), f"{folder}/log/top")

        settings = lit(fan_out).alias("fan_out"), lit(list(fields)).alias("fields")
        top_row = root.selectExpr(*top_exprs, "max(digest) AS subroot").select(
            "*", *settings
        )
        with_subroots = groups.join(
            subroots.selectExpr("tree", "digest AS subroot"), "tree"
        )
        union_by_name([with_subroots.drop("first"), top_row]).write.parquet(
            f"{folder}/trees"
        )
    return Manifest(spark, folder)
