"""Tests for the Merkle manifest, using reference trees built level by level in memory."""

from collections import Counter
from hashlib import sha256
from itertools import batched, groupby

import pytest
from pyspark.errors import AnalysisException

from gridorders.llm.manifest import TOP_TREE, Manifest, root_from_proof, write_manifest
from gridorders.llm.postorder_log import TreeShape, completed_nodes
from gridorders.llm.queries import manifest_verdicts
from tests.llm.corpora import (
    generate_edge_case_rows,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def table(spark, rows):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema).coalesce(3))


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def reference_merkle_tree(leaves, fan_out):
    """Return the root hash and each leaf's proof path of (left, right) siblings per level."""
    level = leaves
    paths = [[] for _ in leaves]
    span = 1
    while len(level) > 1:
        sibling_groups = list(batched(level, fan_out))
        for leaf_idx, path in enumerate(paths):
            group_idx, pos = divmod(leaf_idx // span, fan_out)
            path.append(
                (
                    "".join(sibling_groups[group_idx][:pos]),
                    "".join(sibling_groups[group_idx][pos + 1 :]),
                )
            )
        level = list(map(digest, sibling_groups))
        span = span * fan_out
    return level[0], paths


def reference_merkle_proofs(rows, fan_out=8):
    """Yield (row, language subtree root, root, proof path) for each row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[2])
    ]
    trees = [reference_merkle_tree(list(map(leaf, group)), fan_out) for group in groups]
    root, top_paths = reference_merkle_tree([subroot for subroot, _ in trees], fan_out)
    for group, (subroot, paths), top_path in zip(groups, trees, top_paths):
        yield from (
            (row, subroot, root, path + top_path) for row, path in zip(group, paths)
        )


def reference_verification_results(rows, transform_row):
    for row, subroot, root, path in reference_merkle_proofs(rows):
        node_hash = leaf(transform_row(row))
        for left, right in path:
            node_hash = digest([left, node_hash, right])
        yield row[0], leaf(row), subroot, root, digest(
            map("".join, path)
        ), node_hash, node_hash == root


def make_corpus(counts_by_lang):
    languages = [lang for lang, count in counts_by_lang.items() for _ in range(count)]
    return [
        (7 * i % 10_007 + 100, "web", lang, i, f"Text {i}")
        for i, lang in enumerate(languages)
    ]


@pytest.mark.parametrize("fan_out", [2, 3, 8])
def test_nodes_are_emitted_in_postorder(fan_out):
    for n_leaves in [*range(1, 70), 511, 512, 513]:
        shape, leaves = TreeShape(n_leaves, fan_out), list(map(str, range(n_leaves)))
        log = list(completed_nodes(shape, 0, shape.height, enumerate(leaves)))
        assert [shape.position(level, node) for level, node, _ in log] == list(
            range(len(log))
        )
        assert log[-1] == (shape.height, 0, reference_merkle_tree(leaves, fan_out)[0])


def test_only_tampered_rows_fail_verification(spark, many_slices):
    def maybe_tamper(row):
        return (*row[:4], row[4].lower()) if row[0] % 3 == 0 else row

    rows = make_corpus(
        {"en": 4097, None: 512, "": 1, "é": 9, "z": 8, "Z": 513, "\uffff": 2, "😀": 64}
    )
    rows.append((0, None, "ninth", None, "Lone"))
    results_df = manifest_verdicts(
        table(spark, rows), table(spark, list(map(maybe_tamper, rows)))
    )
    assert collect_sorted_tuples(results_df) == sort_rows(
        reference_verification_results(rows, maybe_tamper)
    )


def test_log_is_contiguous_and_proofs_cover_edge_case_and_duplicate_rows(
    spark, chance, tmp_path
):
    rows = [
        (i, None, chance.choice(["pt", None]), None, text)
        for i, text in generate_edge_case_rows(chance)
    ]
    rows += [rows[0]] * 700
    write_manifest(table(spark, rows), str(tmp_path), fan_out=3)
    manifest = Manifest(spark, str(tmp_path))
    addresses = collect_sorted_tuples(manifest.log, "tree", "position")
    node_counts = Counter(tree for tree, _ in addresses)
    assert addresses == sort_rows(
        (t, pos) for t in (TOP_TREE, 0, 1) for pos in range(node_counts[t])
    )

    actual = [
        (*row[:4], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    expected = (
        (row[0], leaf(row), *rest) for row, *rest in reference_merkle_proofs(rows, 3)
    )
    assert sort_rows(actual) == sort_rows(expected)
    subset_proofs_df = manifest.proofs(
        table(spark, rows).filter("doc_id IS NULL OR doc_id = -3")
    )
    roots = subset_proofs_df.select(root_from_proof("leaf", "proof")).collect()
    assert roots == [(manifest.root,)] * sum(row[0] in (None, -3) for row in rows)


def test_distinguishes_modified_deleted_and_added_rows(spark, tmp_path):
    duplicate_id_row = (1, "web", "en", 1, "twin")
    unchanged_rows = [(1, "web", "en", 1, "a"), (None,) * 5]
    relabeled_row = (2, "web", "en", 0, "")
    deleted_row = (3, "web", "en", 0, "c")
    manifest = write_manifest(
        table(spark, [*unchanged_rows, duplicate_id_row, relabeled_row, deleted_row]),
        str(tmp_path),
    )
    new_rows = [
        (1, "web", "en", 1, None),
        (2, "web", "de", 0, ""),
        (4, "web", "en", 1, "added"),
    ]
    current_df = table(spark, [*unchanged_rows, *unchanged_rows, *new_rows])
    results_df = manifest.verify(current_df).selectExpr(
        "leaf", "isnull(folded_root)", "verified"
    )
    assert collect_sorted_tuples(results_df) == sort_rows(
        (leaf(row), row == deleted_row, row in unchanged_rows)
        for row in [*unchanged_rows, duplicate_id_row, relabeled_row, deleted_row]
    )
    assert collect_sorted_tuples(
        manifest.unlisted(current_df)
    ) == collect_sorted_tuples(table(spark, new_rows))
    with pytest.raises(AnalysisException, match="already exists"):
        write_manifest(current_df, str(tmp_path))


@pytest.mark.parametrize("rows", [[], make_corpus({"en": 1})])
def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark, rows):
    expected = [(row[0], *[leaf(row)] * 3, digest([]), leaf(row), True) for row in rows]
    assert (
        collect_sorted_tuples(manifest_verdicts(table(spark, rows), table(spark, rows)))
        == expected
    )
