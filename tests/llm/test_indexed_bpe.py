"""Tests for pair-indexed BPE, using the `tokenizers` library as the reference."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from gridorders.llm.arrays import flatten_binary
from gridorders.llm.documents import tokenizer_file
from gridorders.llm.indexed_bpe import Vocabulary, decode_ids, encode_texts
from gridorders.llm.pair_index import Merges, PairIndex
from tests.llm.corpora import (
    generate_edge_case_rows,
    class_boundary_texts,
    documents,
    sort_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

CHARACTERS = " \n\t\u00a0\u2003\x85\x1caZslté\u0301'.,!1²中😀<|>"
FRAGMENTS = [*CHARACTERS, "<|endoftext|>", "endoftext"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.load(path)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(tokenizer, texts):
    return [
        packed(encoding.ids)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_index_records_pair_positions_within_piece_boundaries():
    merges = Merges(range(256), [(97, 97, 256), (97, 98, 257), (256, 257, 258)])
    index = PairIndex(merges, *flatten_binary(pa.array(["aaab", "", "a", "baaa"])))
    assert {rank: list(positions) for rank, positions in index.occurrences.items()} == {
        0: [1, 2, 10, 11],
        1: [3],
    }
    ids, offsets = index.merge_all()
    assert (ids.tolist(), offsets.tolist()) == ([258, 97, 98, 256, 97], [0, 1, 1, 2, 5])


def test_random_merges_match_reference(chance):
    for _ in range(40):
        ids, pairs = {letter: ord(letter) for letter in "abc"}, []
        for _ in range(chance.randint(3, 40)):
            left = chance.choice(list(ids)[:12])
            right = chance.choice(list(ids))
            if left + right not in ids:
                ids[left + right] = 256 + len(pairs)
                pairs.append((left, right))
        merges = Merges(range(256), [(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        pieces = [
            "".join(chance.choices("aabbc", k=chance.randint(1, 40))) for _ in range(40)
        ]
        merged_ids, offsets = PairIndex(
            merges, *flatten_binary(pa.array(pieces))
        ).merge_all()
        expected = reference_token_ids(Tokenizer(models.BPE(ids, pairs)), pieces)
        assert list(map(packed, np.split(merged_ids, offsets[1:-1]))) == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    batches=st.lists(
        st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=3),
        min_size=1,
        max_size=3,
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, batches):
    for texts, ids in zip(
        batches, vocabulary.encode(list(map(pa.array, batches))), strict=True
    ):
        assert ids.to_pylist() == reference_token_ids(library, texts)
        assert vocabulary.decode(ids).to_pylist() == texts


def test_character_classes_match_reference(vocabulary, library):
    texts = class_boundary_texts()
    assert next(
        vocabulary.encode([pa.array(texts)])
    ).to_pylist() == reference_token_ids(library, texts)


@pytest.mark.parametrize("index_bytes", [500, 16 << 20])
def test_encodes_every_row_without_truncation(
    spark, chance, path, library, index_bytes
):
    rows = [*generate_edge_case_rows(chance), (900, "=" * 200_001)]
    encoded_df = encode_texts(
        documents(spark, rows), path, round_trip=True, index_bytes=index_bytes
    )
    texts = [text or "" for _, text in rows]
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        zip((i for i, _ in rows), reference_token_ids(library, texts), texts)
    )


def test_decoding_arbitrary_ids_matches_reference(spark, chance, path, library):
    # Synthetic input: IDs that split multibyte characters, and out-of-vocabulary IDs.
    id_pool = [*range(94, 256), 50256, 50257, 2**32 - 1, 262]
    id_lists = [chance.choices(id_pool, k=chance.randint(0, 12)) for _ in range(300)]
    rows = [
        *enumerate(map(packed, id_lists)),
        (None, None),
        (-1, packed([262]) + b"\x01"),
    ]
    ids_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, ids binary")
    )
    texts = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    expected = [*enumerate(texts), (None, ""), (-1, " the")]
    assert collect_sorted_tuples(decode_ids(ids_df, path)) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark, path):
    assert decode_ids(encode_texts(documents(spark, []), path), path).count() == 0


def test_rejects_unsupported_tokenizer_models(path, tmp_path):
    with pytest.raises(ValueError, match="no normalizer"):
        Vocabulary.load(tokenizer_file("word_bpe_49k.json"))
    definition = json.loads(Path(path).read_text())
    definition["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="later merge"):
        Vocabulary.load(tmp_path / "reversed.json")
