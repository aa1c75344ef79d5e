"""Tests that word-by-word encoding matches full-text encoding by the `tokenizers` library."""

import json
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridorders.llm import word_cache
from gridorders.llm.arrays import rebatch
from gridorders.llm.documents import tokenizer_file
from gridorders.llm.tokenizing import TextEncoder
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\u00a0\u2003\u2028\x85\x1caZsé\u0301Σà'.,!1中", max_size=25
)


def assert_same_encoding(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def test_encoding_matches_reference_for_edge_cases(both):
    assert_same_encoding(*both, [text or "" for text in EDGE_CASE_TEXTS])


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=12), max_size=6))
def test_encoding_matches_reference_for_arbitrary_texts(both, texts):
    assert_same_encoding(*both, texts)


def test_encoding_matches_reference_after_cache_overflow(both, chance, monkeypatch):
    monkeypatch.setattr(word_cache, "_CAPACITY_BYTES", 500)
    for _ in range(3):
        assert_same_encoding(*both, [generate_text(chance, 300)])


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsupported():
    config = json.loads(
        Path(tokenizer_file("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    assert_same_encoding(
        TextEncoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["One,\ntwo.", ""],
    )


def test_rebatch_preserves_rows_in_order_and_limits_batch_size(chance):
    texts = ["x" * chance.choice([0, 5, 90, 2000]) for _ in range(300)]
    batches = list(rebatch(pa.table({"text": texts}).to_batches(7), "text", 1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(
        len("".join(batch["text"].to_pylist()[:-1])) <= 1000 for batch in batches
    )
