"""Test the BPE transducer against tiktoken and the stream decoder against Python's UTF-8 codec."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gridorders.llm.bpe import (
    Codec,
    SplitRule,
    decode_documents,
    encode_documents,
    parse_ranks,
)
from gridorders.llm.bpe_transducer import START, Transducer
from gridorders.llm.documents import tokenizer_file
from gridorders.llm.utf8_stream import StreamDecoder, advance
from gridorders.llm.word_cache import SPLIT_PATTERN
from tests.llm.corpora import (
    generate_edge_case_rows,
    class_boundary_texts,
    documents,
    all_unicode_characters,
    sort_rows,
    generate_text,
    collect_sorted_tuples,
)

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\u00a0\u2003\u2028\x85\x1c\x1faZsltéà\u0301'.,!1²中😀", max_size=30
)


def tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def definition(request):
    return Path(tokenizer_file(request.param)).read_text()


@pytest.fixture(scope="module")
def both(definition):
    return Codec(definition, SplitRule.of()), tiktoken_encoding(parse_ranks(definition))


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(both, texts):
    codec, reference = both
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_new_unicode_letters_and_digits_match_tiktoken(both):
    (codec, reference), texts = both, class_boundary_texts()
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@pytest.mark.parametrize("follower", ["'s", "a", "1"])
def test_pretokenization_matches_tiktoken_for_all_code_points(follower):
    # In this vocabulary any byte merges with the first byte of `follower` unless split from it.
    merges = {bytes([byte, ord(follower[0])]): 256 + byte for byte in range(256)}
    text = follower.join(all_unicode_characters().replace("\0", ""))
    pretokenized = "\0".join(re.findall(SplitRule.of().expression, text))
    actual = tiktoken_encoding(SINGLE_BYTES | merges, r"[^\x00]+").encode_ordinary(
        pretokenized
    )
    assert actual == tiktoken_encoding(SINGLE_BYTES | merges).encode_ordinary(text)


def test_transducer_matches_tiktoken_on_random_vocabularies(chance):
    for _ in range(60):
        ranks = dict(SINGLE_BYTES)
        tokens = [b"a", b"b", b"c"]
        for _ in range(chance.randint(3, 40)):
            tokens.append(chance.choice(tokens[:12]) + chance.choice(tokens))
            ranks.setdefault(tokens[-1], len(ranks))
        transducer = Transducer(ranks, max_transitions=50)
        reference = tiktoken_encoding(ranks)
        for _ in range(40):
            text = "".join(chance.choices("aabbc", k=chance.randint(1, 40)))
            ids = []
            transducer.encode(text.encode(), ids)
            assert ids == reference.encode_ordinary(text)


def test_tokens_are_emitted_with_bounded_lookahead(definition, both, chance):
    transducer = Transducer(parse_ranks(definition))
    reference = both[1]
    for word in (generate_text(chance, 400).replace(" ", ""), "a" * 2000, "=" * 2000):
        state, ids = START, []
        for bytes_read, byte in enumerate(word.encode(), 1):
            state = transducer.feed(state, bytes([byte]), ids)
            assert bytes_read - len(reference.decode_bytes(ids)) < 200
        transducer.finish(state, ids)
        assert ids == reference.encode_ordinary(word)


def test_custom_split_pattern_can_span_words(definition):
    pattern = r"[^\n]+|\n"
    text = "one line, and\n another  one"
    expected = tiktoken_encoding(parse_ranks(definition), pattern).encode_ordinary(text)
    codec = Codec(definition, SplitRule.of(pattern))
    assert codec.encode(pa.array([text])).to_pylist() == [expected]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=3)
        | st.sampled_from([b"\xe0", b"\xed", b"\xf0\x9f", b"\xa0"])
    )
)
def test_invalid_utf8_replacement_matches_python(chunks):
    pending, output = b"", ""
    for chunk in chunks:
        pending, emitted = advance(pending, chunk)
        output += emitted.decode()
    output += StreamDecoder.finish(pending).decode()
    assert output == b"".join(chunks).decode(errors="replace")


def test_multibyte_character_is_buffered_until_complete():
    decoder = StreamDecoder(SINGLE_BYTES)
    pending = b""
    output = []
    for byte in "a😀".encode():
        pending, emitted = decoder.step(pending, byte)
        output.append(emitted.decode())
    assert output == ["a", "", "", "", "😀"]


def test_decoding_arbitrary_ids_matches_tiktoken(both, chance):
    codec, reference = both
    sequences = [
        chance.choices(range(600), k=chance.randint(0, 12)) for _ in range(2000)
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == [
        reference.decode(ids) for ids in sequences
    ]


def test_dataframe_encode_decode_round_trip(spark, chance):
    rows = generate_edge_case_rows(chance)
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    reference = tiktoken_encoding(parse_ranks(Path(path).read_text()))
    texts = [(doc_id, text or "") for doc_id, text in rows]
    encoded = encode_documents(documents(spark, rows), path, round_trip=True)
    assert collect_sorted_tuples(encoded) == sort_rows(
        (i, reference.encode_ordinary(t), t) for i, t in texts
    )
    assert collect_sorted_tuples(decode_documents(encoded, path)) == sort_rows(texts)
    assert encode_documents(documents(spark, []), path).count() == 0


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    rows = [(1, None), (2, [64, None, -5, 99_999])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, ids array<int>").coalesce(1)
    decoded = decode_documents(encoded, tokenizer_file("byte_bpe_50k.tiktoken"))
    assert collect_sorted_tuples(decoded) == [(1, ""), (2, "a\ufffd\ufffd\ufffd")]
