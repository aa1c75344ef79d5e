"""Round-trip tests for frame-of-reference block encoding and token files."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridorders.llm.documents import tokenizer_file
from gridorders.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from gridorders.llm.token_files import (
    TokenFile,
    read_token_files,
    with_corpus_offset,
    write_token_files,
)
from tests.llm.corpora import generate_edge_case_rows, documents, sort_rows


@pytest.mark.parametrize("percentile", [0.5, 50, 90, 100])
@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 140_000])
def test_block_encoding_round_trips_all_bit_widths(percentile, count):
    rng = np.random.default_rng(count)
    bit_widths = np.repeat(rng.integers(0, 33, count // BLOCK_SIZE + 1), BLOCK_SIZE)[
        :count
    ]
    bit_widths = np.where(
        rng.random(count) < 0.05, rng.integers(0, 33, count), bit_widths
    )
    values = rng.integers(0, 2**bit_widths).astype(np.uint32)
    encoded, offsets = encode_blocks(values, percentile)
    assert len(offsets) == -(-count // BLOCK_SIZE)
    assert np.array_equal(
        decode_blocks(np.frombuffer(encoded, np.uint8), offsets)[:count], values
    )


def test_outliers_and_large_minimum_do_not_increase_bit_width():
    values = 1_000_000 + np.arange(BLOCK_SIZE, dtype=np.uint32) % 8
    values[[5, 77]] = 2**32 - 1
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    patch_bytes = 2 * (1 + 4)
    assert len(encode_blocks(values)[0]) == header_bytes + bit_plane_bytes + patch_bytes
    assert len(encode_blocks(np.full(BLOCK_SIZE, 9))[0]) == header_bytes


def test_token_files_round_trip_all_documents_in_order(
    spark, chance, tmp_path, many_slices
):
    rows = generate_edge_case_rows(chance)
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    output_dir = str(tmp_path)
    write_token_files(
        documents(spark, rows), output_dir, tokenizer_path, end_id=2, text_per_file=3000
    )
    stored_rows = (
        with_corpus_offset(read_token_files(spark, output_dir), output_dir)
        .orderBy("start")
        .collect()
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_ids, None, None]
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]

    token_stream = np.concatenate([ids for _, ids in actual])
    manifest = spark.read.parquet(f"{output_dir}/manifest").collect()
    assert len(manifest) > 8
    for entry in manifest:
        content = (tmp_path / "files" / entry.name).read_bytes()
        start, stop = sorted(chance.choices(range(entry.n_tokens + 1), k=2))
        expected = token_stream[entry.first_token :][start:stop]
        assert np.array_equal(TokenFile(content).tokens(start, stop), expected)

    # Simulate corruption with a single bit flip and a truncated file.
    for corrupted in (
        content[:40] + bytes([content[40] ^ 1]) + content[41:],
        content[:-9],
    ):
        with pytest.raises(ValueError, match="part-7 is damaged"):
            TokenFile(corrupted, "part-7")


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_file("word_bpe_49k.json"), 2
    write_token_files(*args)
    assert (
        with_corpus_offset(
            read_token_files(spark, str(tmp_path)), str(tmp_path)
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="already exists"):
        write_token_files(*args)
