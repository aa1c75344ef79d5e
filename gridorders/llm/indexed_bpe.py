"""Distributed BPE tokenization that applies a `tokenizers` model's merges using a pair index."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from gridorders.llm.arrays import (
    Batches,
    binary_array,
    flatten_binary,
    concat_groups,
    lengths_to_offsets,
    rebatch,
)
from gridorders.llm.character_classes import expand_character_classes
from gridorders.llm.documents import BATCH_BYTES, doc_id, map_batches, sanitized_text
from gridorders.llm.pair_index import Merges, PairIndex
from gridorders.llm.word_cache import TOKEN_ID_DTYPE, SPLIT_PATTERN, cut_words

# Bytes that a byte-level vocabulary maps to the code point with the same value.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_ADDED_TOKEN_OPTIONS = "single_word", "lstrip", "rstrip"


def _byte_characters() -> list[str]:
    """Return the byte-to-character table. Unprintable bytes map to U+0100 and above."""
    code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in _PRINTABLE else next(code_points)) for byte in range(256)
    ]


def _match_tokenizers_class(name: str, text: str) -> str:
    return Replace(Regex(f"[^{name}]+"), "").normalize_str(text)


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    requirements = {
        "byte-level splitting and decoding": (
            pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
        ),
        "no normalizer": not config["normalizer"],
        "plain merges": "merges" in model and not any(map(model.get, _MODEL_OPTIONS)),
        "added tokens that are single words and match anywhere": (
            len(cut_words(contents)[0]) == len(added_tokens)
            and not any(
                token[option]
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"{path} must have {' and '.join(unmet)}")


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE model: merge rules, bytes per token ID, added tokens and split pattern."""

    merges: Merges
    spellings: pa.Array
    added: dict[str, int]
    pattern: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a `tokenizers` file, raising ValueError if the model is unsupported."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config, path)
        vocab = config["model"]["vocab"]
        characters = _byte_characters()
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        char_to_byte = {character: byte for byte, character in enumerate(characters)}
        # Reserve a trailing empty entry for out-of-vocabulary IDs.
        token_bytes = [b""] * (max((vocab | added_tokens).values()) + 2)
        for token, idx in (vocab | added_tokens).items():
            is_mapped = char_to_byte.keys() >= set(token)
            token_bytes[idx] = (
                bytes(map(char_to_byte.get, token)) if is_mapped else token.encode()
            )
        return cls(
            Merges([vocab[character] for character in characters], merges),
            pa.array(token_bytes),
            added_tokens,
            expand_character_classes(SPLIT_PATTERN, _match_tokenizers_class),
        )

    def _split(self, words: list[str]) -> tuple[list[str], np.ndarray]:
        """Pre-tokenize words into pieces and per-word offsets, keeping added tokens intact."""
        find_pieces = re.compile(self.pattern).findall
        longest_first = sorted(self.added, key=len, reverse=True)
        split_on_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        pieces, counts = [], []
        for word in words:
            start = len(pieces)
            for part in split_on_added(word):
                pieces += [part] if part in self.added else find_pieces(part)
            counts.append(len(pieces) - start)
        return pieces, lengths_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pieces, offsets = self._split(words.cast(pa.string()).to_pylist())
        # Put added tokens first in the dictionary so they skip merging and keep their own IDs.
        n_added = len(self.added)
        dict_encoded = pa.array([*self.added, *pieces], pa.string()).dictionary_encode()
        added_ids = binary_array(
            np.array(list(self.added.values()), TOKEN_ID_DTYPE), np.arange(n_added + 1)
        )
        index = PairIndex(
            self.merges, *flatten_binary(dict_encoded.dictionary[n_added:])
        )
        ids = pa.concat_arrays([added_ids, binary_array(*index.merge_all())])
        return concat_groups(ids.take(dict_encoded.indices[n_added:]), offsets)

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[pa.Array]:
        """Yield token IDs for each batch of texts, using one index over all distinct pieces."""
        splits = [
            (words.dictionary_encode(), offsets)
            for words, offsets in map(cut_words, batches)
        ]
        dict_encoded = pa.chunked_array(
            [words for words, _ in splits]
        ).unify_dictionaries()
        ids = self._encode_words(dict_encoded.chunk(0).dictionary)
        for words, (_, offsets) in zip(dict_encoded.chunks, splits):
            yield concat_groups(ids.take(words.indices), offsets)

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each sequence of token IDs to text."""
        ids, offsets = flatten_binary(encoded, TOKEN_ID_DTYPE)
        utf8 = concat_groups(
            self.spellings.take(np.minimum(ids, len(self.spellings) - 1)), offsets
        )
        return pa.array(
            [text.decode(errors="replace") for text in utf8.to_pylist()], pa.string()
        )


def _encode(
    batches: Batches, shared: Broadcast, index_bytes: int, round_trip: bool
) -> Batches:
    vocabulary = shared.value
    for batch in rebatch(batches, "text", index_bytes):
        chunks = list(rebatch([batch], "text", BATCH_BYTES))
        for chunk, ids in zip(
            chunks, vocabulary.encode([chunk["text"] for chunk in chunks])
        ):
            decoded = {"decoded": vocabulary.decode(ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids, **decoded})


def _decode(batches: Batches, shared: Broadcast) -> Batches:
    for batch in rebatch(batches, "ids", BATCH_BYTES):
        text = shared.value.decode(batch["ids"])
        yield pa.record_batch({"doc_id": batch["doc_id"], "text": text})


def _broadcast_vocabulary(df: DataFrame, path: str) -> Broadcast:
    """Broadcast the model to all executors. Its size is independent of the corpus."""
    return df.sparkSession.sparkContext.broadcast(Vocabulary.load(path))


def encode_texts(
    documents: DataFrame,
    tokenizer_path: str,
    round_trip: bool = False,
    index_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize each document, returning its `doc_id` and token `ids`.

    The IDs match `tokenizers` with `add_special_tokens=False` and are stored as little-endian
    uint32 values, without truncation or padding. As in that library, an added token in the text
    maps to its own ID. With `round_trip`, the same task also decodes the IDs into `decoded`.

    One pair index is built per partition, or per `index_bytes` of text in larger partitions; this
    does not affect the result. Texts of any length are encoded in full, and null or empty texts
    produce no tokens. There is no shuffle, so null or duplicate `doc_id` values and duplicate rows
    pass through. Other columns are ignored, and empty input returns no rows.
    """
    return map_batches(
        documents.select(doc_id(), sanitized_text()),
        _encode,
        "doc_id bigint, ids binary" + (", decoded string" if round_trip else ""),
        shared=_broadcast_vocabulary(documents, tokenizer_path),
        index_bytes=index_bytes,
        round_trip=round_trip,
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's `ids`, including added tokens, and return `doc_id` and `text`.

    Null `ids` are treated as empty. Unknown IDs and a truncated trailing ID are skipped, and
    invalid UTF-8 is replaced with U+FFFD. Rows and columns are handled as in `encode_texts`.
    """
    aligned_ids = (
        f"substring(ids, 1, length(ids) - length(ids) % {TOKEN_ID_DTYPE.itemsize})"
    )
    df = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", f"coalesce({aligned_ids}, X'') AS ids"
    )
    vocabulary = _broadcast_vocabulary(encoded, tokenizer_path)
    return map_batches(df, _decode, "doc_id bigint, text string", shared=vocabulary)
