"""Byte-level BPE encoding and decoding of DataFrames, using the ranks in a `.tiktoken` file."""

from __future__ import annotations

import re
from base64 import b64decode
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gridorders.llm.arrays import (
    Batches,
    binary_array,
    flatten_binary,
    flatten_list,
    list_array,
    rebatch,
)
from gridorders.llm.bpe_transducer import Transducer
from gridorders.llm.character_classes import expand_character_classes
from gridorders.llm.documents import (
    BATCH_BYTES,
    doc_id,
    map_batches,
    broadcast_vocabulary,
    sanitized_text,
)
from gridorders.llm.utf8_stream import StreamDecoder
from gridorders.llm.word_cache import TOKEN_ID_DTYPE, SPLIT_PATTERN, WordCache


def _match_tiktoken_class(name: str, text: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
    )
    return encoding.decode(encoding.encode_ordinary(text))


class SplitRule(NamedTuple):
    """A pre-tokenization regex for `re`, and whether a `WordCache` can safely split texts first."""

    expression: str
    stays_within_words: bool

    @classmethod
    def of(cls, pattern: str = SPLIT_PATTERN) -> SplitRule:
        """Build a rule that matches tiktoken's interpretation of `pattern`."""
        return cls(
            expand_character_classes(pattern, _match_tiktoken_class),
            pattern == SPLIT_PATTERN,
        )


def parse_ranks(ranks_text: str) -> dict[bytes, int]:
    """Parse the contents of a `.tiktoken` file into a token-to-rank mapping."""
    lines = map(str.split, filter(None, ranks_text.splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


class Codec:
    """Encodes each match of `rule` with the transducer, and decodes streams of token ids."""

    def __init__(self, ranks_text: str, rule: SplitRule) -> None:
        ranks = parse_ranks(ranks_text)
        self._transducer = Transducer(ranks)
        self._decoder = StreamDecoder(ranks)
        self._pattern = re.compile(rule.expression)
        self._words = WordCache(self._transduce) if rule.stays_within_words else None

    def _transduce(self, texts: list[str]) -> pa.Array:
        ids, offsets = [], [0]
        for text in texts:
            for piece in self._pattern.findall(text):
                self._transducer.encode(piece.encode(), ids)
            offsets.append(len(ids))
        return binary_array(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        encoded = (
            self._words.encode(texts)
            if self._words
            else self._transduce(texts.to_pylist())
        )
        return list_array(*flatten_binary(encoded, np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flatten_list(id_lists)
        return self._decoder.decode(
            ids.fill_null(-1).to_numpy().astype(TOKEN_ID_DTYPE), offsets
        )


# Cache the codec per worker so that its transducer states are reused across tasks.
_get_codec = lru_cache(maxsize=1)(Codec)


def _encode(
    batches: Batches, ranks: Broadcast, rule: SplitRule, round_trip: bool
) -> Batches:
    codec = _get_codec(ranks.value, rule)
    for batch in rebatch(batches, "text", BATCH_BYTES):
        columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
        if round_trip:
            columns["decoded"] = codec.decode(columns["ids"])
        yield pa.record_batch(columns)


def _decode(batches: Batches, ranks: Broadcast, rule: SplitRule) -> Batches:
    codec = _get_codec(ranks.value, rule)
    for batch in rebatch(batches, "ids", BATCH_BYTES // TOKEN_ID_DTYPE.itemsize):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
        )


def encode_documents(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, matching tiktoken's `encode_ordinary`.

    With `round_trip`, the ids are also decoded in the same task, into the `decoded` column.
    Texts are never truncated, and null or empty texts produce no tokens. There is no shuffle, so
    null ids, duplicate ids and duplicate rows are preserved. Other columns are ignored, and empty
    input returns no rows.
    """
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    ranks = broadcast_vocabulary(documents.sparkSession, ranks_path)
    texts = documents.select(doc_id(), sanitized_text())
    rule = SplitRule.of(pattern)
    return map_batches(
        texts, _encode, schema, ranks=ranks, rule=rule, round_trip=round_trip
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token `ids`, returning `doc_id` and `text`.

    A null list is treated as empty. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    ranks = broadcast_vocabulary(encoded.sparkSession, ranks_path)
    token_ids = encoded.select(doc_id(), encoded["ids"].cast("array<int>").alias("ids"))
    schema = "doc_id bigint, text string"
    return map_batches(token_ids, _decode, schema, ranks=ranks, rule=SplitRule.of())
