"""Read and write a corpus as binary files of compressed token ids, sorted by ascending `doc_id`.

`<folder>/files` holds the token files, and the Parquet table `<folder>/manifest` records each
file's token offset in the corpus. File layout (all integers are big-endian):

    header     "PFORTOK1"; partition id and sequence number, which order the files (4 bytes each);
               document count and token count (8 bytes each)
    documents  per document: id (8 bytes), null-id flag (1) and end token offset (8)
    index      per 128-token block: offset within the blocks section (4 bytes)
    blocks     see `gridorders.llm.pfor`
    trailer    CRC-32 of all preceding bytes (4 bytes) and a line feed

Each file is written as a single record by Spark's text writer, which appends the line feed. This
works with any storage Spark supports, and task retries leave no partial or duplicate files.
"""

from __future__ import annotations

import struct
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    conv,
    spark_partition_id,
    substring,
)

from gridorders.llm.arrays import (
    Batches,
    binary_array,
    lengths_to_offsets,
    rebatch,
    run_offsets,
)
from gridorders.llm.documents import (
    BATCH_BYTES,
    doc_id,
    doc_key,
    map_batches,
    broadcast_vocabulary,
    sanitized_text,
)
from gridorders.llm.pfor import BLOCK_SIZE, decode_blocks, encode_blocks
from gridorders.llm.tokenizing import text_encoder
from gridorders.operators.joins import lookup
from gridorders.operators.ordered import SumBefore, scan_in_order

_MAGIC = b"PFORTOK1"
_HEADER = struct.Struct(">8sQQQ")
_DOCUMENT_DTYPE = np.dtype([("doc_id", ">i8"), ("no_id", "?"), ("end", ">i8")])
_BLOCK_OFFSET_DTYPE = np.dtype(">u4")
_TRAILER_BYTES = 5
_TOKENS_PER_BATCH = 1 << 20
_STORED_TOKENS_SCHEMA = (
    "doc_id bigint, file bigint, start_in_file bigint, n_tokens bigint, ids binary"
)


class TokenFile:
    """A parsed token file with random access to its tokens."""

    def __init__(
        self, content: bytes | memoryview, name: str = "The token file"
    ) -> None:
        body = memoryview(content)[:-_TRAILER_BYTES]
        trailer = bytes(content[-_TRAILER_BYTES:])
        if bytes(body[:8]) != _MAGIC or trailer != zlib.crc32(body).to_bytes(4) + b"\n":
            raise ValueError(f"{name} is damaged or of another format")
        _, self.number, n_documents, self.n_tokens = _HEADER.unpack_from(body)
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
        index_offset = _HEADER.size + documents.nbytes
        self._starts = np.frombuffer(
            body, _BLOCK_OFFSET_DTYPE, -(-self.n_tokens // BLOCK_SIZE), index_offset
        )
        self._blocks = np.frombuffer(
            body, np.uint8, offset=index_offset + self._starts.nbytes
        )
        self.doc_ids = pa.array(
            documents["doc_id"].astype("i8"), mask=documents["no_id"].copy()
        )
        self.offsets = np.concatenate([[0], documents["end"]])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, decoding only the blocks that contain them."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"The file has {self.n_tokens} tokens")
        values = decode_blocks(
            self._blocks, self._starts[start // BLOCK_SIZE : -(-stop // BLOCK_SIZE)]
        )
        return values[start % BLOCK_SIZE :][: stop - start]


def _serialize_token_file(
    file_number: int,
    doc_ids: pa.Array,
    offsets: np.ndarray,
    ids: np.ndarray,
    percentile: float,
) -> bytes:
    documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["no_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["end"] = offsets[1:]
    blocks, block_offsets = encode_blocks(ids, percentile)
    header = _HEADER.pack(_MAGIC, file_number, len(documents), len(ids))
    body = b"".join(
        [
            header,
            documents.tobytes(),
            block_offsets.astype(_BLOCK_OFFSET_DTYPE).tobytes(),
            blocks,
        ]
    )
    return body + zlib.crc32(body).to_bytes(4)


def _encode_files(
    batches: Batches,
    vocabulary: Broadcast,
    end_id: int,
    percentile: float,
    text_per_file: int,
) -> Batches:
    encoder = text_encoder(vocabulary.value)
    partition_id = TaskContext.get().partitionId()
    for file_index, batch in enumerate(rebatch(batches, "text", text_per_file)):
        encoded = [
            encoder.encode(b["text"], end_id)
            for b in rebatch([batch], "text", BATCH_BYTES)
        ]
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(offsets) for _, offsets in encoded])
        )
        ids = np.concatenate([ids for ids, _ in encoded])
        content = _serialize_token_file(
            partition_id << 32 | file_index, batch["doc_id"], offsets, ids, percentile
        )
        yield pa.record_batch({"content": pa.array([content])})


def _decode_files(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            file = TokenFile(memoryview(content.as_buffer()), path)
            for start, stop in pairwise(
                run_offsets(file.offsets[:-1] // _TOKENS_PER_BATCH)
            ):
                offsets = file.offsets[start : stop + 1]
                ids = file.tokens(offsets[0], offsets[-1])
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[start:stop],
                        "file": np.full(stop - start, file.number),
                        "start_in_file": offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(ids, offsets - offsets[0]),
                    }
                )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/files").filter("length > 0")


def _read_header_field(byte_offset: int) -> Column:
    return conv(F.hex(substring("content", byte_offset + 1, 8)), 16, 10).cast("bigint")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    text_per_file: int = 8 << 20,
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to `folder`.

    `folder` must not already contain token files. Each block's bit width fits the given
    `percentile` of its ids. A file covers about `text_per_file` bytes of text. Documents are never
    split, so a very long one just produces a larger file.

    Null or empty text is encoded as `end_id` alone. Every row is written, including duplicates.
    Null document ids sort last, and ties are broken by a hash of the text. Other columns are
    ignored, and empty input produces a folder with no tokens.
    """
    spark = documents.sparkSession
    # Salt the sort key with the source partition id to spread heavily duplicated rows across tasks.
    source_partition = spark_partition_id().alias("origin")
    keyed = documents.select(doc_id(), sanitized_text(), doc_key(), source_partition)
    contents = map_batches(
        keyed.orderBy(asc_nulls_last("doc_id"), "doc_key", "origin").select(
            "doc_id", "text"
        ),
        _encode_files,
        "content binary",
        vocabulary=broadcast_vocabulary(spark, tokenizer_path),
        end_id=end_id,
        percentile=percentile,
        text_per_file=text_per_file,
    )
    writer = contents.select(col("content").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(f"{folder}/files", compression="none")

    headers = _read_binary_files(spark, folder).select(
        col("_metadata.file_name").alias("name"),
        _read_header_field(8).alias("file"),
        _read_header_field(16).alias("n_documents"),
        _read_header_field(24).alias("n_tokens"),
    )
    manifest = scan_in_order(headers, [], ["file"], first_token=SumBefore("n_tokens"))
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `file`, `start_in_file`, `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values. A corrupt file fails the job with an error naming it.
    """
    return map_batches(
        _read_binary_files(spark, folder).select("path", "content"),
        _decode_files,
        _STORED_TOKENS_SCHEMA,
    )


def with_corpus_offset(stored_tokens: DataFrame, folder: str) -> DataFrame:
    """Replace `file` and `start_in_file` with `start`, the document's corpus-wide token offset."""
    manifest = stored_tokens.sparkSession.read.parquet(f"{folder}/manifest")
    joined = lookup(
        stored_tokens, manifest.selectExpr("file", "first_token AS _first"), ["file"]
    )
    with_start = joined.withColumn("start", col("_first") + col("start_in_file"))
    return with_start.drop("file", "start_in_file", "_first")
