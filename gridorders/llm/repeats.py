"""Exact substring deduplication: remove long substrings that occur earlier in the corpus.

A corpus-wide suffix array would not fit in one task, so the work is split across many small ones:

1. Texts are split into segments such that identical windows of `min_bytes` share an anchor. If
   `tallies` counts an anchor only once in the corpus, its segment has no duplicates and is skipped.
2. The remaining segments are shuffled by anchor. Each task builds suffix arrays over a few hundred
   kilobytes at a time, groups identical windows, and marks all but the first occurrence.
3. Skewed anchors are salted across several suffix arrays. The first occurrences from those arrays
   are then deduplicated by a 128-bit fingerprint, with at most one row per fingerprint and array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    row_number,
    struct,
    when,
)
from xxhash import xxh3_128_digest

from gridorders.llm.arrays import (
    Batches,
    flatten_binary,
    flatten_list,
    mix64,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    rebatch,
    run_offsets,
)
from gridorders.llm.bwt import substring_classes
from gridorders.llm.documents import (
    doc_id,
    doc_key,
    map_batches,
    map_columns,
    text_bytes,
)
from gridorders.llm.minimizers import split_into_segments
from gridorders.llm.tallies import GRADES_PER_DOUBLING, Grader, map_with_grades
from gridorders.operators.joins import lookup
from gridorders.operators.rows import with_column_evaluated_once
from gridorders.storage import save_pass, scratch_tables

_MAX_ARRAY_BYTES = 256 << 10
_NULL_ID_SENTINEL = (1 << 63) - 1
_SEGMENT_SCHEMA = "route bigint, spread boolean, rank bigint, doc_key bigint, start bigint, bytes binary"
_MATCH_SCHEMA = (
    "rank bigint, doc_key bigint, start bigint, stop bigint, fingerprint binary"
)


def _capped_anchor_hashes(chunk: pa.Table, min_bytes: int) -> np.ndarray:
    """Return each segment's anchor hash once per use, up to a cap based on the segment size."""
    segments = split_into_segments(
        *flatten_binary(chunk["text"].combine_chunks()), min_bytes
    )
    capped_counts = np.minimum(segments.uses, 1 + segments.size // min_bytes)
    return mix64(segments.anchor.view(np.uint64)).repeat(capped_counts)


def _iter_byte_slices(
    buffer: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> Iterator[bytes]:
    data = buffer.tobytes()
    return (
        data[start:stop]
        for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
    )


def _find_candidate_segments(
    chunk: pa.Table, grader: Grader, min_bytes: int, route_bytes: int
) -> pa.Table:
    """Return the segments whose anchor occurs more than once, with their shuffle key, `route`."""
    buffer, offsets = flatten_binary(chunk["text"].combine_chunks())
    segments = split_into_segments(buffer, offsets, min_bytes)
    anchors = mix64(segments.anchor.view(np.uint64))
    repeated, grades = grader(anchors)
    row, start, size = (
        values[repeated] for values in (segments.row, segments.start, segments.size)
    )
    # Each use of an anchor accounts for fewer than 2 * min_bytes bytes.
    n_routes = np.ceil(
        np.exp2(grades / GRADES_PER_DOUBLING) * 2 * min_bytes / route_bytes
    )
    salts = mix64((chunk["doc_key"].to_numpy()[row] + start).view(np.uint64))
    return pa.table(
        {
            "route": mix64(anchors[repeated] + salts % n_routes.astype(np.uint64)).view(
                np.int64
            ),
            "spread": n_routes > 1,
            "rank": chunk["rank"].take(row),
            "doc_key": chunk["doc_key"].take(row),
            "start": start,
            "bytes": pa.array(
                _iter_byte_slices(buffer, offsets[row] + start, size), pa.binary()
            ),
        }
    )


def _rebatch_by_route(batches: Batches) -> Batches:
    """Regroup segments sorted by route into small batches, keeping each route in one batch."""
    pending = []
    for batch in rebatch(batches, "bytes", _MAX_ARRAY_BYTES):
        if last_route_start := run_offsets(batch["route"].to_numpy())[-2]:
            yield pa.concat_batches([*pending, batch[:last_route_start]])
            pending = []
        elif pending and pending[0]["route"][0] != batch["route"][0]:
            yield pa.concat_batches(pending)
            pending = []
        pending.append(batch[last_route_start:])
    if pending:
        yield pa.concat_batches(pending)


def _classify_windows(segments: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return runs of duplicate windows, plus fingerprinted windows that need a global check."""
    segments = segments.sort_by(
        [(name, "ascending") for name in ("rank", "doc_key", "start")]
    )
    is_salted, start = columns_to_numpy(segments, "spread", "start")
    encoded = segments["bytes"].dictionary_encode()
    (text, offsets), codes = (
        flatten_binary(encoded.dictionary),
        encoded.indices.to_numpy(),
    )

    # List all windows in corpus order, as positions in the concatenated distinct segments.
    counts = np.diff(offsets)[codes] - min_bytes + 1
    positions = concat_ranges(offsets[codes], counts)
    window_offsets = lengths_to_offsets(counts)
    classes = substring_classes(text, min_bytes).take(positions)
    window_ids = np.arange(len(positions))
    first_occurrence = np.full(len(text), len(positions))
    np.minimum.at(first_occurrence, classes, window_ids)
    is_duplicate = first_occurrence.take(classes) != window_ids

    continues_run = np.concatenate(
        [[False], is_duplicate[:-1] & is_duplicate[1:], [False]]
    )
    continues_run[window_offsets] = False
    run_starts = np.flatnonzero(is_duplicate & ~continues_run[:-1])
    run_ends = np.flatnonzero(is_duplicate & ~continues_run[1:])
    unresolved = np.flatnonzero(~is_duplicate & is_salted.repeat(counts))
    fingerprints = map(
        xxh3_128_digest, _iter_byte_slices(text, positions[unresolved], min_bytes)
    )

    first = np.append(run_starts, unresolved)
    last = np.append(run_ends, unresolved)
    row = np.searchsorted(window_offsets, first, side="right") - 1
    return pa.record_batch(
        {
            "rank": segments["rank"].take(row),
            "doc_key": segments["doc_key"].take(row),
            "start": start[row] + first - window_offsets[row],
            "stop": start[row] + last - window_offsets[row] + min_bytes,
            "fingerprint": pa.array(
                [*[None] * len(run_starts), *fingerprints], pa.binary()
            ),
        }
    )


def _find_repeats(batches: Batches, min_bytes: int) -> Batches:
    for segments in _rebatch_by_route(batches):
        yield _classify_windows(segments, min_bytes)


def _merge_repeat_spans(matches: DataFrame) -> DataFrame:
    corpus_order = Window.partitionBy("fingerprint").orderBy("rank", "doc_key", "start")
    fingerprint_duplicates = (
        matches.filter("fingerprint IS NOT NULL")
        .withColumn("place", row_number().over(corpus_order))
        .filter("place > 1")
        .drop("place")
    )
    runs = matches.filter("fingerprint IS NULL").union(fingerprint_duplicates)
    sorted_runs = array_sort(collect_list(struct("start", "stop"))).alias("runs")
    # Windows have equal length and each belongs to one run, so sorting by start also sorts by stop.
    return (
        runs.groupBy("doc_key")
        .agg(sorted_runs)
        .selectExpr(
            "doc_key",
            """zip_with(
            filter(runs, (run, i) -> coalesce(get(runs, i - 1).stop < run.start, true)),
            filter(runs, (run, i) -> coalesce(get(runs, i + 1).start > run.stop, true)),
            (first, last) -> named_struct('start', first.start, 'stop', last.stop)
        ) AS spans""",
        )
    )


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 100, route_bytes: int = 1 << 20
) -> DataFrame:
    """Return the maximal byte `spans` (`start`, `stop`) to remove from each affected `doc_key`.

    A byte is removed if it lies in a substring of `min_bytes` that also occurs earlier, either in a
    document with a smaller id or in the same document. Substrings may overlap, never cross document
    boundaries, and are matched against the original input. Null ids sort last, and different texts
    with the same id are ordered by a hash. Rows with the same id and text count as one document,
    not as duplicates of each other.

    Skewed anchors are salted across one suffix array per `route_bytes`, which does not affect the
    result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    rank = coalesce(doc_id(), lit(_NULL_ID_SENTINEL)).alias("rank")
    texts = documents.select(doc_key(), rank, text_bytes()).filter(
        length("text") >= min_bytes
    )
    find_candidates = partial(
        _find_candidate_segments, min_bytes=min_bytes, route_bytes=route_bytes
    )
    hash_anchors = partial(_capped_anchor_hashes, min_bytes=min_bytes)
    with scratch_tables(documents.sparkSession) as save:
        segments = map_with_grades(
            texts, hash_anchors, find_candidates, _SEGMENT_SCHEMA
        )
        partitioned = segments.repartition("route").sortWithinPartitions("route")
        matches = save(
            map_batches(partitioned, _find_repeats, _MATCH_SCHEMA, min_bytes=min_bytes)
        )
        return save_pass(_merge_repeat_spans(matches))


def _iter_retained_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte slices of each text that lie outside its spans."""
    flat_spans, offsets = flatten_list(spans)
    starts, stops = (field.to_numpy().tolist() for field in flat_spans.flatten())
    for scalar, first, end in zip(texts, offsets.tolist(), offsets[1:].tolist()):
        text, gaps = scalar.as_py(), zip(
            [0, *stops[first:end]], [*starts[first:end], None]
        )
        yield [text[start:stop] for start, stop in gaps]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _iter_retained_parts(texts, spans)), pa.binary())


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    retained = _iter_retained_parts(texts, spans)
    return pa.array(
        ("".join(p.decode(errors="ignore") for p in parts) for parts in retained),
        pa.string(),
    )


def remove_repeats(
    documents: DataFrame, min_bytes: int = 100, **options: int
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `spans` from `find_repeated_spans` and `kept` bytes.

    Null text is treated as empty. Texts shorter than `min_bytes` are unchanged even if they are
    duplicates, and very long texts are searched in full. Other columns are ignored, and empty input
    produces no rows.
    """
    spans = find_repeated_spans(documents, min_bytes, **options)
    return lookup(
        documents.select(doc_id(), doc_key(), text_bytes()), spans, ["doc_key"]
    ).select(
        "doc_id",
        length("text").cast("bigint").alias("n_bytes"),
        coalesce("spans", array()).alias("spans"),
        map_columns(
            documents.sparkSession, _remove_spans_as_bytes, "binary", "text", "spans"
        ).alias("kept"),
    )


def deduplicate_substrings(documents: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, preserving all columns.

    A character partially covered by a span is removed entirely, and `n_chars` is updated if
    present. Documents that become empty are dropped. Rows without spans are unchanged.
    """
    spans = find_repeated_spans(documents, min_bytes)
    keyed = documents.select(struct("*").alias("row"), doc_key())
    is_unchanged = col("spans").isNull()
    affected_text = when(is_unchanged, lit(b"")).otherwise(
        col("row.text").cast("binary")
    )
    retained_text = map_columns(
        documents.sparkSession, _remove_spans_as_text, "string", affected_text, "spans"
    )
    deduplicated = with_column_evaluated_once(
        lookup(keyed, spans, ["doc_key"]), "kept", retained_text
    )
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in documents.columns:
        n_chars = length("kept").cast(documents.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    remaining = deduplicated.filter(is_unchanged | (col("kept") != ""))
    row = when(is_unchanged, col("row")).otherwise(updated_row)
    return remaining.select(row.alias("row")).select("row.*")
