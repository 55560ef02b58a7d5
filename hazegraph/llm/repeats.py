"""Exact substring deduplication: use suffix arrays to remove passages seen earlier in the corpus.

A *window* is any `length` consecutive bytes of a document. A single task cannot sort the suffixes
of a whole corpus, so it is partitioned into many small texts that colocate identical windows:

1. A window's *anchor* (minimizer) is the substring, a third of the window long, with the smallest
   hash. Identical windows share an anchor. Consecutive windows with the same anchor form a *chunk*.
2. If an anchor occurs only once, its windows are unique. Only the remaining chunks are shuffled.
3. Each anchor's chunks are deduplicated and concatenated into one text. Identical windows are
   adjacent in that text's suffix array, and all but the first occurrence are marked as repeats.
4. An anchor with too many distinct chunks is *skewed* (the `crowded` column) and is split across
   multiple texts. Very frequent anchors are also salted across tasks. The first occurrences from
   each of those texts are then deduplicated by a 128-bit digest.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.llm.arrays import (
    lengths_to_offsets,
    changes,
    parent_indices,
    concat_ranges,
    find_runs,
    span_hashes,
)
from hazegraph.llm.corpus import (
    select_id_and_bytes,
    concat_text_bytes,
    read_documents,
    slice_batches,
)
from hazegraph.llm.suffix_array import build_suffix_arrays
from hazegraph.workspace import materialize_and_release

# Work unit sizes. These do not affect the results.
_SEGMENT_WINDOWS = 2**20
_WINDOWS_PER_CHUNK = 128
_CHUNKS_PER_TEXT = 24
_PIECES_PER_SALT = 2048
_TEXT_BYTES = 1024
_SORT_BATCH_BYTES = 2**20
_PIECES_READ_AT_ONCE = 40_000

_CHUNK_ANCHOR_SCHEMA = (
    "doc_id bigint, start int, end int, anchor bigint, recurs boolean"
)
_MATCH_SCHEMA = "doc_id bigint, start int, end int, digest binary"
_REMOVAL_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a window that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by start offset. Windows may overlap, never cross
    document boundaries, and are compared on the original input. For each input row, returns
    `doc_id`, `n_bytes`, the maximal `removed` byte spans, and the `kept` bytes, which may start or
    end in the middle of a UTF-8 character.

    Nothing is removed from null, empty or short texts. Duplicate rows (same ID and text) count as
    one document, and each gets the same result. Rows with a null ID cannot be ordered, so they are
    left intact and never cause removals from other rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = select_id_and_bytes(docs)
    candidate_spans = _find_candidate_spans(
        texts.where(F.col("doc_id").isNotNull()), length
    )
    repeats = _collect_spans_by_document(
        _find_repeated_spans(candidate_spans, length), "start", "end"
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove_spans, _REMOVAL_SCHEMA
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing repeated passages of at least 100 bytes."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _find_candidate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the spans with recurring anchors and their number of salt buckets (`salts`)."""
    anchors = _split_into_segments(texts, length).mapInArrow(
        partial(_emit_chunk_anchors, length=length), _CHUNK_ANCHOR_SCHEMA
    )
    count = F.col("count")
    recurring = materialize_and_release(
        anchors.groupBy("anchor")
        .agg(F.sum(1 + F.col("recurs").cast("int")).alias("count"))
        .where(count > 1)
        .select("anchor", F.ceil(count / _PIECES_PER_SALT).cast("int").alias("salts"))
    )
    candidate_chunks = _collect_spans_by_document(
        anchors.join(recurring, "anchor"), "start", "end", "salts"
    )
    candidate_spans = texts.join(candidate_chunks, "doc_id").mapInArrow(
        partial(_merge_adjacent_chunks, length=length),
        "doc_id bigint, start int, salts int, text binary",
    )
    return materialize_and_release(candidate_spans)


def _collect_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's spans into a `spans` array.

    The spans are scattered across partitions, so map-side aggregation would not help.
    """
    grouped = spans.select("doc_id", *fields).repartition("doc_id").groupBy("doc_id")
    return grouped.agg(F.collect_list(F.struct(*fields)).alias("spans"))


def _split_into_segments(texts: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded segments with a `start` offset, overlapping so no window is lost."""
    last_window = F.octet_length("text") - length
    start = F.col("start")
    starts = F.sequence(F.lit(0), last_window, F.lit(_SEGMENT_WINDOWS))
    return (
        texts.where(last_window >= 0)
        .withColumn("start", F.explode(starts))
        .withColumn(
            "text", F.substring("text", start + 1, _SEGMENT_WINDOWS + length - 1)
        )
    )


def _find_repeated_spans(candidate_spans: DataFrame, length: int) -> DataFrame:
    """Return spans (`doc_id`, `start`, `end`) that together cover exactly the repeated windows."""
    salt = F.pmod(F.hash("doc_id", "start"), "salts")
    matches = materialize_and_release(
        candidate_spans.where(F.octet_length("text") >= length)
        .mapInArrow(
            partial(_extract_chunks, length=length),
            "doc_id bigint, start int, salts int, anchor bigint, recurs boolean, text binary",
        )
        .repartition(F.col("anchor"), salt)
        .sortWithinPartitions("anchor", "text", "doc_id", "start")
        .withColumn("crowded", F.col("salts") > 1)
        .mapInArrow(partial(_find_repeats, length=length), _MATCH_SCHEMA)
    )
    unresolved = matches.where(F.col("digest").isNotNull())
    position = F.struct("doc_id", "start")
    first_occurrences = materialize_and_release(
        unresolved.groupBy("digest")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("count"))
        .where(F.col("count") > 1)
    )
    duplicates = unresolved.join(first_occurrences, "digest").where(
        position > F.col("earliest")
    )
    confirmed = matches.where(F.col("digest").isNull()).drop("digest")
    return confirmed.union(
        materialize_and_release(duplicates.select(confirmed.columns))
    )


class _Chunks(NamedTuple):
    """Each chunk's source row, byte span, anchor, and whether the anchor recurs in the chunk."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _split_into_chunks(data: np.ndarray, sizes: np.ndarray, length: int) -> _Chunks:
    """Split concatenated texts into chunks. At least one text must contain a full window."""
    anchor_length = max(1, length // 3)
    hashes = span_hashes(data, slice(-anchor_length), slice(anchor_length, None))
    # Pack the position into the low 32 bits so the minimum identifies the leftmost smallest hash.
    pos_mask = np.uint64(2**32 - 1)
    keys = (hashes & ~pos_mask) | np.arange(len(hashes), dtype=np.uint64)
    anchor_pos = (_sliding_minimum(keys, length - anchor_length + 1) & pos_mask).view(
        np.int64
    )

    offsets = lengths_to_offsets(sizes)
    is_start = changes(hashes.take(anchor_pos))
    boundaries = np.concatenate((offsets, offsets - length + 1))
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    run_starts, run_lengths = find_runs(is_start)
    num_chunks = -(-run_lengths // _WINDOWS_PER_CHUNK)
    is_start[
        run_starts.repeat(num_chunks)
        + _WINDOWS_PER_CHUNK * concat_ranges(np.zeros_like(num_chunks), num_chunks)
    ] = True

    run_starts, run_lengths = find_runs(is_start)
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    in_bounds = run_starts + length <= offsets[rows + 1]
    run_starts, run_ends, rows = (
        run_starts[in_bounds],
        (run_starts + run_lengths - 1)[in_bounds],
        rows[in_bounds],
    )
    return _Chunks(
        rows,
        (run_starts - offsets[rows]).astype(np.int32),
        (run_ends + length - offsets[rows]).astype(np.int32),
        hashes[anchor_pos[run_starts]].view(np.int64),
        anchor_pos[run_starts] != anchor_pos[run_ends],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _emit_chunk_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = _split_into_chunks(*concat_text_bytes(batch["text"]), length)
        offsets = batch["start"].to_numpy()[chunks.row]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(chunks.row),
                "start": offsets + chunks.start,
                "end": offsets + chunks.end,
                "anchor": chunks.anchor,
                "recurs": chunks.recurs,
            }
        )


def _extract_chunks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        chunks = _split_into_chunks(*concat_text_bytes(batch["text"]), length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(chunks.row),
                "start": batch["start"].to_numpy()[chunks.row] + chunks.start,
                "salts": batch["salts"].take(chunks.row),
                "anchor": chunks.anchor,
                "recurs": chunks.recurs,
                "text": _substrings(
                    batch["text"], chunks.row, chunks.start, chunks.end
                ),
            }
        )


def _merge_adjacent_chunks(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive chunks into one span so that overlapping bytes are stored only once."""
    for batch in slice_batches(batches, _SORT_BATCH_BYTES):
        rows, starts, ends, salts = _sorted_spans(batch["spans"])
        is_start = changes(rows) | changes(salts) | changes(starts // _SEGMENT_WINDOWS)
        is_start[1:] |= starts[1:] != ends[:-1] - length + 1
        run_starts, run_lengths = find_runs(is_start)
        rows = rows[run_starts]
        starts = starts[run_starts]
        ends = ends[run_starts + run_lengths - 1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "start": starts,
                "salts": salts[run_starts],
                "text": _substrings(batch["text"], rows, starts, ends),
            }
        )


def _sorted_spans(span_lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten span lists into arrays of row indices and span fields, sorted by row and start."""
    rows = parent_indices(span_lists.value_lengths().fill_null(0).to_numpy())
    fields = [field.to_numpy() for field in span_lists.flatten().flatten()]
    order = ((rows << 32) | fields[0]).argsort(kind="stable")
    return [column[order] for column in (rows, *fields)]


def _substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    full_texts = texts.to_pylist()
    spans = zip(rows.tolist(), starts.tolist(), ends.tolist())
    return pa.array(
        [full_texts[row][start:end] for row, start, end in spans], pa.binary()
    )


def _find_repeats(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Find repeated windows in chunks sorted by `anchor`, `text`, `doc_id` and `start`."""
    for chunks in _rebatch_by_anchor(batches):
        texts = chunks["text"]
        is_new = np.append(True, pc.not_equal(texts[1:], texts[:-1]).to_numpy(False))
        first_occurrence = np.repeat(*find_runs(is_new))
        ids = chunks["doc_id"].to_numpy()
        starts = chunks["start"].to_numpy()
        is_repeat = (ids != ids[first_occurrence]) | (
            starts != starts[first_occurrence]
        )
        yield _build_match_batch(
            ids[is_repeat],
            starts[is_repeat],
            pc.binary_length(texts).to_numpy()[is_repeat],
        )

        distinct = chunks.filter(is_new)
        _, chunk_counts = find_runs(changes(distinct["anchor"].to_numpy()))
        chunk_counts = chunk_counts.repeat(chunk_counts)
        is_skewed = distinct["crowded"].to_numpy(False) | (
            chunk_counts > _CHUNKS_PER_TEXT
        )
        distinct = distinct.drop_columns("crowded").append_column(
            "crowded", pa.array(is_skewed)
        )
        distinct = distinct.filter(
            is_skewed | (chunk_counts > 1) | distinct["recurs"].to_numpy(False)
        )
        for offset, count in zip(*_split_between_anchors(distinct, _SORT_BATCH_BYTES)):
            yield from _search_suffixes(distinct.slice(offset, count), length)


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches into larger ones. Only skewed anchors may be split across output batches."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _PIECES_READ_AT_ONCE:
            chunks = pa.concat_batches(buffer)
            if split_index := np.flatnonzero(_allowed_split_points(chunks))[-1]:
                yield chunks.slice(0, split_index)
            buffer = [chunks.slice(split_index)]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def _allowed_split_points(chunks: pa.RecordBatch) -> np.ndarray:
    return changes(chunks["anchor"].to_numpy()) | chunks["crowded"].to_numpy(False)


def _split_between_anchors(
    chunks: pa.RecordBatch, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of chunk runs of roughly `size` bytes each."""
    offsets = lengths_to_offsets(pc.binary_length(chunks["text"]).to_numpy())
    return find_runs(
        changes(offsets[np.repeat(*find_runs(_allowed_split_points(chunks)))] // size)
    )


def _search_suffixes(chunks: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield confirmed repeats, plus the unresolved windows of skewed anchors with their digests."""
    data, sizes = concat_text_bytes(chunks["text"])
    text_sizes = np.add.reduceat(sizes, _split_between_anchors(chunks, _TEXT_BYTES)[0])
    suffixes = build_suffix_arrays(data, text_sizes)

    # Assign window IDs in corpus order, then list them in suffix array order.
    ids = chunks["doc_id"].to_numpy()
    starts = chunks["start"].to_numpy()
    corpus_order = np.lexsort((starts, ids))
    offsets = lengths_to_offsets(sizes)
    counts = sizes[corpus_order] - length + 1
    positions = concat_ranges(offsets[corpus_order], counts)
    chunk_idx = corpus_order.repeat(counts)
    window_ids = np.full(len(data), -1, np.int32)
    window_ids[positions] = np.arange(len(positions))
    suffix_order = window_ids.take(suffixes)
    suffix_order = suffix_order[suffix_order >= 0]

    windows = sliding_window_view(data, length).view(f"S{length}")[:, 0]
    group_starts = np.flatnonzero(changes(windows[positions.take(suffix_order)]))
    is_repeat = np.ones(len(positions), bool)
    is_repeat[np.minimum.reduceat(suffix_order, group_starts)] = False

    # Deduplicate the windows of skewed anchors within this batch first to reduce shuffle volume.
    unresolved = np.flatnonzero(
        ~is_repeat & chunks["crowded"].to_numpy(False)[chunk_idx]
    )
    raw = data.tobytes()
    window_starts = positions[unresolved].tolist()
    digests = pd.Index(
        [xxhash.xxh3_128_digest(raw[i : i + length]) for i in window_starts], object
    )
    is_repeat[unresolved] = digests.duplicated()
    unresolved = unresolved[~is_repeat[unresolved]]

    ids = ids[chunk_idx]
    starts = starts[chunk_idx] + positions - offsets[chunk_idx]
    yield _build_match_batch(
        ids[unresolved], starts[unresolved], length, list(digests.unique())
    )
    run_starts, counts = find_runs(changes(chunk_idx) | changes(is_repeat))
    run_starts, counts = (
        run_starts[is_repeat[run_starts]],
        counts[is_repeat[run_starts]],
    )
    yield _build_match_batch(ids[run_starts], starts[run_starts], counts - 1 + length)


def _build_match_batch(
    ids: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray | int,
    digests: list[bytes] | None = None,
) -> pa.RecordBatch:
    digest = (
        pa.nulls(len(ids), pa.binary())
        if digests is None
        else pa.array(digests, pa.binary())
    )
    spans = {"start": starts.astype(np.int32), "end": (starts + sizes).astype(np.int32)}
    return pa.record_batch({"doc_id": ids, **spans, "digest": digest})


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SORT_BATCH_BYTES):
        rows, starts, ends = _sorted_spans(batch["spans"])
        running_max_end = np.maximum.accumulate((rows << 32) | ends).astype(np.int32)
        is_start = changes(rows)
        is_start[1:] |= starts[1:] > running_max_end[:-1]
        run_starts, run_lengths = find_runs(is_start)
        starts = starts[run_starts]
        ends = running_max_end[run_starts + run_lengths - 1]
        offsets = np.searchsorted(rows[run_starts], np.arange(len(batch) + 1)).astype(
            np.int32
        )

        deduped_texts = []
        for text, low, high in zip(batch["text"].to_pylist(), offsets, offsets[1:]):
            gaps = zip([0, *ends[low:high]], [*starts[low:high], len(text)])
            deduped_texts.append(b"".join(text[start:end] for start, end in gaps))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "removed": pa.ListArray.from_arrays(offsets, spans),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )
