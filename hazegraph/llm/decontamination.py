"""Benchmark contamination detection using spaced seeds, tolerant of word substitutions.

A mask selects a subset of the words starting at a given position (Ma, Tromp and Li, 2002). The
benchmark and documents are joined on the hash of the selected words, and each candidate match is
verified by comparing the surrounding words. The masks are lossless: for any placement of the
allowed substitutions in an overlap, at least one mask avoids them all. A fixed-size Bloom filter
of the benchmark hashes discards nearly all document hashes before they leave their tasks.
"""

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.llm.arrays import lengths_to_offsets, concat_ranges, mix_hashes, top_bits
from hazegraph.llm.corpus import (
    read_corpus_table,
    read_documents,
    slice_batches,
    text_bytes,
    exclude_documents,
)
from hazegraph.llm.words import split_words
from hazegraph.operators.keyed import prepare_join_side
from hazegraph.workspace import materialize

# Log2 of the Bloom filter size in bits (16 MiB).
_FILTER_BITS = 27

_SEED_SCHEMA = "id bigint, length bigint, mask int, seed bigint, position bigint, context array<bigint>"


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    Benchmark items shorter than `window` must match exactly and in full. Items with fewer than
    `shortest` words are ignored because they are indistinguishable from ordinary text. Raises
    `ValueError` if the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    shortest: int = 8
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")

    def __post_init__(self):
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss substitutions at {mismatch_positions}"
                )
        if (
            min(map(len, self.masks)) > self.shortest
            or max(map(len, self.masks)) > self.window
        ):
            raise ValueError(
                "one mask must fit into the shortest item, and all into the window"
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row of `doc_id`, `item_id`, `position` and `length` per verified match.

    A match covers `length` document words starting at the zero-based `position`. Words are runs of
    letters and digits, compared case-insensitively by 64-bit hash. If several items have identical
    context around a match, the smallest `item_id` is reported.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("id"), text_bytes())
    item_seeds = materialize(
        items.mapInArrow(partial(_extract_seeds, rule=rule), _SEED_SCHEMA)
        .filter(F.col("length") >= rule.shortest)
        .groupBy("mask", "seed", F.col("context").alias("item_context"), "length")
        .agg(F.min("id").alias("item_id"))
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), text_bytes())
    doc_seeds = texts.mapInArrow(
        partial(_extract_seeds, rule=rule, known=bloom_filter), _SEED_SCHEMA
    ).drop("length")
    candidates = doc_seeds.join(prepare_join_side(item_seeds), ["mask", "seed"])
    return candidates.withColumn(
        "shift", F.explode(_verified_overlap_offsets(rule))
    ).select(
        F.col("id").alias("doc_id"),
        "item_id",
        (F.col("position") + F.col("shift")).alias("position"),
        "length",
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag each input row that overlaps the benchmark and report the matched items and positions.

    Returns `doc_id`, `contaminated`, sorted `item_ids`, and the `first_word` and `last_word` of the
    overlaps (null if there are none). Null and empty texts on either side never match. Duplicate
    items count once, and items with a null id are detected but not listed. Rows with the same
    `doc_id` get the same result, as do all rows with a null `doc_id`.
    """
    overlaps_by_doc = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.min("position").alias("first_word"),
            F.max(F.col("position") + F.col("length") - 1).alias("last_word"),
        )
    )
    doc_ids = docs.select(F.col("doc_id").cast("bigint"))
    return doc_ids.join(
        overlaps_by_doc, F.col("doc_id").eqNullSafe(F.col("found_in")), "left"
    ).select(
        "doc_id",
        F.col("first_word").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "first_word",
        "last_word",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` has no overlap with the benchmark."""
    return exclude_documents(
        docs, find_overlaps(docs, benchmark, rule).select("doc_id").distinct()
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document in the corpus for benchmark contamination."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark)


def _extract_seeds(
    batches: Iterable[pa.RecordBatch], rule: OverlapRule, known: Broadcast | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield the spaced seeds of each text, prefiltered by the `known` Bloom filter if given.

    `context` starts at `position` and holds the word hashes of all windows containing the seed,
    zero-padded beyond the text boundaries. `length` is the window size, capped at the word count.
    """
    for batch in slice_batches(batches):
        words = split_words(batch["text"].to_pylist())
        word_counts = np.diff(words.bounds)
        text_offsets = lengths_to_offsets(word_counts + rule.window) + rule.window
        tokens = np.zeros(text_offsets[-1], np.uint64)
        tokens[concat_ranges(text_offsets[:-1], word_counts)] = (
            words.hashes() | np.uint64(1)
        )

        for mask_idx, mask in enumerate(rule.masks):
            hashes = np.full(len(tokens) - len(mask), mask_idx, np.uint64)
            for offset in _mask_offsets(mask):
                hashes = mix_hashes(hashes + tokens[offset : offset + len(hashes)])
            positions = concat_ranges(
                text_offsets[:-1], np.maximum(word_counts - len(mask) + 1, 0)
            )
            if known is not None:
                cells, bitmasks = _bloom_filter_bits(hashes[positions])
                positions = positions[known.value[cells] & bitmasks == bitmasks]
            if not len(positions):
                continue
            row_indices = np.searchsorted(text_offsets, positions, "right") - 1
            margin = rule.window - len(mask)
            context_lengths = np.full(len(positions), rule.window + margin)
            context = tokens[concat_ranges(positions - margin, context_lengths)].view(
                np.int64
            )
            context_offsets = lengths_to_offsets(context_lengths).astype(np.int32)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "length": np.minimum(word_counts[row_indices], rule.window),
                    "mask": np.full(len(positions), mask_idx, np.int32),
                    "seed": hashes[positions].view(np.int64),
                    "position": positions - margin - text_offsets[row_indices],
                    "context": pa.ListArray.from_arrays(context_offsets, context),
                }
            )


def _bloom_filter_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map each seed to the index of a 64-bit filter cell and a bitmask of three bit positions."""
    bit_positions = (
        seeds >> np.uint64(shift) & np.uint64(63) for shift in (20, 26, 32)
    )
    bitmasks = reduce(
        operator.or_, (np.uint64(1) << position for position in bit_positions)
    )
    return top_bits(seeds, _FILTER_BITS - 6), bitmasks.view(np.int64)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    def compute_seed_bits(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, bitmasks = _bloom_filter_bits(
                batch["seed"].to_numpy().view(np.uint64)
            )
            yield pa.record_batch({"cell": cells, "bits": bitmasks})

    seed_bits = seeds.select("seed").mapInArrow(
        compute_seed_bits, "cell bigint, bits bigint"
    )
    cells, bitmasks = seed_bits.groupBy("cell").agg(F.bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(2 ** (_FILTER_BITS - 6), np.int64)
    bloom_filter[cells.to_numpy()] = bitmasks.to_numpy()
    return bloom_filter


def _verified_overlap_offsets(rule: OverlapRule) -> Column:
    """Return the context offsets where an overlap starts; its window must lie within both texts."""
    mismatch_costs = F.zip_with(
        "context",
        "item_context",
        lambda a, b: F.when((a == 0) | (b == 0), rule.window).otherwise(
            (a != b).cast("int")
        ),
    )
    length = F.col("length").cast("int")
    max_cost = F.when(length == rule.window, rule.substitutions).otherwise(0)

    def find_matching_offsets(prefix_sums: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size("context") - length)
        return F.filter(
            offsets, lambda i: prefix_sums[i + length] - prefix_sums[i] <= max_cost
        )

    def append_prefix_sum(prefix_sums: Column, cost: Column) -> Column:
        return F.array_append(prefix_sums, F.element_at(prefix_sums, -1) + cost)

    return F.aggregate(
        mismatch_costs, F.array(F.lit(0)), append_prefix_sum, find_matching_offsets
    )
