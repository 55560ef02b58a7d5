"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and BK-trees.

Distinct fingerprints are sharded so that any two within the Hamming radius share at least one shard
(Manku, Jain and Das Sarma, WWW 2007). One tree is built per shard. Searching costs far more than
building, so the probes are distributed across the cluster in small blocks and joined to the trees,
using a broadcast join if the trees' measured size allows it and a shuffle join otherwise.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.llm.arrays import changes, parent_indices, find_runs
from hazegraph.llm.bk_tree import build_tree, search_trees
from hazegraph.llm.corpus import (
    select_id_and_bytes,
    read_documents,
    slice_batches,
    exclude_documents,
)
from hazegraph.operators.components import with_component
from hazegraph.operators.keyed import prepare_join_side
from hazegraph.workspace import materialize

HASH_SEED = 42

_PROBES_PER_BLOCK = 128
_MAX_VISITS_PER_BATCH = 2**20


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's `doc_id` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Text is split on
    ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_id_and_bytes(docs).mapInArrow(
        fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, shard_size: int = 2048
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `radius` bits.

    Returns `doc_id`, `fingerprint` and `component_id` (the smallest ID in the component) for every
    input row, including duplicate rows. `shard_size` limits the tree size and does not affect the
    result. Null and empty texts are linked like any others. Rows with a null ID are assigned to a
    component but cannot supply its ID, so a component with only such rows has a null `component_id`.
    """
    fingerprints = materialize(simhash_fingerprints(docs, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    edges = find_hamming_edges(distinct.select("fingerprint"), radius, shard_size)
    members = materialize(
        with_component(distinct.withColumnRenamed("fingerprint", "node"), edges)
    )
    labels = materialize(
        members.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    labeled = members.join(labels, "component").withColumnRenamed("node", "fingerprint")
    return fingerprints.join(labeled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Drop near-duplicates, keeping rows with the smallest ID in their group or a null ID."""
    groups = find_near_duplicates(docs, shingle_words, radius)
    return exclude_documents(
        docs, groups.filter(F.col("doc_id") != F.col("component_id"))
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicates(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = 2048
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints.

    The edges yield the same connected components as linking every pair within `radius` bits.
    """
    if not 0 <= radius < shard_size.bit_length():
        raise ValueError("radius must be from 0 to the binary logarithm of shard_size")
    shards = materialize(_build_shards(fingerprints, radius, shard_size))
    trees = prepare_join_side(
        shards.mapInArrow(_build_trees, "shard bigint, tree binary")
    )
    size = F.size("members")
    blocks = F.transform(
        F.sequence(F.lit(1), size, F.lit(_PROBES_PER_BLOCK)),
        lambda start: F.slice("members", start, _PROBES_PER_BLOCK),
    )
    probes = shards.select(
        "shard", size.alias("size"), F.explode(blocks).alias("probes")
    )
    num_partitions = max(
        shards.rdd.getNumPartitions(),
        shards.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        probes.repartition(num_partitions)
        .join(trees, "shard")
        .mapInArrow(partial(_search_blocks, radius=radius), "a bigint, b bigint")
    )


def _build_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return each `shard` with its `members`, an array of 2 to `shard_size` fingerprints.

    Fingerprints within the radius match on at least two of `radius + 2` bit blocks, so each pair of
    blocks is used as a shard key. Within an oversized shard, they match on at least one of
    `radius + 1` subsets of the varying bits. These subsets are used to split it until it fits.
    """
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + 2))
        for start in range(radius + 2)
    ]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(
        np.int64
    )
    members = _reshard_by_masks(
        fingerprints.withColumn("shard", F.lit(0)), F.lit(masks.tolist())
    )
    final_shards = []
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        sizes = members.groupBy("shard").agg(F.count("*").alias("size"), varying_bits)
        sizes = materialize(sizes.filter(F.col("size") > 1))
        is_oversized = F.col("size") > shard_size
        final_shards.append(
            members.join(sizes.filter(~is_oversized), "shard", "left_semi")
        )
        oversized = sizes.filter(is_oversized).withColumn(
            "parts", _split_bits("varying", radius + 1)
        )
        if oversized.isEmpty():
            break
        members = materialize(
            _reshard_by_masks(members.join(oversized, "shard"), F.col("parts"))
        )
    grouped = reduce(DataFrame.unionByName, final_shards).groupBy("shard")
    return grouped.agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))


def _reshard_by_masks(members: DataFrame, masks: Column) -> DataFrame:
    """Assign each member to one new shard per mask, keyed by its masked bits."""
    exploded = members.select("shard", "fingerprint", F.explode(masks).alias("mask"))
    shard_key = F.xxhash64(
        "shard", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded.select(shard_key.alias("shard"), "fingerprint")


def _split_bits(mask_col: str, num_parts: int) -> Column:
    """Distribute the set bits of `mask_col` round-robin across `num_parts` masks."""
    bits = F.lit((1 << np.arange(64)).tolist()).cast("array<bigint>")
    set_bits = F.filter(bits, lambda bit: F.col(mask_col).bitwiseAND(bit) != 0)

    def build_submask(part_index: Column) -> Column:
        part_bits = F.filter(set_bits, lambda _, i: i % num_parts == part_index)
        return F.aggregate(
            part_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.lit(list(range(num_parts))), build_submask)


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2**22):
        packed = b"".join(
            _simhash(text, shingle_words) for text in batch["text"].to_pylist()
        )
        fingerprints = np.frombuffer(packed, "<i8")
        yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": fingerprints})


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8)).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def _build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = batch["members"].to_numpy(zero_copy_only=False)
        trees = pa.array(
            [build_tree(members.view(np.uint64)) for members in shards], pa.binary()
        )
        yield pa.record_batch({"shard": batch["shard"], "tree": trees})


def _search_blocks(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_counts = batch["probes"].value_lengths().to_numpy().astype(np.int64)
        max_visits = np.cumsum(probe_counts * batch["size"].to_numpy())
        for start, count in zip(
            *find_runs(changes(max_visits // _MAX_VISITS_PER_BATCH))
        ):
            blocks = batch.slice(start, count)
            probes = blocks["probes"].flatten().to_numpy().view(np.uint64)
            tree_indices = parent_indices(probe_counts[start : start + count])
            matches = search_trees(
                blocks["tree"].to_pylist(), probes, tree_indices, radius
            )
            yield _spanning_edges(np.hstack(list(matches)).view(np.int64))


def _spanning_edges(pairs: np.ndarray) -> pa.RecordBatch:
    """Reduce `pairs` (one edge per column) to a forest with the same connected components."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return pa.record_batch({"a": nodes, "b": nodes[root]}).filter(nodes != nodes[root])
