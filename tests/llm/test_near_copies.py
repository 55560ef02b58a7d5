import random
import re

import numpy as np
import pytest
import xxhash

from hazegraph.llm.bk_tree import build_tree, search_trees
from hazegraph.llm.near_copies import (
    find_near_duplicates,
    find_hamming_edges,
    near_copy_groups,
)
from tests.llm.texts import random_text
from tests.support.brute_force import brute_force_components
from tests.support.compare import assert_rows, to_sorted_tuples
from tests.support.inputs import load


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def near_pairs(values: list[int], radius: int) -> list[tuple]:
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    values = list({value for _, value in doc_fingerprints})
    canonical_ids = {}
    for component in brute_force_components(values, near_pairs(values, 3)):
        doc_ids = [
            doc_id
            for doc_id, value in doc_fingerprints
            if value in component and doc_id is not None
        ]
        canonical_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [(doc_id, value, canonical_ids[value]) for doc_id, value in doc_fingerprints]


def make_fingerprint_clusters(rng: random.Random, count: int) -> list[int]:
    """Generate signed fingerprints: dense and sparse clusters, a long chain and int64 bounds."""

    def flip_bits(value: int, positions: range, num_flips: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_flips))

    dense_center, sparse_center, *chain = (rng.getrandbits(64) for _ in range(3))
    for _ in range(count):
        chain.append(flip_bits(chain[-1], range(64), rng.choice([3, 3, 3, 4])))
    values = [
        flip_bits(dense_center, range(3, 64, 4), rng.randint(0, 6))
        for _ in range(count)
    ]
    values += [
        flip_bits(sparse_center, range(64), rng.randint(1, 5)) for _ in range(count)
    ]
    return sorted({value - 2**63 for value in [*values, *chain, 0, 2**64 - 1]})


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_matches_brute_force(radius):
    values = make_fingerprint_clusters(random.Random(1), 80)
    probes = np.array(values).view(np.uint64)
    trees = [build_tree(probes[:1]), build_tree(probes)]
    matches = np.hstack(
        list(search_trees(trees, probes, np.ones(len(probes), int), radius))
    )
    assert sorted(zip(*matches.view(np.int64).tolist())) == near_pairs(values, radius)


@pytest.mark.parametrize("shard_size", [40, 2048])
def test_hamming_edges_yield_same_components_as_brute_force(frame, shard_size):
    values = make_fingerprint_clusters(random.Random(2), 400)
    fingerprints = frame([(value,) for value in values], "fingerprint bigint")
    edges = to_sorted_tuples(find_hamming_edges(fingerprints, 3, shard_size))
    assert brute_force_components(values, edges) == brute_force_components(
        values, near_pairs(values, 3)
    )


def test_handles_edge_case_rows(corpus):
    long_text = random_text(random.Random(3), 60_000)
    rows = [(1, None), (2, ""), (3, " \t\x0b"), (4, "One"), (5, "oNE\n"), (6, "É b c")]
    rows += [(7, "a b c d"), (7, "a b c d"), (None, "one"), (None, "alone")]
    rows += [
        (8, long_text),
        (-9, long_text + " more"),
        *[(n, "the same text") for n in range(100, 400)],
    ]
    actual = [
        (doc_id, value % 2**64, canonical_id)
        for doc_id, value, canonical_id in to_sorted_tuples(
            find_near_duplicates(corpus(rows))
        )
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_near_duplicates(rows), key=repr
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert_rows(find_near_duplicates(corpus([])), [])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = load(sample_dir, "documents").to_pydict()
    results = brute_force_near_duplicates(list(zip(docs["doc_id"], docs["text"])))
    expected = [
        (doc_id, f"{value:016x}", canonical_id)
        for doc_id, value, canonical_id in results
    ]
    assert_rows(near_copy_groups(spark, sample_dir), expected)
