import hashlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazegraph.llm.exact_copies import (
    EXACT_COPY_GROUPS_SQL,
    exact_copy_groups,
    find_exact_duplicates,
)
from hazegraph.llm.quotient_filter import QuotientFilter
from tests.support.compare import assert_rows, assert_frames_equal


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None)
@given(st.sampled_from([1, 4, 9, 48, 63]), st.data())
def test_quotient_filter_serialization_and_merge_preserve_counts(bits, data):
    multiset = st.dictionaries(
        st.integers(0, 2**bits - 1), st.sampled_from([1, 1, 2, 3, 700])
    )
    partitions = [
        Counter(counts)
        for counts in data.draw(st.lists(multiset, min_size=1, max_size=4))
    ]
    filters = [
        QuotientFilter.of(np.array(list(partition.elements()), np.int64), bits)
        for partition in partitions
    ]
    merged = QuotientFilter.merged(
        [QuotientFilter.from_bytes(f.to_bytes()) for f in filters]
    )
    expected = sum(partitions, Counter())
    assert list(zip(*merged.items())) == sorted(expected.items())
    for fingerprint in [*expected, *(inserted ^ 1 for inserted in expected), 0]:
        assert merged.count(fingerprint) == expected[fingerprint]


@pytest.mark.parametrize("fingerprint_bits", [2, 48])
def test_groups_are_exact_even_when_fingerprints_collide(corpus, fingerprint_bits):
    long_text = "Long " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Éa"),
        (4, "ÉA"),
        (5, "éa"),
        (6, "twice"),
        (6, "twice"),
    ]
    rows += [
        (7, long_text),
        (-8, long_text.upper()),
        (9, long_text + "!"),
        (None, "hot"),
    ]
    rows += [(n, "hOt" if n % 2 else "HoT") for n in range(100, 1100)]
    expected = [
        (1, 2, 2, False, sha256("")),
        (2, 2, 2, True, sha256("")),
        (3, 4, 2, False, sha256("Éa")),
        (4, 4, 2, True, sha256("Éa")),
        (5, 5, 1, True, sha256("éa")),
        *[(6, 6, 2, True, sha256("twice"))] * 2,
        (7, 7, 2, True, sha256(long_text.lower())),
        (-8, 7, 2, False, sha256(long_text.lower())),
        (9, 9, 1, True, sha256(long_text.lower() + "!")),
        (None, None, 1, True, sha256("hot")),
        *[(n, 1099, 1000, n == 1099, sha256("hot")) for n in range(100, 1100)],
    ]
    assert_rows(find_exact_duplicates(corpus(rows), fingerprint_bits), expected)


def test_empty_corpus_returns_no_rows(corpus):
    assert_rows(find_exact_duplicates(corpus([])), [])


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(EXACT_COPY_GROUPS_SQL))
    assert_frames_equal(exact_copy_groups(spark, sample_dir), expected)
