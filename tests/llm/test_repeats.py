import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazegraph.llm import repeats
from hazegraph.llm.arrays import lengths_to_offsets
from hazegraph.llm.repeats import remove_repeated_passages, repeated_passage_removal
from hazegraph.llm.suffix_array import build_suffix_arrays
from tests.llm.texts import random_text
from tests.support.compare import assert_rows
from tests.support.inputs import load


def brute_force_repeats(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [
            {"start": m.start(), "end": m.end()}
            for m in re.finditer(b"x+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduplicated))
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes) | st.binary()
    )
)
def test_suffix_arrays_match_naive_suffix_sort(texts):
    lengths = np.array([len(text) for text in texts], np.int64)
    expected = [
        offset + start
        for text, offset in zip(texts, lengths_to_offsets(lengths))
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


@pytest.mark.parametrize("length", [1, 12, 100])
def test_removal_matches_brute_force(corpus, monkeypatch, length):
    monkeypatch.setattr(repeats, "_PIECES_PER_SALT", 90)
    monkeypatch.setattr(repeats, "_PIECES_READ_AT_ONCE", 100)
    monkeypatch.setattr(repeats, "_SEGMENT_WINDOWS", 500)
    rng = random.Random(length)
    passage = random_text(rng, 60, "aéü日b")
    line = random_text(rng, 10)
    texts = [
        None,
        "",
        "short",
        "a" * 99,
        "a" * 101,
        "ab" * 400,
        "abc" * 9000,
        "z" * 100,
        "z" * 100,
    ]
    texts += [passage] * 100
    texts += [
        f"{random_text(rng, 15, 'ab')} {passage[n:]} {random_text(rng, 15)}"
        for n in range(60)
    ]
    texts += [f"{'x' * n}{line}{'y' * (70 - n)}{n % 3}" for n in range(70)]
    texts += [random_text(rng, 3000, "ab"), random_text(rng, 40) * 3]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_rows(
        remove_repeated_passages(corpus(rows), length),
        brute_force_repeats(rows, length),
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_pass_through(corpus):
    text = random_text(random.Random(1), 200_000)
    rows = [(None, text), (1, text), (1, text), (2, text[500:900]), (2, text[500:900])]
    unchanged = (len(text), [], text.encode())
    removed = (400, [{"start": 0, "end": 400}], b"")
    expected = [
        (None, *unchanged),
        (1, *unchanged),
        (1, *unchanged),
        (2, *removed),
        (2, *removed),
    ]
    assert_rows(remove_repeated_passages(corpus(rows)), expected)


def test_empty_input_returns_no_rows(corpus):
    assert_rows(remove_repeated_passages(corpus([])), [])


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = load(sample_dir, "documents").to_pydict()
    results = brute_force_repeats(list(zip(docs["doc_id"], docs["text"])), 100)
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in results
    ]
    assert_rows(repeated_passage_removal(spark, sample_dir), expected)
