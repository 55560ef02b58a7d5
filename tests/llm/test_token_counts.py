import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazegraph.llm.token_counts import EDITS_TYPE, count_tokens
from hazegraph.llm.token_tree import PRETOKEN_PATTERN, TokenCountedText, Tokenizer
from tests.llm.texts import random_text
from tests.support.compare import assert_rows, to_records

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\x1c",
    " ",
    "'",
    "l",
    "r",
    "e",
    "s",
    "the",
    "1",
    "!",
    "é",
    "😀",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


@pytest.fixture(scope="module")
def tokenizer(rank_file):
    return Tokenizer(rank_file)


@pytest.fixture(scope="module")
def whole_count(rank_file):
    """Return a reference token counter that encodes the full text with tiktoken."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text))


@settings(deadline=None, max_examples=300)
@given(
    st.tuples(TEXTS, st.integers(1, 9)),
    st.lists(
        st.tuples(
            st.integers(0, 200), st.integers(0, 60), TEXTS, st.sampled_from([1, 9])
        )
    ),
)
def test_incremental_count_matches_full_encoding_after_each_edit(
    tokenizer, whole_count, text_spec, edits
):
    text = text_spec[0] * text_spec[1]
    counted_text = TokenCountedText(text, tokenizer)
    assert counted_text.tokens == whole_count(text)
    for start, length, fragment, repetitions in edits:
        text = text[:start] + fragment * repetitions + text[start + length :]
        counted_text.replace(start, length, fragment * repetitions)
        assert (counted_text.text, counted_text.tokens) == (text, whole_count(text))


def test_count_is_correct_after_small_edits_at_every_position(tokenizer, whole_count):
    text = "we'l  go'r \n\n they'v 12 a'l " * 6
    for start in range(len(text) + 1):
        for length, replacement in [(0, "l"), (0, "e"), (1, ""), (1, " "), (0, "x")]:
            counted_text = TokenCountedText(text, tokenizer)
            counted_text.replace(start, length, replacement)
            assert counted_text.tokens == whole_count(counted_text.text)


def test_stored_tree_limits_reencoding_to_edited_region(
    spark, corpus, whole_count, folder
):
    text = random_text(random.Random(1), 100_000)
    count_tokens(corpus([(1, text), (2, text)])).write.parquet(f"{folder}/counted")
    stored_df = spark.read.parquet(f"{folder}/counted")
    modified_df = stored_df.withColumn(
        "text", F.expr("if(doc_id = 2, upper(text), text)")
    )
    edit = F.array(F.struct(F.lit(300_000), F.lit(3), F.lit(" new words ")))
    rows = {
        row["doc_id"]: row
        for row in to_records(count_tokens(modified_df, edit, F.col("tree")))
    }
    assert [rows[n]["n_chars_indexed"] for n in (1, 2)] == [0, len(text)]
    for row in rows.values():
        assert (
            row["n_tokens"] == whole_count(row["text"])
            and 0 < row["n_chars_reencoded"] < 200
        )


def test_handles_edge_case_rows(cluttered, corpus, whole_count):
    edge_case_edits = [
        None,
        (None, 1, "x"),
        (-5, 6, None),
        (99, None, "!"),
        (0, -3, "<|endoftext|>"),
    ]
    cases = [
        (1, None, None, ""),
        (2, "", [(0, 5, "a b")], "a b"),
        (3, "a" * 20_000, [(0, 10**12, "")], ""),
    ]
    cases += [
        (None, "abc", edge_case_edits, "<|endoftext|>bc!"),
        *[(4, "same", [], "same")] * 2,
    ]
    docs = cluttered(
        [case[:3] for case in cases],
        f"doc_id bigint, text string, changes {EDITS_TYPE}",
    )
    result = count_tokens(docs, F.col("changes")).select(
        "doc_id", "text", "n_tokens_before", "n_tokens"
    )
    assert_rows(
        result,
        [
            (doc_id, new, whole_count(old or ""), whole_count(new))
            for doc_id, old, _, new in cases
        ],
    )
    assert_rows(count_tokens(corpus([])), [])
