import random
import re
from itertools import combinations

import pytest

from hazegraph.llm.decontamination import (
    OverlapRule,
    benchmark_contamination,
    find_contamination,
)
from tests.llm.texts import random_words, random_text
from tests.support.compare import assert_rows, to_records
from tests.support.inputs import load

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in docs:
        words, matches = tokenize_words(text), []
        for item_id, item in (
            (item_id, tokenize_words(item)) for item_id, item in items
        ):
            ngram_size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
            matches += [
                (item_id, doc_start, doc_start + ngram_size - 1)
                for doc_start in range(len(words) - ngram_size + 1)
                for item_start in range(len(item) - ngram_size + 1)
                if ngram_size >= 8
                and sum(
                    words[doc_start + n] != item[item_start + n]
                    for n in range(ngram_size)
                )
                <= max_mismatches
            ]
        item_ids, starts, ends = zip(*matches) if matches else ((), [None], [None])
        results.append(
            (doc_id, bool(matches), sorted(set(item_ids)), min(starts), max(ends))
        )
    return results


def test_matches_with_two_substitutions_but_not_three(corpus, cluttered):
    rng = random.Random(1)
    item = random_words(rng, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            doc_id,
            " ".join(
                [
                    "x",
                    *("zz" if n in positions else word for n, word in enumerate(item)),
                ]
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    result_df = find_contamination(
        corpus(docs), cluttered([(1, " ".join(item))], ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert_rows(result_df.select("doc_id", "contaminated"), expected)


def test_overlaps_match_brute_force(corpus, cluttered):
    rng = random.Random(2)
    items = [
        (n, random_text(rng, size))
        for n, size in enumerate([3, 7, 8, 10, 12, 13, 14, 30, 40])
    ]
    items += [(20, None), (21, ""), items[-1], (22, " ".join(rng.choices("xy", k=30)))]
    docs = [
        (-1, None),
        (-2, ""),
        (-3, " ".join(rng.choices("xy", k=40))),
        (None, items[7][1]),
    ]
    for doc_id in range(200):
        words = tokenize_words(rng.choice(items)[1])[rng.choice([0, 0, 1, 9]) :]
        noisy_words = [
            "Other" if rng.random() < 0.12 else word.upper() for word in words
        ]
        padding = [random_text(rng, rng.choice([0, 1, 15])) for _ in range(2)]
        docs.append((doc_id, f"{padding[0]}\n{', '.join(noisy_words)}! {padding[1]}"))
    docs += docs[-20:]
    assert_rows(
        find_contamination(corpus(docs), cluttered(items, ITEMS_SCHEMA)),
        brute_force_contamination(docs, items),
    )


def test_detects_item_with_null_id_at_end_of_long_document(corpus, cluttered):
    rng = random.Random(3)
    item = random_text(rng, 13)
    docs = corpus([(1, f"{random_text(rng, 200_000)} {item}")])
    result_df = find_contamination(docs, cluttered([(None, item)], ITEMS_SCHEMA))
    assert_rows(result_df, [(1, True, [], 200_000, 200_012)])


def test_handles_empty_tables(corpus, cluttered):
    rows = [(1, random_text(random.Random(4), 20))]
    assert_rows(
        find_contamination(corpus(rows), cluttered([], ITEMS_SCHEMA)),
        [(1, False, [], None, None)],
    )
    assert_rows(find_contamination(corpus([]), cluttered(rows, ITEMS_SCHEMA)), [])


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapRule(masks=("1111111",))


def test_query_detects_contamination_in_sample_data(spark, sample_dir):
    items = [
        " ".join(tokenize_words(text))
        for text in load(sample_dir, "benchmark")["text"].to_pylist()
    ]
    rows = to_records(load(sample_dir, "documents"))
    docs = {row["doc_id"]: " ".join(tokenize_words(row["text"])) for row in rows}
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in docs.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        benchmark_contamination(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )
