import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazegraph.llm import mixing
from hazegraph.llm.flow import allocate_capped_shares, min_cost_max_flow
from hazegraph.llm.mixing import alternating_weights, plan_mix, source_mix
from tests.support.compare import assert_rows, to_records, to_sorted_tuples

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_until_all_shares_are_within_caps():
    assert allocate_capped_shares(Fraction(60), [3, 1, 2, 0], [6, 100, 30, 9]) == [
        6,
        24,
        30,
        0,
    ]
    assert allocate_capped_shares(Fraction(60), [1, 1], [5, 0]) == [5, 0]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.sets(st.integers(0, 2), max_size=2)), max_size=3
    ),
    st.lists(st.integers(0, 5), min_size=3, max_size=3),
)
def test_min_cost_max_flow_matches_brute_force(pools, quotas):
    sizes = [size for size, _ in pools]
    patterns = [sorted(pattern) for _, pattern in pools]

    def score_flow(flow) -> tuple[int, int]:
        pool_totals = [sum(pool_flow.values()) for pool_flow in flow]
        source_totals = sum(map(Counter, flow), Counter())
        if any(source_totals[n] > quotas[n] for n in source_totals) or any(
            total > 2 * size for total, size in zip(pool_totals, sizes)
        ):
            return -1, 0
        return sum(pool_totals), -sum(
            total + 2 * max(total - size, 0) for total, size in zip(pool_totals, sizes)
        )

    candidates = [
        [
            dict(zip(pattern, word_counts))
            for word_counts in product(range(2 * size + 1), repeat=len(pattern))
        ]
        for size, pattern in zip(sizes, patterns)
    ]
    assert score_flow(min_cost_max_flow(sizes, patterns, quotas, 2)) == max(
        map(score_flow, product(*candidates))
    )


def test_assigns_multi_source_documents_to_avoid_oversampling(cluttered, monkeypatch):
    monkeypatch.setattr(mixing, "_BUCKET_ROWS", 16)
    tags = [["big"]] * 300 + [["small", "big"]] * 100 + [["small"]] * 20
    rows = [(n, "w " * 10, doc_tags) for n, doc_tags in enumerate(tags)]
    docs = cluttered(rows, "doc_id bigint, text string, tags array<string>")
    mix = plan_mix(docs, {"big": 3, "small": 1}, budget=1, sources=F.col("tags"))
    assert_rows(
        mix.quotas, [("big", 4000, 3150.0, 3150), ("small", 1200, 1050.0, 1050)]
    )
    sampled_df = mix.rows(docs)
    assert_rows(sampled_df.select("doc_id", "mix_epoch"), [(n, 0) for n in range(420)])
    assert_rows(
        sampled_df.groupBy("mix_source").agg(F.count("*")),
        [("big", 315), ("small", 105)],
    )


def test_sampling_skewed_sources_meets_targets_and_is_deterministic_per_seed(cluttered):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randint(1, 40), "hot" if n % 9 else "cold")
        for n in range(12_000)
    ]

    def sample_and_check(rows: list, seed: int) -> list[tuple]:
        mix = plan_mix(
            cluttered(rows, DOCS_SCHEMA), {"hot": 3, "cold": 1}, budget=0.7, seed=seed
        )
        selected = to_sorted_tuples(
            mix.selection().select("doc_id", "size", F.explode("copies"))
        )
        for source, _, target, _ in to_sorted_tuples(mix.quotas):
            assert (
                abs(
                    sum(
                        size
                        for _, size, assigned_source in selected
                        if assigned_source == source
                    )
                    - target
                )
                <= 2
            )
        return selected

    assert (
        sample_and_check(rows, 1)
        == sample_and_check(rows[::-1], 1)
        != sample_and_check(rows, 2)
    )


def test_handles_edge_case_rows(cluttered):
    rows = [(1, None, "a"), (2, " \n", "a"), (3, "x y z", None), (None, "x", None)]
    rows += [(4, "x\ty", "b"), (4, "x\ty", "b"), (5, "x " * 300_000, "B")]
    docs = cluttered(rows, DOCS_SCHEMA).withColumn("mix_epoch", F.lit("old"))
    mix = plan_mix(docs, alternating_weights, budget=5)
    sizes = {"B": 300_000, "a": 0, "b": 4, None: 3}
    assert_rows(
        mix.quotas, [(name, size, 2.0 * size, 2 * size) for name, size in sizes.items()]
    )
    expected = [
        (doc_id, epoch, source) for doc_id, _, source in rows[2:] for epoch in (0, 1)
    ]
    assert_rows(mix.rows(docs).select("doc_id", "mix_epoch", "mix_source"), expected)


def test_empty_corpus_returns_empty_mix(cluttered):
    docs = cluttered([], DOCS_SCHEMA)
    mix = plan_mix(docs, alternating_weights)
    assert [df.count() for df in (mix.quotas, mix.selection(), mix.rows(docs))] == [
        0,
        0,
        0,
    ]


def test_query_meets_targets_on_sample_data(spark, sample_dir):
    rows = to_records(source_mix(spark, sample_dir))
    targets = dict(sorted((row["source"], row["target"]) for row in rows))
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
    target_per_weight = max(
        target / (3, 1, 2)[n % 3] for n, target in enumerate(targets.values())
    )
    for n, (source, target) in enumerate(targets.items()):
        source_rows = [row for row in rows if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert target == pytest.approx(
            min(2 * source_rows[0]["source_size"], target_per_weight * (3, 1, 2)[n % 3])
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.01
        )
