"""Tests for the large-group operators, compared with pure Python reference results."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazegraph.operators.keyed import first_per_key, last_per_key, join_lookup
from hazegraph.operators.ordered import (
    join_as_of,
    with_running_aggregates,
    find_consecutive_runs,
    with_rank,
    with_row_number,
)
from hazegraph.operators.quantiles import compute_quantiles
from tests.support.compare import assert_rows

SCHEMA = "key string, step bigint, value bigint"
BLOCK_SIZES = [1, 7, 10_000]


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return rows sorted by key and step, with one hot key and runs of repeated values."""
    rng = random.Random(1)
    rows, value = [], None
    for key, length in [("", 1), ("few", 9), ("hot", 600)]:
        for step in sorted(rng.sample(range(-400, 400), length)):
            value = rng.choice([None, 0, 1, 2]) if rng.random() < 0.3 else value
            rows.append((key, step, value))
    return rows


def test_first_and_last_per_key_preserve_nulls(frame):
    df = frame([("a", 1, 5), ("a", 2, None), (None, 1, 1), (None, 1, 2)], SCHEMA)
    assert_rows(last_per_key(df, ["key"], ["step"]), [("a", 2, None), (None, 1, 2)])
    first_df = first_per_key(df, ["key"], ["step"], n=F.count("*"))
    assert_rows(first_df, [("a", 1, 5, 2), (None, 1, 1, 2)])


def test_join_lookup_keeps_null_key_rows_unmatched(frame):
    df = frame([("a", 1, 0), (None, 2, 0), (None, 2, 0), ("b", 3, 0)], SCHEMA)
    lookup_df = frame([("a", "found"), (None, "never")], "key string, note string")
    joined_df = join_lookup(df, lookup_df, ["key"]).select("step", "note")
    assert_rows(joined_df, [(1, "found"), (2, None), (2, None), (3, None)])


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_running_aggregates_are_independent_of_block_size(frame, series, block_size):
    expected = []
    for key, step, value in series:
        preceding = [v for k, s, v in series if k == key and s < step and v is not None]
        aggregates = (sum(preceding), max(preceding)) if preceding else (None, None)
        expected.append((key, step, value, *aggregates))

    block = F.floor(F.col("step") / block_size)
    value = F.col("value")
    agg_specs = {"total": (F.sum, value), "top": (F.max, value)}
    result_df = with_running_aggregates(
        frame(series, SCHEMA), ["key"], block, ["step"], **agg_specs
    )
    assert_rows(result_df, expected)


@pytest.mark.parametrize("min_length", [1, 6])
@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_consecutive_runs_are_merged_across_blocks(
    frame, series, block_size, min_length
):
    expected = []
    for (key, value), run_rows in groupby(series, lambda row: (row[0], row[2])):
        steps = [step for _, step, _ in run_rows]
        if len(steps) >= min_length:
            expected.append((key, value, len(steps), steps[0], steps[-1]))

    step = F.col("step")
    block = F.floor(step / block_size)
    runs_df = find_consecutive_runs(
        frame(series, SCHEMA), ["key"], block, step, F.col("value"), min_length
    )
    assert_rows(runs_df, expected)


def test_join_as_of_matches_latest_version_at_or_before_row_time(frame, series):
    versions = series[::9]
    probes = [*series, (None, 5, 0), ("other", 5, 0)]
    expected = []
    for key, step, _ in probes:
        candidate_steps = [s for k, s, _ in versions if k == key and s <= step]
        expected.append((key, step, max(candidate_steps, default=None)))

    time_col = F.timestamp_seconds(F.col("step") * 1000).alias("time")
    df = frame(probes, SCHEMA).select("key", "step", time_col)
    history_df = frame(versions, SCHEMA).select(
        "key", time_col, F.col("step").alias("since")
    )
    assert_rows(
        join_as_of(df, history_df, ["key"], "time").select("key", "step", "since"),
        expected,
    )


def test_ties_share_a_rank(frame, series):
    scored = [(key, step, step // 25) for key, step, _ in series]
    expected = [
        (key, step, 1 + sum(k == key and other > score for k, _, other in scored))
        for key, step, score in scored
    ]
    ranked_df = with_rank(frame(scored, SCHEMA), ["key"], "value", "rank")
    assert_rows(ranked_df.select("key", "step", "rank"), expected)


def test_row_numbers_are_consecutive_across_partitions(spark, frame, series):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = with_row_number(frame(series, SCHEMA), ["key", "step"], "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows(numbered_df, [(*row, n) for n, row in enumerate(series, start=1)])


@pytest.mark.parametrize("small_group_rows", [0, 100, 10_000])
def test_quantiles_are_exact(frame, small_group_rows):
    rng = np.random.default_rng(2)
    groups = {
        "one": [4.0],
        "two": [-1e9, 1e-9],
        "repeats": [0.0] * 500 + [7.5] * 500,
        "narrow": (1000 + rng.random(400) / 1000).tolist(),
        "wide": (rng.standard_cauchy(999) * 100).round().tolist(),
    }
    quantiles = {"low": 0.0, "median": 0.5, "p95": 0.95, "high": 1.0}
    counts = [
        (key, v, n)
        for key, values in groups.items()
        for v, n in Counter(values).items()
    ]
    counts_df = frame(counts, "key string, v double, n bigint")
    result_df = compute_quantiles(
        counts_df, ["key"], "v", quantiles, "n", small_group_rows
    )
    probs = list(quantiles.values())
    assert_rows(
        result_df, [(key, *np.quantile(v, probs).tolist()) for key, v in groups.items()]
    )
