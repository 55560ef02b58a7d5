"""Weighted mixing of data sources, where a document may belong to multiple sources.

Documents with the same set of sources form a *pool*. A minimum-cost flow determines how many words
each pool allocates to each source while minimising repetition. A pool's documents are then read in
a seeded order, epoch by epoch, and *cutoffs* in that order mark the end of each source's share.

Documents are ordered by a hash whose leading bits split a pool of any size into even buckets.
Per-bucket word counts identify the bucket containing a cutoff, so only that bucket is sorted. Each
document's copies can then be derived from its pool's cutoffs, so the text is never shuffled.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.llm.corpus import read_documents
from hazegraph.llm.flow import allocate_capped_shares, min_cost_max_flow
from hazegraph.workspace import materialize

# A source-to-weight mapping, or a function from the sorted sources (nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BUCKET_ROWS = 4096
_QUOTA_SCHEMA = "source string, source_size bigint, target double, routed bigint"
_BOUNDARY_SCHEMA = (
    "pool string, turn int, source string, last boolean, epoch bigint, word bigint"
)
_CUTOFF_SCHEMA = "pool string, turn int, source string, epoch bigint, key bigint, fillers array<bigint>"


class MixPlan(NamedTuple):
    """Sampling plan for one corpus.

    `quotas` holds the `source_size`, `target` and `routed` word counts for each `source`.
    """

    quotas: DataFrame
    cuts: DataFrame
    members: DataFrame
    sources: Column
    seed: int

    def selection(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `sources` and `copies` (the source of each copy)."""
        with_cutoffs = self.members.join(self.cuts, "pool", "left")
        copies = F.coalesce(
            F.when(F.col("size") > 0, _sources_per_epoch()), F.array()
        ).alias("copies")
        sources = F.from_json("pool", "array<string>").alias("sources")
        return with_cutoffs.select("doc_id", "size", sources, copies)

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return one row of `docs` per planned copy, with `mix_source` and zero-based `mix_epoch`.

        Existing columns with these names are replaced. Texts with no words are never sampled.
        """
        input_columns = [
            name for name in docs.columns if name not in ("mix_epoch", "mix_source")
        ]
        keyed_docs = docs.filter(F.col("text").rlike(_WORD_PATTERN)).select(
            F.struct(*[docs[f"`{name}`"] for name in input_columns]).alias("row"),
            _pool_key(self.sources),
            _seeded_key(self.seed),
        )
        copies = F.posexplode(_sources_per_epoch()).alias("mix_epoch", "mix_source")
        return keyed_docs.join(self.cuts, "pool").select("row.*", copies)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.5,
    max_passes: float = 2,
    sources: Column | None = None,
    seed: int = 0,
    max_pools: int = 100_000,
) -> MixPlan:
    """Plan a mix of whole documents totalling `budget` times the corpus word count.

    `sources` is an array column of source names and defaults to `array(source)`. Each source's
    target is proportional to its weight and capped at `max_passes` times its size, with the excess
    redistributed. If sources overlap too much to meet every target, `routed` is less than `target`.
    Only per-pool totals are collected to the driver; exceeding `max_pools` raises `ValueError`.

    Null is a valid source, and sources missing from `weights` get zero weight. Documents with no
    words or no sources are skipped. Ordering depends only on `seed`, `doc_id` and text length, so
    reruns are deterministic and duplicate rows are sampled together. An empty corpus produces an
    empty mix.
    """
    spark = docs.sparkSession
    sources = F.array("source") if sources is None else sources
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("bigint")
    members = materialize(
        docs.select(
            "doc_id", word_count.alias("size"), _pool_key(sources), _seeded_key(seed)
        )
    )
    pools = members.groupBy("pool").agg(F.sum("size"), F.count("*")).take(max_pools + 1)
    if len(pools) > max_pools:
        raise ValueError(f"more than {max_pools} combinations of sources")
    pools = sorted(_Pool(*pool) for pool in pools)

    quotas, flow = _allocate_quotas(pools, weights, budget, max_passes)
    return MixPlan(
        F.broadcast(_create_dataframe(spark, quotas, _QUOTA_SCHEMA)),
        F.broadcast(materialize(_compute_cutoffs(members, pools, flow))),
        members,
        sources,
        seed,
    )


def alternating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 3, 1, 2."""
    return list(islice(cycle((3, 1, 2)), len(sources)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    plan = plan_mix(read_documents(spark, data_dir), alternating_weights)
    with_quota = plan.selection().join(
        plan.quotas, F.col("sources")[0].eqNullSafe(F.col("source"))
    )
    sampled_words = (F.col("size") * F.size("copies")).alias("taken")
    return with_quota.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


class _Pool(NamedTuple):
    name: str
    size: int
    rows: int


def _pool_key(sources: Column) -> Column:
    source_names = F.coalesce(sources.cast("array<string>"), F.array())
    return F.to_json(F.array_sort(F.array_distinct(source_names))).alias("pool")


def _seeded_key(seed: int) -> Column:
    """Return a deterministic pseudorandom sort key in [0, 2 ** 62) for each document."""
    hashed = F.xxhash64(F.lit(seed), "doc_id", F.octet_length("text"))
    return F.shiftrightunsigned(hashed, 2).alias("key")


def _create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    empty_df = spark.createDataFrame([], schema)
    if not rows:
        return empty_df
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), empty_df.columns), schema
    )


def _allocate_quotas(
    pools: list[_Pool], weights: Weights, budget: float, max_passes: float
) -> tuple[list[tuple], list[dict[str | None, int]]]:
    """Return the rows of `MixPlan.quotas` and the word count each pool allocates to each source."""
    sources_by_pool = [json.loads(pool.name) for pool in pools]
    sources = sorted(
        set().union(*sources_by_pool), key=lambda name: (name is None, name or "")
    )
    sizes = dict.fromkeys(sources, 0)
    allocated = dict.fromkeys(sources, 0)
    for pool, pool_sources in zip(pools, sources_by_pool):
        for name in pool_sources:
            sizes[name] += pool.size

    source_weights = (
        weights(sources)
        if callable(weights)
        else [weights.get(name, 0) for name in sources]
    )
    if min((budget, max_passes, *source_weights)) < 0:
        raise ValueError("weights, budget and max_passes must not be negative")
    total = Fraction(budget) * sum(pool.size for pool in pools)
    targets = allocate_capped_shares(
        total, source_weights, [Fraction(max_passes) * sizes[name] for name in sources]
    )

    index_by_source = {name: i for i, name in enumerate(sources)}
    flow = min_cost_max_flow(
        [pool.size for pool in pools],
        [
            [index_by_source[name] for name in pool_sources]
            for pool_sources in sources_by_pool
        ],
        [round(target) for target in targets],
        max_passes,
    )
    named_flow = [
        {sources[i]: words for i, words in pool_flow.items() if words}
        for pool_flow in flow
    ]
    for pool_flow in named_flow:
        for name, words in pool_flow.items():
            allocated[name] += words
    quotas = [
        (name, sizes[name], float(target), allocated[name])
        for name, target in zip(sources, targets)
    ]
    return quotas, named_flow


def _compute_cutoffs(
    members: DataFrame, pools: list[_Pool], flow: list[dict]
) -> DataFrame:
    """Return each `pool` and its `cuts` array, with one cutoff per source it allocates words to."""
    spark = members.sparkSession
    shifts = [
        (pool.name, 62 - (pool.rows // _BUCKET_ROWS).bit_length()) for pool in pools
    ]
    boundaries = [
        (pool.name, i, source, i == len(pool_flow) - 1, *divmod(end - 1, pool.size))
        for pool, pool_flow in zip(pools, flow)
        for i, (source, end) in enumerate(
            zip(pool_flow, accumulate(pool_flow.values()))
        )
    ]
    boundaries = _create_dataframe(spark, boundaries, _BOUNDARY_SCHEMA)
    bucketed = members.join(
        F.broadcast(_create_dataframe(spark, shifts, "pool string, shift int")), "pool"
    )
    bucketed = bucketed.withColumn("bucket", F.expr("shiftright(key, shift)"))

    cumulative_words = F.sum("words").over(Window.partitionBy("pool").orderBy("bucket"))
    boundary_buckets = materialize(
        bucketed.groupBy("pool", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", cumulative_words - F.col("words"))
        .join(F.broadcast(boundaries), "pool")
        .withColumn("room", F.col("word") + 1 - F.col("before"))
        .filter(F.col("room").between(1, F.col("words")))
    )
    boundary_members = (
        bucketed.join(F.broadcast(boundary_buckets), ["pool", "bucket"], "left_semi")
        .groupBy("pool", "bucket", "key")
        .sum("size")
        .toDF("pool", "bucket", "key", "size")
    )
    cutoffs = (
        boundary_buckets.groupBy("pool", "bucket")
        .cogroup(boundary_members.groupBy("pool", "bucket"))
        .applyInArrow(_find_bucket_cutoffs, _CUTOFF_SCHEMA)
    )
    cutoff_list = F.collect_list(F.struct("turn", "source", "epoch", "key", "fillers"))
    return cutoffs.groupBy("pool").agg(F.array_sort(cutoff_list).alias("cuts"))


def _find_bucket_cutoffs(boundaries: pa.Table, members: pa.Table) -> pa.Table:
    """Place each cutoff before the first document that would exceed the allocation.

    A pool's last cutoff also gets filler documents to make up the shortfall.
    """
    members = members.sort_by("key")
    keys = members["key"].to_numpy()
    sizes = members["size"].to_numpy()
    cutoff_keys, fillers = [], []
    for capacity, is_last in zip(
        boundaries["room"].to_pylist(), boundaries["last"].to_pylist()
    ):
        cutoff_idx = sizes.cumsum().searchsorted(capacity, "right")
        cutoff_keys.append(keys[cutoff_idx] if cutoff_idx < len(keys) else keys[-1] + 1)
        candidates = list(zip(sizes[cutoff_idx:].tolist(), keys[cutoff_idx:].tolist()))
        fillers.append(
            _select_fillers(capacity - sizes[:cutoff_idx].sum(), candidates)
            if is_last
            else []
        )
    return (
        boundaries.select(["pool", "turn", "source", "epoch"])
        .append_column("key", pa.array(cutoff_keys, pa.int64()))
        .append_column("fillers", pa.array(fillers, pa.list_(pa.int64())))
    )


def _select_fillers(shortfall: int, candidates: list[tuple[int, int]]) -> list[int]:
    """Greedily select (size, key) candidates that fit the shortfall and return their keys.

    The smallest oversized candidate is also selected if it brings the total closer to the target.
    """
    selected_keys, oversized = [], []
    for size, key in candidates:
        if 0 < size <= shortfall:
            selected_keys.append(key)
            shortfall -= size
        elif size:
            oversized.append((size, key))
    if oversized and min(oversized)[0] < 2 * shortfall:
        selected_keys.append(min(oversized)[1])
    return selected_keys


def _sources_per_epoch() -> Column:
    """For each epoch that samples the document, return the source of the first cutoff after it."""
    key, cutoffs = F.col("key"), F.col("cuts")

    def find_later_cutoffs(epoch: Column) -> Column:
        def is_after_document(cutoff: Column) -> Column:
            within_cutoff = (key < cutoff["key"]) | F.array_contains(
                cutoff["fillers"], key
            )
            return (epoch < cutoff["epoch"]) | (
                (epoch == cutoff["epoch"]) & within_cutoff
            )

        return F.filter(cutoffs, is_after_document)

    cutoffs_by_epoch = F.transform(
        F.sequence(F.lit(0), F.element_at(cutoffs, -1)["epoch"]), find_later_cutoffs
    )
    sampled_epochs = F.filter(
        cutoffs_by_epoch, lambda later_cutoffs: F.size(later_cutoffs) > 0
    )
    return F.transform(sampled_epochs, lambda later_cutoffs: later_cutoffs[0]["source"])
