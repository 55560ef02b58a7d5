"""Exact document deduplication using counting quotient filters.

Each partition counts its fingerprints in one filter per shard, so a text adds only one shuffle
entry per partition however many duplicates it has. Filters are merged by shard, and only documents
whose fingerprint occurs more than once are compared byte for byte.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.llm.arrays import changes, find_runs
from hazegraph.llm.corpus import select_id_and_bytes, read_documents, exclude_documents
from hazegraph.llm.quotient_filter import QuotientFilter
from hazegraph.operators.keyed import prepare_join_side
from hazegraph.workspace import materialize

_ROWS_PER_SHARD = 2**20
_DUPLICATES_PER_SALT = 256

EXACT_COPY_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW same AS (PARTITION BY text)
"""


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 48) -> DataFrame:
    """Group documents by ASCII-lowercased text and mark the largest `doc_id` per group as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row. The
    result is exact for any `fingerprint_bits` from 1 to 60; too few bits only cause more collisions
    and unnecessary full-text comparisons.

    Null and empty texts are treated as equal. Rows with the same id and text all count towards
    `group_size` and are kept or dropped together. A row with a null id is kept in its own group.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("fingerprint_bits must be from 1 to 60")
    normalised_text = F.arrow_udf(_lower_ascii, "binary")("text")
    texts = select_id_and_bytes(docs)
    digests = materialize(
        texts.select("doc_id", F.sha2(normalised_text, 256).alias("text_sha256"))
    )

    leading_bits = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    fingerprints = digests.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.shiftright(leading_bits, 60 - fingerprint_bits).alias("fingerprint")
    )
    candidate_ids = (
        fingerprints.join(
            _find_duplicate_fingerprints(fingerprints, fingerprint_bits), "fingerprint"
        )
        .groupBy("doc_id")
        .agg(F.ceil(F.max("count") / _DUPLICATES_PER_SALT).alias("salts"))
    )
    salt = F.pmod(F.xxhash64("doc_id"), "salts").alias("salt")
    candidates = texts.join(prepare_join_side(candidate_ids), "doc_id")
    groups = _group_by_full_text(
        candidates.select("doc_id", salt, normalised_text.alias("text"))
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(groups, ["doc_id", "text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs`, returning the rows that `find_exact_duplicates` marks as kept."""
    return exclude_documents(docs, find_exact_duplicates(docs).filter(~F.col("kept")))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document id and duplicate group size for every document."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def _lower_ascii(texts: pa.Array) -> pa.Array:
    return pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())).view(pa.binary())


def _find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return `fingerprint` and `count` for fingerprints that occur more than once."""
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    shards = max(parallelism, math.ceil(fingerprints.count() / _ROWS_PER_SHARD))
    # Coalesce first: text partitions hold few fingerprints, so sharding them gives tiny filters.
    filters = (
        fingerprints.select("fingerprint")
        .coalesce(shards)
        .mapInArrow(
            partial(_build_filters, bits=bits, shards=shards),
            "shard bigint, filter binary",
        )
    )
    return filters.groupBy("shard").applyInArrow(
        _merge_filters, "fingerprint bigint, count bigint"
    )


def _build_filters(
    batches: Iterable[pa.RecordBatch], bits: int, shards: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = pa.chunked_array(
        [batch[0] for batch in batches], pa.int64()
    ).to_numpy()
    fingerprints = fingerprints[np.argsort(fingerprints % shards)]
    shard_starts, shard_sizes = find_runs(changes(fingerprints % shards))
    filters = [
        QuotientFilter.of(fingerprints[start : start + size], bits).to_bytes()
        for start, size in zip(shard_starts, shard_sizes)
    ]
    yield pa.record_batch(
        {
            "shard": fingerprints[shard_starts] % shards,
            "filter": pa.array(filters, pa.binary()),
        }
    )


def _merge_filters(shard: pa.Table) -> pa.Table:
    filters = [QuotientFilter.from_bytes(data) for data in shard["filter"].to_pylist()]
    fingerprints, counts = QuotientFilter.merged(filters).items()
    return pa.table({"fingerprint": fingerprints, "count": counts}).filter(counts > 1)


def _group_by_full_text(candidates: DataFrame) -> DataFrame:
    """Group candidates by full text and return `doc_id`, `text_sha256`, `keep_id` and `group_size`.

    Pre-aggregates by `salt` to mitigate skew, reducing a hot key to one row per salt.
    """
    salted_groups = materialize(
        candidates.groupBy("text", "salt").agg(
            F.collect_set("doc_id").alias("ids"), F.count("*").alias("rows")
        )
    )
    groups = salted_groups.groupBy("text").agg(
        F.max(F.array_max("ids")).alias("keep_id"), F.sum("rows").alias("group_size")
    )
    return (
        salted_groups.join(materialize(groups), "text")
        .withColumn("text_sha256", F.sha2("text", 256))
        .select(
            F.explode("ids").alias("doc_id"), "text_sha256", "keep_id", "group_size"
        )
    )
