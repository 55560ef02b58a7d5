"""Corpus readers and helpers that pass text to Python tasks in bounded-size batches.

Operators read only the columns they need and return new tables keyed by `doc_id`, so extra input
columns never cause name collisions. Null text is treated as empty. Task memory scales with the
longest single text, not with the partition size.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.llm.arrays import changes, find_runs
from hazegraph.operators.keyed import join_lookup
from hazegraph.sources.tables import spread, table_path

# Sized so that working arrays, at eight bytes per byte of text, fit in the CPU cache.
SLICE_BYTES = 2**17

Model = TypeVar("Model")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw corpus table: `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use all cores."""
    return spread(read_corpus_table(spark, data_dir, "documents"))


def text_bytes() -> Column:
    """Cast `text` to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes())


def in_fold(fold: int, num_folds: int) -> Column:
    """Test if the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false for nulls."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def exclude_documents(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` with `rejected_docs` on `doc_id`, preserving the columns of `docs`."""
    filtered_docs = join_lookup(
        docs, rejected_docs.select("doc_id"), ["doc_id"], "left_anti"
    )
    return filtered_docs.select(docs["*"])


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a bounded-size model with its code and return a loader for tasks to call."""
    broadcast_model = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(broadcast_model.value)


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices holding roughly `slice_bytes` bytes of `text`."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, num_rows in zip(*find_runs(changes(end_offsets // slice_bytes))):
            yield batch.slice(start, num_rows)


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the byte length of each text."""
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    return data, pc.binary_length(texts).to_numpy().astype(np.int64)
