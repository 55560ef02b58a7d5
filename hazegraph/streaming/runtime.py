"""Shared streaming utilities: triggers, checkpointing and exactly-once batch processing."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hazegraph.operators.keyed import prepare_join_side
from hazegraph.session import LARGE_STATE_SETTINGS, default_settings
from hazegraph.sinks.files import BatchId
from hazegraph.sinks.store import Scope, Store, Transaction
from hazegraph.workspace import persisted

_MAX_PRUNED_DAYS = 1_000


def writer(stream: DataFrame, output: str, interval: str | None) -> DataStreamWriter:
    """Create a stream writer with its own checkpoint location under `output`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.trigger(**trigger).option(
        "checkpointLocation", f"{output}/_progress"
    )


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    handler: Callable[[DataFrame, BatchId], bool | None],
    interval: str | None = None,
    cached: bool = False,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a streaming query that calls `handler` for each micro-batch.

    Set `cached` if the handler uses a batch more than once, so it is read and parsed only once.
    Set `stateful` for streaming aggregations. Each batch then contains the updated groups, and
    the handler returns True if it wrote the batch or False if it skipped it as already processed.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with persisted(batch_df) if cached else nullcontext():
            written = handler(batch_df, BatchId(query_id, batch_number))
        if stateful and not written:
            # Force evaluation: Spark only updates its state store if the batch is computed.
            batch_df.count()

    sink = writer(stream, output, interval).foreachBatch(process_batch)
    if not stateful:
        return sink.start()
    with default_settings(stream.sparkSession, LARGE_STATE_SETTINGS):
        return sink.outputMode("update").start()


def start_store_updates(
    stream: DataFrame,
    output: str,
    update: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
    cached: bool = False,
    stateful: bool = False,
) -> StreamingQuery:
    """Apply `update` to the store under `output` exactly once for each micro-batch."""
    store = Store(stream.sparkSession, output)

    def apply_batch(batch_df: DataFrame, batch_id: BatchId) -> bool:
        return store.apply_once(batch_id, lambda txn: update(txn, batch_df))

    return start_foreach_batch(stream, output, apply_batch, interval, cached, stateful)


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams for a single writer, packing each into a struct column named after it."""
    packed = [
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), packed)


def demultiplex_batch(batch_df: DataFrame) -> dict[str, DataFrame]:
    """Split a micro-batch from `multiplex_streams` into one DataFrame per source stream."""
    return {
        name: batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
        for name in batch_df.columns
    }


def changed_keys_scope(changes: DataFrame, keys: Sequence[str]) -> Scope:
    """Return a scope that selects the stored rows matching `changes` on `keys`.

    If `day` is among the keys and the changes cover few enough days, only those days are scanned.
    """

    @cache
    def get_keys_and_day_filter() -> tuple[DataFrame, Column]:
        changed_keys = prepare_join_side(changes.select(*keys).distinct())
        return changed_keys, (
            _day_partition_filter(changed_keys) if "day" in keys else F.lit(True)
        )

    def filter_to_changed_keys(stored_df: DataFrame) -> DataFrame:
        changed_keys, day_filter = get_keys_and_day_filter()
        return stored_df.filter(day_filter).join(changed_keys, list(keys), "left_semi")

    return filter_to_changed_keys


def _day_partition_filter(df: DataFrame) -> Column:
    # Collect days as integers, since a faulty clock can produce dates outside Python's date range.
    days = (
        df.select(F.unix_date("day")).distinct().limit(_MAX_PRUNED_DAYS + 1).collect()
    )
    if len(days) > _MAX_PRUNED_DAYS:
        return F.lit(True)
    return F.col("day").isin([F.date_from_unix_date(F.lit(day)) for (day,) in days])
