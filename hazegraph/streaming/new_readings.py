"""Deduplicate measurements that repeat across polls, emitting each one once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.operators.decoding import decode_snapshots
from hazegraph.operators.keyed import first_per_key
from hazegraph.operators.readings import timed_measurements
from hazegraph.schemas import READING_KEY, SERIES_KEY
from hazegraph.sinks.files import append_once, read_appended
from hazegraph.streaming.backlog import stream_table_in_order
from hazegraph.streaming.runtime import start_foreach_batch
from hazegraph.workspace import new_folder

_NEW_READING_SCHEMA = """
    country string, location string, parameter string, unit string, measured_at timestamp,
    msg_offset bigint, city string, value double
"""


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Emit the first row per key in the micro-batch where the key first appears (stateful).

    `dropDuplicates` would keep an arbitrary row from that batch. This aggregation keeps the first
    by `order`, and treats a key as new when all its rows have the same batch timestamp.

    State is kept on disk indefinitely, because a watermark would drop late first occurrences.
    """
    with_batch_time = stream.withColumn("_first_batch", F.current_timestamp())
    first_rows = first_per_key(
        with_batch_time,
        keys,
        order,
        _first_batch=F.min("_first_batch"),
        _last_batch=F.max("_first_batch"),
    )
    return first_rows.filter(F.col("_first_batch") == F.col("_last_batch")).select(
        *stream.columns
    )


def start_new_readings(
    messages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each measurement to `output/rows`.

    Batches must arrive in offset order.
    """
    arrival_order = ("msg_offset", "position")
    readings = timed_measurements(decode_snapshots(messages), SERIES_KEY)
    deduplicated = deduplicate_stream(
        readings.select(*READING_KEY, *arrival_order, "city", "value"),
        READING_KEY,
        arrival_order,
    )
    return start_foreach_batch(
        deduplicated.drop("position"),
        output,
        lambda batch_df, batch_id: append_once(batch_df, f"{output}/rows", batch_id),
        interval,
        stateful=True,
    )


def read_new_readings(spark: SparkSession, output: str) -> DataFrame:
    """Read all deduplicated measurements written so far."""
    return read_appended(spark, f"{output}/rows", _NEW_READING_SCHEMA)


@query
def stream_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshot stream's measurements, keeping the first occurrence of each."""
    output = new_folder(spark, "new-readings")
    messages = stream_table_in_order(spark, data_dir, "snapshot_messages", output)
    start_new_readings(messages, output).awaitTermination()
    return read_new_readings(spark, output)
