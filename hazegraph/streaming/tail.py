"""Tail station rows from the snapshot topic, starting at a given position."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.operators.decoding import decode_stations
from hazegraph.schemas import RECORD_FIELDS, STATION_RECORD_SCHEMA
from hazegraph.sinks.files import BatchId, append_once, read_appended
from hazegraph.sources.tables import table_path
from hazegraph.sources.topics import FolderTopic, Position, Topic
from hazegraph.streaming.runtime import start_foreach_batch
from hazegraph.workspace import new_folder

SUBSCRIBED_AT = datetime(2024, 3, 12, 6, tzinfo=UTC)


def start_tail(
    topic: Topic,
    output: str,
    start: Position = "latest",
    console_rows: int = 0,
    interval: str | None = None,
) -> StreamingQuery:
    """Consume messages from `start` onward and append their station rows to `output/rows`.

    Up to `console_rows` rows of each batch are also printed, without truncating values.
    """

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        append_once(batch_df, f"{output}/rows", batch_id)
        if console_rows:
            batch_df.orderBy("msg_offset").show(console_rows, truncate=False)

    stations = decode_stations(topic.subscribe(start, output)).select(
        "msg_offset", *RECORD_FIELDS
    )
    return start_foreach_batch(
        stations, output, write_batch, interval, cached=console_rows > 0
    )


def read_tail(spark: SparkSession, output: str) -> DataFrame:
    """Read the station rows written so far."""
    return read_appended(
        spark, f"{output}/rows", f"msg_offset bigint, {STATION_RECORD_SCHEMA}"
    )


@query
def topic_tail(
    spark: SparkSession, data_dir: str, start: Position = SUBSCRIBED_AT
) -> DataFrame:
    """Return the station rows consumed from the snapshot topic from position `start` onward."""
    output = new_folder(spark, "tail")
    topic = FolderTopic(spark, table_path(data_dir, "snapshot_messages"))
    start_tail(topic, output, start).awaitTermination()
    return read_tail(spark, output)
