"""Archive each snapshot message as a JSON record of its country, location and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.json_text import KEEP_NULLS
from hazegraph.operators.decoding import decode_stations, to_station_records
from hazegraph.schemas import STATION_RECORD_SCHEMA
from hazegraph.sources.tables import stream_table
from hazegraph.streaming.runtime import writer
from hazegraph.workspace import new_folder

ARCHIVE_INTERVAL = "10 seconds"


def start_archive(
    messages: DataFrame, output: str, interval: str | None = ARCHIVE_INTERVAL
) -> StreamingQuery:
    """Append one record per message to `output/archive`, partitioned by the day it was sent.

    A malformed message produces a record with all three fields null.
    """
    records = to_station_records(decode_stations(messages), "sent_at")
    sink = writer(records, output, interval).partitionBy("day")
    return sink.start(f"{output}/archive", "json", **KEEP_NULLS)


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read all archived station records."""
    return spark.read.json(f"{output}/archive", STATION_RECORD_SCHEMA).drop("day")


@query
def station_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one station record per snapshot message, and read the archive back."""
    output = new_folder(spark, "archive")
    messages = stream_table(spark, data_dir, "snapshot_messages")
    start_archive(messages, output, interval=None).awaitTermination()
    return read_archive(spark, output)
