"""Decode the snapshot and city topics into flat tables, and re-encode the history as messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.json_text import KEEP_NULLS
from hazegraph.functions.values import finite_or_null
from hazegraph.operators.decoding import (
    describe_messages,
    measurement_count,
    explode_measurements,
)
from hazegraph.operators.keyed import drop_sparse_duplicates
from hazegraph.schemas import COORDINATE_KEY
from hazegraph.sinks.files import BatchId
from hazegraph.sources.tables import read_cities, read_snapshots, read_table, spread
from hazegraph.sources.topics import FolderTopic, Topic
from hazegraph.workspace import new_folder


@query
def snapshot_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the station fields of each snapshot message; all are null if it is malformed."""
    snapshots = read_snapshots(spark, data_dir)
    return snapshots.select(
        "msg_offset",
        "location",
        "country",
        "city",
        *COORDINATE_KEY,
        measurement_count()
    )


@query
def measurement_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode snapshot messages into measurements, without validation or deduplication."""
    return explode_measurements(read_snapshots(spark, data_dir)).select(
        "msg_offset", "position", "city", "last_updated", "parameter", "value", "unit"
    )


@query
def city_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each city message, accepting either spelling of the field names."""
    return read_cities(spark, data_dir).drop("sent_at")


def encode_snapshot() -> Column:
    """Serialize a nested snapshot as one round-trippable JSON line; non-finite numbers become null."""

    def nullify_non_finite(record: Column, *field_names: str) -> Column:
        for name in field_names:
            record = record.withField(name, finite_or_null(record[name]))
        return record

    snapshot = F.struct(
        "city",
        nullify_non_finite(F.col("coordinates"), *COORDINATE_KEY).alias("coordinates"),
        "country",
        "location",
        F.transform("measurements", lambda m: nullify_non_finite(m, "value")).alias(
            "measurements"
        ),
    )
    return F.to_json(snapshot, KEEP_NULLS)


def publish_history(station_snapshots: DataFrame, topic: Topic) -> None:
    """Deduplicate the landed snapshots and publish them in `snapshot_id` order."""
    messages = drop_sparse_duplicates(station_snapshots, "snapshot_id").select(
        "snapshot_id",
        F.col("snapshot_id").alias("sequence"),
        encode_snapshot().alias("message"),
    )
    topic.publish(messages, BatchId.one_off())


@query
def snapshot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed history as JSON messages, then read back and decode the topic."""
    topic = FolderTopic(spark, new_folder(spark, "history-topic"))
    publish_history(spread(read_table(spark, data_dir, "station_snapshots")), topic)
    columns = ("snapshot_id", "message", "city", "country", "location", *COORDINATE_KEY)
    return describe_messages(topic.read("snapshot_id bigint"), *columns)
