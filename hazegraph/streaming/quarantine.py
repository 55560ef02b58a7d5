"""Validate the snapshot stream and quarantine invalid messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.geo import has_valid_coordinates
from hazegraph.functions.times import valid_time
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.decoding import decode_snapshots
from hazegraph.operators.keyed import all_not_null
from hazegraph.schemas import MESSAGE_SCHEMA, STATION_KEY
from hazegraph.sinks.files import BatchId, append_once, read_appended
from hazegraph.sources.tables import stream_table
from hazegraph.streaming.runtime import start_foreach_batch
from hazegraph.workspace import new_folder


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add a `reason` column with the first failed validation check, or null for valid messages."""
    reason = (
        F.when(_payload_size() == 0, "empty_payload")
        .when(~F.col("well_formed"), "malformed")
        .when(~all_not_null(*STATION_KEY), "no_station")
        .when(F.col("city").isNull(), "no_city")
        .when(~has_valid_coordinates(), "bad_coordinates")
        .when(
            F.coalesce(F.array_size("measurements"), F.lit(0)) == 0, "no_measurements"
        )
        .when(~F.forall("measurements", _is_complete), "bad_measurement")
    )
    return decode_snapshots(messages).select(*messages.columns, reason.alias("reason"))


def _payload_size() -> Column:
    return F.coalesce(F.octet_length("payload"), F.lit(0))


def _is_complete(measurement: Column) -> Column:
    return (
        measurement["parameter"].isNotNull()
        & measurement["unit"].isNotNull()
        & is_finite_non_negative(measurement["value"])
        & valid_time(measurement["lastUpdated"]).isNotNull()
    )


def start_quarantine(
    messages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Route each message to `output/quarantine` or `output/accepted` with its payload unchanged.

    The accepted directory can itself be subscribed to as a topic.
    """

    def route_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        is_invalid = F.col("reason").isNotNull()
        append_once(batch_df.filter(is_invalid), f"{output}/quarantine", batch_id)
        append_once(
            batch_df.filter(~is_invalid).drop("reason"), f"{output}/accepted", batch_id
        )

    return start_foreach_batch(
        with_rejection_reason(messages), output, route_batch, interval, cached=True
    )


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the quarantined messages with their rejection `reason` and payload size."""
    invalid_df = read_appended(
        spark, f"{output}/quarantine", f"{MESSAGE_SCHEMA}, reason string"
    )
    return invalid_df.withColumn("n_bytes", _payload_size())


def read_accepted(spark: SparkSession, output: str) -> DataFrame:
    """Read the messages that passed validation."""
    return read_appended(spark, f"{output}/accepted", MESSAGE_SCHEMA)


@query
def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshot stream and return each invalid message's offset, size and reason."""
    output = new_folder(spark, "quarantine")
    start_quarantine(
        stream_table(spark, data_dir, "snapshot_messages"), output
    ).awaitTermination()
    return read_quarantine(spark, output).select("msg_offset", "n_bytes", "reason")
