"""Ingest snapshots using the reverse-geocoded city instead of the feed's city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.responses import address_of, literal_place_name
from hazegraph.operators.decoding import decode_stations
from hazegraph.operators.keyed import (
    all_not_null,
    join_lookup,
    with_column_evaluated_once,
)
from hazegraph.schemas import COORDINATE_KEY, STATION_KEY
from hazegraph.sinks.files import BatchId, append_once, read_appended
from hazegraph.sources.answers import AnswerStore
from hazegraph.sources.geocoders import Geocoder, RecordedGeocoder
from hazegraph.sources.tables import read_table, stream_table
from hazegraph.streaming.runtime import start_foreach_batch
from hazegraph.workspace import new_folder

_GEOCODED_SCHEMA = (
    "msg_offset bigint, country string, location string, feed_city string, city string"
)


def start_geocoding(
    messages: DataFrame, geocoder: Geocoder, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each message's station with its geocoded `city` to `output/rows`.

    Responses are cached under `output/answers`, and each unresolved coordinate pair is requested
    once per batch. A failed lookup leaves `city` null only for rows with those coordinates.
    """
    cached_geocoder = AnswerStore(messages.sparkSession, f"{output}/answers", geocoder)

    def enrich_batch(snapshots: DataFrame, batch_id: BatchId) -> None:
        latest_responses = cached_geocoder(
            snapshots.filter(all_not_null(*COORDINATE_KEY))
            .select(*COORDINATE_KEY)
            .distinct()
        )
        city = literal_place_name(F.col("content_type"), F.col("address")).alias("city")
        city_lookup = with_column_evaluated_once(
            latest_responses, "address", address_of(F.col("body"))
        ).select(*COORDINATE_KEY, city)
        append_once(
            join_lookup(snapshots, city_lookup, COORDINATE_KEY).drop(*COORDINATE_KEY),
            f"{output}/rows",
            batch_id,
        )

    feed_city = F.col("city").alias("feed_city")
    stream = decode_stations(messages).select(
        "msg_offset", *STATION_KEY, feed_city, *COORDINATE_KEY
    )
    return start_foreach_batch(stream, output, enrich_batch, interval, cached=True)


def read_geocoded(spark: SparkSession, output: str) -> DataFrame:
    """Read all processed messages, with both the feed's city and the geocoded city."""
    return read_appended(spark, f"{output}/rows", _GEOCODED_SCHEMA)


@query
def snapshot_geocode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode each snapshot message to a city using recorded geocoder responses."""
    output = new_folder(spark, "geocoded")
    geocoder = RecordedGeocoder(read_table(spark, data_dir, "geocoder_responses"))
    messages = stream_table(spark, data_dir, "snapshot_messages")
    start_geocoding(messages, geocoder, output).awaitTermination()
    return read_geocoded(spark, output)
