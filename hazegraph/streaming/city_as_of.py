"""Enrich each snapshot with its city's gazetteer record using an as-of join on `sent_at`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.operators.decoding import decode_cities, decode_stations
from hazegraph.operators.keyed import all_not_null, last_per_key, join_lookup
from hazegraph.operators.ordered import join_as_of
from hazegraph.schemas import FEED_CITY_KEY
from hazegraph.sinks.store import Scope, Store, Table, Transaction
from hazegraph.sources.tables import stream_topics
from hazegraph.streaming.runtime import (
    multiplex_streams,
    start_store_updates,
    changed_keys_scope,
    demultiplex_batch,
)
from hazegraph.workspace import new_folder

_keep_latest_version = partial(last_per_key, order=("city_offset",))

_CITY_RECORD_SCHEMA = "city_offset bigint, city_id string, population double"
_VERSIONS_TABLE = Table(
    "city_versions",
    (*FEED_CITY_KEY, "sent_at"),
    f"country string, city string, sent_at timestamp, {_CITY_RECORD_SCHEMA}",
    combine=_keep_latest_version,
)
_ENRICHED_TABLE = Table(
    "enriched",
    ("msg_offset",),
    f"msg_offset bigint, sent_at timestamp, country string, city string, {_CITY_RECORD_SCHEMA}",
    cluster_by=("sent_at",),
)


def start_city_as_of(
    snapshot_messages: DataFrame,
    city_messages: DataFrame,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Store each snapshot with its as-of match, and update it if a closer match arrives late."""
    snapshots = decode_stations(snapshot_messages).select(
        "msg_offset", "sent_at", *FEED_CITY_KEY
    )
    versions = decode_cities(city_messages).select(
        F.col("iso2").alias("country"),
        "city",
        "sent_at",
        F.col("msg_offset").alias("city_offset"),
        F.col("id").alias("city_id"),
        "population",
    )
    multiplexed = multiplex_streams(
        snapshots=snapshots, versions=versions.filter(all_not_null(*FEED_CITY_KEY))
    )
    return start_store_updates(multiplexed, output, _enrich, interval, cached=True)


def _enrich(txn: Transaction, batch_df: DataFrame) -> None:
    snapshots, versions = demultiplex_batch(batch_df).values()
    new_versions = txn.upsert(
        _VERSIONS_TABLE, _keep_latest_version(versions, _VERSIONS_TABLE.keys)
    )
    outdated = txn.read(
        _ENRICHED_TABLE, _affected_snapshots_scope(new_versions)
    ).select(*snapshots.columns)
    pending = snapshots.union(outdated)
    stored_versions = txn.read(
        _VERSIONS_TABLE, changed_keys_scope(pending, FEED_CITY_KEY)
    )
    txn.upsert(
        _ENRICHED_TABLE, join_as_of(pending, stored_versions, FEED_CITY_KEY, "sent_at")
    )


def _affected_snapshots_scope(versions: DataFrame) -> Scope:
    """Return a scope selecting stored snapshots sent at or after a new version of their city."""

    def scope(stored: DataFrame) -> DataFrame:
        city_cutoffs = versions.groupBy(*FEED_CITY_KEY).agg(
            F.min("sent_at").alias("since")
        )
        earliest_micros = city_cutoffs.agg(F.unix_micros(F.min("since"))).first()[0]
        recent = stored.filter(
            F.col("sent_at") >= F.timestamp_micros(F.lit(earliest_micros).cast("long"))
        )
        matched = join_lookup(recent, city_cutoffs, FEED_CITY_KEY, "inner")
        return matched.filter(F.col("sent_at") >= F.col("since")).drop("since")

    return scope


def read_city_as_of(spark: SparkSession, output: str) -> DataFrame:
    """Read all processed snapshot messages with their current as-of match."""
    return Store(spark, output).read(_ENRICHED_TABLE).drop("sent_at")


@query
def stream_city_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot message to its city's gazetteer record as of the time it was sent."""
    output = new_folder(spark, "city-as-of")
    start_city_as_of(*stream_topics(spark, data_dir), output).awaitTermination()
    return read_city_as_of(spark, output)
