"""Queries that run the graph jobs over the raw topics and return a view of the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.operators import graph
from hazegraph.operators.decoding import (
    decode_cities,
    decode_snapshots,
    decode_stations,
)
from hazegraph.operators.graph import BY_CITY, BY_STATION, Graph, NodeKeys
from hazegraph.operators.keyed import join_lookup
from hazegraph.sinks.store import Store, Transaction
from hazegraph.sources.tables import read_history, stream_table, stream_topics
from hazegraph.streaming.graph import StoredGraph, graph_tables
from hazegraph.streaming.runtime import start_store_updates
from hazegraph.workspace import new_folder


@query
def graph_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics into the archive and graph, and return measurements linked to a city."""
    measurements = (
        _ingest_both_topics(spark, data_dir, BY_CITY)
        .measurements_with_city()
        .filter("linked")
    )
    return measurements.select(
        "city", "iso2", "population", "parameter", "last_updated", "value", "unit"
    )


@query
def station_graph_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics with one node per station, and return all measurements with their city."""
    measurements = _ingest_both_topics(
        spark, data_dir, BY_STATION
    ).measurements_with_city()
    return measurements.select(
        *BY_STATION.measurement, "value", "unit", "city", "linked", "population"
    )


@query
def represents_edges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the edges from station cities to gazetteer cities as either side changes."""
    stations = (
        _ingest_both_topics(spark, data_dir, BY_CITY)
        .stations_with_city()
        .filter("linked")
    )
    return stations.select("city", "location", "iso2", "country_name", "population")


@query
def measurement_edges_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the edges from measurements to their station city as snapshots arrive."""
    stored_graph = StoredGraph(spark, new_folder(spark, "graph"))
    stored_graph.start(
        stream_table(spark, data_dir, "snapshot_messages")
    ).awaitTermination()
    tables = stored_graph.read()
    edges_with_station = join_lookup(
        tables.is_measurement_of, tables.stations, BY_CITY.station, "inner"
    )
    return edges_with_station.select(*BY_CITY.measurement, "country", "location")


@query
def graph_backfill_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill from history, merge in the snapshot topic, and return each measurement's origin."""
    stored_graph = StoredGraph(spark, new_folder(spark, "graph"))
    stored_graph.backfill(read_history(spark, data_dir))
    stored_graph.start(
        stream_table(spark, data_dir, "snapshot_messages")
    ).awaitTermination()
    origin = graph.measurement_origin().alias("origin")
    return stored_graph.read().measurements.select(
        *BY_CITY.measurement, "value", "unit", origin
    )


def start_node_upserts(
    messages: DataFrame, label: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the nodes of a single label from their topic into the store at `output`."""
    decode, build_nodes = {
        graph.STATION_LABEL: (decode_stations, graph.station_nodes),
        graph.MEASUREMENT_LABEL: (decode_snapshots, graph.measurement_nodes),
        graph.CITY_LABEL: (decode_cities, graph.city_nodes),
    }[label]
    table = graph_tables(BY_CITY)[label]
    stream = (
        decode(messages)
        if label == graph.CITY_LABEL
        else graph.from_topic(decode(messages))
    )

    def upsert_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(table, build_nodes(batch_df))

    return start_store_updates(stream, output, upsert_batch, interval)


def read_nodes(spark: SparkSession, label: str, output: str) -> DataFrame:
    """Read the nodes written by `start_node_upserts`."""
    return Store(spark, output).read(graph_tables(BY_CITY)[label])


@query
def station_city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one node per city in the snapshot stream, with properties from its latest message."""
    nodes = _upsert_nodes(
        stream_table(spark, data_dir, "snapshot_messages"), graph.STATION_LABEL
    )
    return nodes.select(*graph.STATION_FIELDS)


@query
def measurement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one node per parameter, city and update time, applying corrections and late arrivals."""
    messages = stream_table(spark, data_dir, "snapshot_messages")
    nodes = _upsert_nodes(messages, graph.MEASUREMENT_LABEL)
    return nodes.select(*BY_CITY.measurement, "value", "unit")


@query
def city_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one node per city name from the repeatedly published gazetteer."""
    nodes = _upsert_nodes(
        stream_table(spark, data_dir, "city_messages"), graph.CITY_LABEL
    )
    return nodes.select(*graph.CITY_FIELDS)


def _ingest_both_topics(spark: SparkSession, data_dir: str, keys: NodeKeys) -> Graph:
    stored_graph = StoredGraph(spark, new_folder(spark, "graph"), keys)
    stored_graph.start(*stream_topics(spark, data_dir)).awaitTermination()
    return stored_graph.read()


def _upsert_nodes(messages: DataFrame, label: str) -> DataFrame:
    output = new_folder(messages.sparkSession, "nodes")
    start_node_upserts(messages, label, output).awaitTermination()
    return read_nodes(messages.sparkSession, label, output)
