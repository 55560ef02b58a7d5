"""Audits of a graph keyed by city name: key collisions, unlinked stations and stale edges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour
from hazegraph.operators import graph
from hazegraph.operators.decoding import explode_measurements
from hazegraph.operators.graph import BY_CITY
from hazegraph.operators.keyed import all_not_null
from hazegraph.operators.ordered import with_running_aggregates
from hazegraph.schemas import FEED_CITY_KEY, RECORD_FIELDS, STATION_KEY
from hazegraph.sources.tables import read_cities, read_snapshots, read_stations
from hazegraph.workspace import materialize


def find_key_collisions(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Find node keys shared by multiple stations or multiple gazetteer ids."""
    valid_snapshots = snapshots.filter(all_not_null(*RECORD_FIELDS))
    # Prepend a null element for the station node so that one pass handles both node labels.
    station_placeholder = F.array(
        F.lit(None).cast(valid_snapshots.schema["measurements"].dataType.elementType)
    )
    node_entries = F.concat(station_placeholder, F.coalesce("measurements", F.array()))
    is_station = F.col("position") == 0
    label = F.when(is_station, graph.STATION_LABEL).otherwise(graph.MEASUREMENT_LABEL)
    feed_writes = (
        explode_measurements(valid_snapshots.withColumn("measurements", node_entries))
        .filter(is_station | all_not_null(*BY_CITY.measurement))
        .withColumn("label", label)
    )
    valid_cities = cities.filter(all_not_null("city", "id"))
    city_writes = valid_cities.withColumn("label", F.lit(graph.CITY_LABEL))
    return _find_colliding_keys(
        feed_writes, ["city", "parameter", "last_updated"], STATION_KEY
    ).unionByName(
        _find_colliding_keys(city_writes, ["city"], ["id"]), allowMissingColumns=True
    )


def _find_colliding_keys(
    writes: DataFrame, node_key: Sequence[str], entity_key: Sequence[str]
) -> DataFrame:
    return (
        writes.groupBy("label", *node_key)
        .agg(
            F.count_distinct(*entity_key).alias("n_owners"),
            F.count("*").alias("n_writes"),
        )
        .filter(F.col("n_owners") > 1)
    )


@query
def node_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the coarse node keys that merge distinct stations or cities into one node."""
    return find_key_collisions(
        read_snapshots(spark, data_dir), read_cities(spark, data_dir)
    )


def find_unlinked_stations(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Find station nodes without a REPRESENTS edge, with a measurement count and `reason` for each.

    `reason` is `unknown_name`, `country_differs`, or `shadowed` if the matching city was
    overwritten by another with the same name.
    """
    records = materialize(graph.from_topic(snapshots))
    city_country_offsets = materialize(
        cities.filter(all_not_null("city"))
        .groupBy("city", F.col("iso2").alias("country"))
        .agg(F.max("msg_offset").alias("matching_offset"))
    )
    city_offsets = city_country_offsets.groupBy("city").agg(
        F.max("matching_offset").alias("last_offset")
    )
    reason = (
        F.when(F.col("last_offset").isNull(), "unknown_name")
        .when(F.col("matching_offset").isNull(), "country_differs")
        .when(F.col("matching_offset") < F.col("last_offset"), "shadowed")
    )
    unlinked = (
        graph.station_nodes(records)
        .join(city_offsets, "city", "left")
        .join(city_country_offsets, list(FEED_CITY_KEY), "left")
        .select("city", "country", reason.alias("reason"))
        .filter(all_not_null("reason"))
    )
    edges = graph.measurement_edges(graph.measurement_nodes(records))
    with_counts = graph.with_measurement_count(unlinked, edges)
    return with_counts.select("city", "country", "n_measurements", "reason")


@query
def unlinked_station_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station cities with no gazetteer match, with the reason and measurement count."""
    return find_unlinked_stations(
        read_snapshots(spark, data_dir), read_cities(spark, data_dir)
    )


def edge_history(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Replay both topics by `sent_at` to find when each city first matched and if it still does.

    City messages sort first on timestamp ties. While one topic's messages for a timestamp are
    processed, the other topic's state is constant, so they can be deduplicated by country code
    before sorting.
    """

    def to_change_events(
        messages: DataFrame, code_col: str, is_snapshot: bool
    ) -> DataFrame:
        snapshot_flag = F.lit(is_snapshot).alias("is_snapshot")
        return (
            messages.filter(all_not_null("city"))
            .groupBy("city", "sent_at", snapshot_flag, F.col(code_col).alias("code"))
            .agg(F.max("msg_offset").alias("msg_offset"))
        )

    events = materialize(
        to_change_events(snapshots, "country", True).union(
            to_change_events(cities, "iso2", False)
        )
    )
    code_update = F.struct("sent_at", "msg_offset", "code")
    country = F.when(F.col("is_snapshot"), code_update)
    iso2 = F.when(~F.col("is_snapshot"), code_update)
    states = with_running_aggregates(
        events,
        ["city"],
        epoch_hour("sent_at"),
        ["sent_at", "is_snapshot", "msg_offset"],
        country_before=(F.max, country),
        iso2_before=(F.max, iso2),
    )
    current_country = F.coalesce(country, "country_before")
    current_iso2 = F.coalesce(iso2, "iso2_before")
    codes_match = current_country["code"] == current_iso2["code"]
    latest_codes_match = F.max(country)["code"] == F.max(iso2)["code"]
    return (
        states.groupBy("city")
        .agg(
            F.min(F.when(codes_match, F.col("sent_at"))).alias("linked_at"),
            (~latest_codes_match.eqNullSafe(True)).alias("stale"),
        )
        .filter(all_not_null("linked_at"))
    )


@query
def represents_edges_ever(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every REPRESENTS edge an append-only graph would contain, flagging stale edges."""
    return edge_history(read_stations(spark, data_dir), read_cities(spark, data_dir))
