"""Reliability and latency metrics for the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.json_text import decode_object
from hazegraph.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between
from hazegraph.operators.decoding import explode_responses
from hazegraph.operators.keyed import drop_sparse_duplicates, with_column_evaluated_once
from hazegraph.operators.quantiles import compute_quantiles
from hazegraph.operators.readings import repartition_by_station_day, timed_measurements
from hazegraph.schemas import READING_KEY, SERIES_KEY, STATION_KEY
from hazegraph.session import LARGE_ROW_SETTINGS, default_settings
from hazegraph.sources.tables import read_history, read_table, spread
from hazegraph.workspace import materialize

SLOT_SECONDS = 30 * 60


def slot_health(responses: DataFrame) -> DataFrame:
    """Count requests by outcome, snapshots and distinct stations for each polling slot."""
    slot_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("fetched_at") / SLOT_SECONDS) * SLOT_SECONDS
    )
    exploded = explode_responses(responses).withColumn("slot_start", slot_start)
    station = decode_object(F.col("message"), "country string, location string")
    problem = F.col("problem")
    position = F.col("position")
    return (
        with_column_evaluated_once(exploded, "station", station)
        .groupBy("slot_start")
        .agg(
            F.count_if(position.isNull() | (position == 0)).alias("n_requests"),
            F.count_if(problem == "failed").alias("n_failed"),
            F.count_if(problem == "unreadable").alias("n_unreadable"),
            F.count_if(problem.isNull() & position.isNull()).alias("n_empty"),
            F.count(position).alias("n_snapshots"),
            F.count_distinct("station.country", "station.location").alias("n_stations"),
        )
    )


@query
def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API request outcomes and delivered data volume per half hour."""
    with default_settings(spark, LARGE_ROW_SETTINGS):
        return materialize(
            slot_health(spread(read_table(spark, data_dir, "api_responses")))
        )


def delivery_delay(history: DataFrame) -> DataFrame:
    """Compute delivery counts and the delay from event time to first arrival, per country."""
    snapshots = history.select(
        "snapshot_id", "received_at", *STATION_KEY, "measurements"
    )
    measurements = timed_measurements(
        drop_sparse_duplicates(snapshots, "snapshot_id"), SERIES_KEY
    )
    delay = micros_between("measured_at", F.min("received_at")) / MICROS_PER_SECOND
    delay_counts = materialize(
        repartition_by_station_day(measurements.select(*READING_KEY, "received_at"))
        .groupBy(*READING_KEY, "day")
        .agg(delay.alias("delay"), F.count("*").alias("n_copies"))
        .groupBy("country", "delay")
        .agg(F.count("*").alias("n"), F.sum("n_copies").alias("n_copies"))
    )
    totals = delay_counts.groupBy("country").agg(
        F.sum("n").alias("n_measurements"),
        F.sum("n_copies").alias("n_copies"),
        F.sum(F.col("n") * (F.col("delay") < 0).cast("int")).alias("n_future"),
        F.sum(F.col("n") * (F.col("delay") > SECONDS_PER_DAY).cast("int")).alias(
            "n_over_day"
        ),
    )
    fractions = {"median_seconds": 0.5, "p95_seconds": 0.95}
    return totals.join(
        compute_quantiles(delay_counts, ["country"], "delay", fractions, weight="n"),
        "country",
    )


@query
def feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's delivery latency and how often its measurements are resent."""
    return delivery_delay(read_history(spark, data_dir))
