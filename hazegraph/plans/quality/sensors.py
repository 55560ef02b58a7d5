"""Detect revised measurements and stuck sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import utc_day
from hazegraph.operators.keyed import last_per_key
from hazegraph.operators.ordered import arrival_block, find_consecutive_runs
from hazegraph.operators.readings import (
    repartition_by_station_day,
    readings,
    timed_measurements,
)
from hazegraph.schemas import READING_KEY, SERIES_KEY
from hazegraph.sources.tables import read_history

MIN_STUCK_READINGS = 12


def find_revised_measurements(history: DataFrame) -> DataFrame:
    """Return the measurements whose value changes between snapshots.

    Revisions are rare, so the data is first filtered to measurements with more than one distinct
    value, and only those records are sorted by arrival. All steps share one shuffle.
    """
    value = F.col("value")
    keys = ["measured_at", *SERIES_KEY, "day"]
    columns = [*READING_KEY, "snapshot_id", "position", "received_at", value]
    measurements = repartition_by_station_day(
        timed_measurements(history, SERIES_KEY).select(*columns)
    )
    key_window = Window.partitionBy(*keys)
    is_partly_null = (
        F.count(value).over(key_window).between(1, F.count("*").over(key_window) - 1)
    )
    has_multiple_values = (
        F.min(value).over(key_window) != F.max(value).over(key_window)
    ) | is_partly_null

    candidates = (
        measurements.withColumn("varies", has_multiple_values)
        .filter("varies")
        .drop("varies")
    )
    latest_per_snapshot = last_per_key(candidates, [*keys, "snapshot_id"], ["position"])
    arrival_order = F.struct("snapshot_id", "received_at")
    return (
        find_consecutive_runs(
            latest_per_snapshot,
            keys,
            arrival_block("snapshot_id"),
            arrival_order,
            value,
        )
        .groupBy(*READING_KEY, "day")
        .agg(
            F.sum("length").alias("n_copies"),
            (F.count("*") - 1).alias("n_changes"),
            F.min_by(value, "first.snapshot_id").alias("first_value"),
            F.max_by(value, "first.snapshot_id").alias("last_value"),
            F.max_by("first.received_at", "first.snapshot_id").alias("changed_at"),
        )
        .filter(F.col("n_changes") > 0)
        .drop("day")
        .withColumn(
            "withdrawn", F.col("last_value").isNull() | (F.col("last_value") < 0)
        )
    )


@query
def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements whose value was changed or withdrawn by a later poll."""
    return find_revised_measurements(read_history(spark, data_dir))


def find_stuck_runs(
    history: DataFrame, min_readings: int = MIN_STUCK_READINGS
) -> DataFrame:
    """Return each sensor's runs of at least `min_readings` consecutive identical values."""
    measured_at = F.col("measured_at")
    runs = find_consecutive_runs(
        readings(history),
        SERIES_KEY,
        utc_day(measured_at),
        measured_at,
        F.col("value"),
        min_readings,
    )
    return runs.select(
        *SERIES_KEY,
        F.col("first").alias("first_at"),
        F.col("last").alias("last_at"),
        F.col("length").alias("n_readings"),
        "value",
    )


@query
def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that keep reporting the same value with new timestamps."""
    return find_stuck_runs(read_history(spark, data_dir))
