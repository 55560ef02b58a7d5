"""Compute mean PM2.5 per city over sliding 24-hour windows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.times import MICROS_PER_HOUR, micros_between
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.keyed import all_not_null
from hazegraph.operators.readings import mass_measurements
from hazegraph.schemas import FEED_CITY_KEY, MEASUREMENT_SCHEMA, STATION_KEY
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.streaming.backlog import stream_table_in_order
from hazegraph.streaming.new_readings import deduplicate_stream
from hazegraph.streaming.runtime import start_store_updates
from hazegraph.workspace import new_folder

WINDOW, SLIDE = "24 hours", "6 hours"
MAX_AGE_HOURS = 24

_INPUT_SCHEMA = f"""
    snapshot_id bigint, received_at timestamp, city string, country string, location string,
    measurements array<struct<{MEASUREMENT_SCHEMA}>>
"""


def _add_up(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("sum_pm25").alias("sum_pm25"),
        F.max("max_pm25").alias("max_pm25"),
    )


# Each batch writes partial aggregates per window without reading the stored rows.
_WINDOWS_TABLE = Table(
    "windows",
    (*FEED_CITY_KEY, "window_start"),
    """country string, city string, window_start timestamp,
    n_readings bigint, sum_pm25 double, max_pm25 double""",
    combine=_add_up,
    cluster_by=("window_start",),
)


def start_rolling_day(
    history: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate the first on-time arrival of each PM2.5 measurement into event-time windows.

    `history` streams ingested snapshots in `snapshot_id` order.
    """
    keys = (*STATION_KEY, "measured_at")
    arrival_order = ("snapshot_id", "position")
    age = micros_between("measured_at", "received_at")
    is_on_time = age.between(0, MAX_AGE_HOURS * MICROS_PER_HOUR)
    valid_df = (
        mass_measurements(history, ["pm25"])
        .filter(
            all_not_null("city") & is_finite_non_negative(F.col("value")) & is_on_time
        )
        .select(*keys, *arrival_order, "city", "value")
    )
    deduplicated_df = deduplicate_stream(valid_df, keys, arrival_order)
    return start_store_updates(
        deduplicated_df, output, _add_to_windows, interval, stateful=True
    )


def _add_to_windows(txn: Transaction, readings: DataFrame) -> None:
    windowed_df = readings.select(
        *FEED_CITY_KEY,
        F.window("measured_at", WINDOW, SLIDE)["start"].alias("window_start"),
        F.lit(1).alias("n_readings"),
        F.col("value").alias("sum_pm25"),
        F.col("value").alias("max_pm25"),
    )
    txn.upsert(_WINDOWS_TABLE, _add_up(windowed_df, _WINDOWS_TABLE.keys))


def read_rolling_day(spark: SparkSession, output: str) -> DataFrame:
    """Read the current aggregates for all windows, including those that are still open."""
    mean = (F.col("sum_pm25") / F.col("n_readings")).alias("mean_pm25")
    windows = Store(spark, output).read(_WINDOWS_TABLE)
    return windows.select(*_WINDOWS_TABLE.keys, "n_readings", mean, "max_pm25")


@query
def stream_rolling_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean and maximum PM2.5 over 24-hour windows sliding every six hours."""
    output = new_folder(spark, "rolling-day")
    history = stream_table_in_order(
        spark, data_dir, "station_snapshots", output, schema=_INPUT_SCHEMA
    )
    start_rolling_day(history, output).awaitTermination()
    return read_rolling_day(spark, output)
