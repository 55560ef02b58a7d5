"""Hourly statistics per city and pollutant, updated for late and corrected measurements."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour, hour_start, utc_day
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.decoding import decode_snapshots
from hazegraph.operators.keyed import all_not_null, last_per_key
from hazegraph.operators.readings import timed_measurements
from hazegraph.schemas import FEED_CITY_KEY, READING_KEY, SERIES_KEY
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.sources.tables import stream_table
from hazegraph.streaming.runtime import start_store_updates, changed_keys_scope
from hazegraph.workspace import new_folder

_keep_latest_reading = partial(last_per_key, order=("msg_offset", "position"))

_LATEST_READINGS_TABLE = Table(
    "last_copies",
    READING_KEY,
    """country string, location string, parameter string, unit string, measured_at timestamp,
    day date, hour_start timestamp, msg_offset bigint, position int, city string, value double""",
    combine=_keep_latest_reading,
    cluster_by=("day",),
)

_HOURLY_TABLE = Table(
    "hourly",
    (*FEED_CITY_KEY, "parameter", "unit", "day", "hour_start"),
    """country string, city string, parameter string, unit string, day date, hour_start timestamp,
    n_readings bigint, mean_value double, max_value double""",
    cluster_by=("day",),
)


def start_city_hourly(
    messages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain hourly statistics under `output`, computed from the latest version of each reading."""
    readings = timed_measurements(decode_snapshots(messages), SERIES_KEY)
    stream = readings.select(
        *READING_KEY,
        utc_day("measured_at").alias("day"),
        hour_start(epoch_hour("measured_at")).alias("hour_start"),
        "msg_offset",
        "position",
        "city",
        "value",
    )
    return start_store_updates(stream, output, _recompute_affected_hours, interval)


def _recompute_affected_hours(txn: Transaction, copies: DataFrame) -> None:
    """Upsert the readings and fully recompute affected hours, since a maximum cannot be retracted."""
    upserted = txn.upsert(
        _LATEST_READINGS_TABLE, _keep_latest_reading(copies, READING_KEY)
    )
    # Omit city from the scope: a correction can move a reading out of a city absent from this batch.
    affected_scope = changed_keys_scope(
        upserted, ["country", "parameter", "unit", "day", "hour_start"]
    )
    hourly_stats = (
        txn.read(_LATEST_READINGS_TABLE, affected_scope)
        .filter(is_finite_non_negative(F.col("value")) & all_not_null("city"))
        .groupBy(*_HOURLY_TABLE.keys)
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
    )
    txn.replace(_HOURLY_TABLE, hourly_stats, affected_scope)


def read_city_hourly(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly statistics as of the last committed batch."""
    return Store(spark, output).read(_HOURLY_TABLE).drop("day")


@query
def stream_city_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly count, mean and maximum per city and pollutant, after all corrections."""
    output = new_folder(spark, "city-hourly")
    start_city_hourly(
        stream_table(spark, data_dir, "snapshot_messages"), output
    ).awaitTermination()
    return read_city_hourly(spark, output)
