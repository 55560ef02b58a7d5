"""Detect stations that stop reporting new measurements, even if the feed still lists them.

A snapshot is *fresh* if it has a measurement time later than any in the station's prior snapshots.
Fresh snapshots are grouped into *sessions* by arrival time; a *silence* is the gap after a session.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.times import (
    MICROS_PER_HOUR,
    epoch_hour,
    micros_between,
    valid_time,
)
from hazegraph.operators.keyed import all_not_null, first_per_key, last_per_key
from hazegraph.operators.ordered import filter_new_maxima
from hazegraph.schemas import STATION_KEY
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.streaming.backlog import stream_table_in_order
from hazegraph.streaming.runtime import start_store_updates, changed_keys_scope
from hazegraph.workspace import materialize, new_folder

SILENT_AFTER_HOURS = 6

_STATION_SCHEMA = "country string, location string"
_SESSION_SCHEMA = (
    f"{_STATION_SCHEMA}, first_at timestamp, last_at timestamp, measured_at timestamp"
)
_INPUT_SCHEMA = f"""
    snapshot_id bigint, received_at timestamp, {_STATION_SCHEMA},
    measurements array<struct<lastUpdated string>>
"""

# The feed clock: the high-water mark of `received_at`.
_CLOCK_TABLE = Table("clock", ("clock",), "clock string, now timestamp")
_SESSIONS_TABLE = Table("spells", (*STATION_KEY, "first_at"), _SESSION_SCHEMA)
# Each station's latest session, with the maximum measurement time across all of its snapshots.
_STATIONS_TABLE = Table("stations", STATION_KEY, _SESSION_SCHEMA)
_SILENCES_TABLE = Table(
    "silences",
    (*STATION_KEY, "silent_from"),
    f"{_STATION_SCHEMA}, silent_from timestamp, silent_until timestamp",
)


def start_silences(
    history: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Open a silence when a station times out on the feed clock; close it when reporting resumes.

    `history` streams ingested snapshots in `snapshot_id` order.
    """
    measurement_times = F.transform(
        F.array_distinct("measurements.lastUpdated"), valid_time
    )
    stream = history.select(
        *STATION_KEY,
        F.array_max(measurement_times).alias("measured_at"),
        "snapshot_id",
        "received_at",
    )
    return start_store_updates(stream, output, _update_silences, interval)


def _update_silences(txn: Transaction, snapshots: DataFrame) -> None:
    keys = [*STATION_KEY, "measured_at"]
    first_arrivals = materialize(
        first_per_key(snapshots, keys, ["snapshot_id"], now=F.max("received_at"))
    )
    previous_clock, current_clock = _advance_clock(txn, first_arrivals)
    stations = txn.read(_STATIONS_TABLE)
    valid_arrivals = first_arrivals.filter(all_not_null(*keys)).drop("now")
    fresh_snapshots = filter_new_maxima(
        valid_arrivals, stations, STATION_KEY, ["snapshot_id"], "measured_at"
    )
    new_periods = materialize(_aggregate_hourly_periods(fresh_snapshots))

    # A batch normally extends the latest sessions. Earlier ones are read only for stations with a
    # late snapshot (received before the previous clock), which may fall within a recorded silence.
    late_scope = changed_keys_scope(
        new_periods.filter(F.col("first_at") < previous_clock), STATION_KEY
    )
    stored_sessions = txn.read(_SESSIONS_TABLE, late_scope).unionByName(
        changed_keys_scope(new_periods, STATION_KEY)(stations)
    )
    sessions = materialize(_sessionize(new_periods.unionByName(stored_sessions)))
    txn.replace(_SESSIONS_TABLE, sessions.drop("back_at"), late_scope)
    max_measured_at = F.max("measured_at")
    latest_sessions = last_per_key(
        sessions.drop("back_at"), STATION_KEY, ["first_at"], measured_at=max_measured_at
    )
    txn.upsert(_STATIONS_TABLE, latest_sessions)

    unchanged_stations = stations.join(sessions, list(STATION_KEY), "left_anti")
    not_yet_silent = unchanged_stations.filter(~_is_silence("last_at", previous_clock))
    candidates = sessions.unionByName(not_yet_silent, allowMissingColumns=True)
    silences = candidates.filter(
        _is_silence("last_at", F.coalesce("back_at", current_clock))
    ).select(
        *STATION_KEY,
        F.col("last_at").alias("silent_from"),
        F.col("back_at").alias("silent_until"),
    )
    txn.replace(_SILENCES_TABLE, silences, late_scope)


def _advance_clock(txn: Transaction, arrivals: DataFrame) -> list[Column]:
    """Upsert the feed clock and return its values before and after this batch."""
    previous_df = txn.read(_CLOCK_TABLE)
    latest_df = (
        previous_df.select("now")
        .union(arrivals.select("now"))
        .agg(F.max("now").alias("now"))
    )
    updated_df = txn.upsert(_CLOCK_TABLE, latest_df.withColumn("clock", F.lit("feed")))
    clock_micros = [
        df.agg(F.unix_micros(F.max("now"))).first()[0]
        for df in (previous_df, updated_df)
    ]
    return [F.timestamp_micros(F.lit(micros).cast("bigint")) for micros in clock_micros]


def _is_silence(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) > SILENT_AFTER_HOURS * MICROS_PER_HOUR


def _aggregate_hourly_periods(fresh_snapshots: DataFrame) -> DataFrame:
    """Aggregate fresh snapshots into one period per station and hour to bound the row count."""
    return (
        fresh_snapshots.groupBy(*STATION_KEY, epoch_hour("received_at").alias("hour"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.max("measured_at").alias("measured_at"),
        )
        .drop("hour")
    )


def _sessionize(periods: DataFrame) -> DataFrame:
    """Merge periods into sessions separated by silences; `back_at` is the next session's start."""
    station_window = Window.partitionBy(*STATION_KEY).orderBy("first_at", "last_at")
    previous_max_end = F.max("last_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("after_silence", _is_silence(previous_max_end, "first_at"))
        .withColumn("spell", F.count_if("after_silence").over(station_window))
        .groupBy(*STATION_KEY, "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.max("measured_at").alias("measured_at"),
        )
        .withColumn("back_at", F.lead("first_at").over(station_window))
        .drop("spell")
    )


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    """Read all recorded silences; `silent_until` is null for ongoing ones."""
    return Store(spark, output).read(_SILENCES_TABLE)


@query
def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period of over six hours in which a station reported no new measurements."""
    output = new_folder(spark, "silences")
    history = stream_table_in_order(
        spark, data_dir, "station_snapshots", output, schema=_INPUT_SCHEMA
    )
    start_silences(history, output).awaitTermination()
    return read_silences(spark, output)
