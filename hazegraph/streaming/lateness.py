"""Route measurements that lag far behind their sensor's latest event time to a separate output.

Lateness is evaluated per sensor rather than with a global watermark, so clock skew on one sensor
cannot cause data from other sensors to be marked late.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    utc_day,
)
from hazegraph.functions.values import floor_divide
from hazegraph.operators.decoding import decode_snapshots
from hazegraph.operators.keyed import join_lookup
from hazegraph.operators.ordered import with_previous_max
from hazegraph.operators.readings import timed_measurements
from hazegraph.schemas import SENSOR_KEY
from hazegraph.sinks.files import BatchId, append_once, read_appended
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.streaming.backlog import stream_table_in_order
from hazegraph.streaming.runtime import start_foreach_batch, changed_keys_scope
from hazegraph.workspace import materialize, new_folder

LATE_AFTER_HOURS = 2

_SENSOR_TIME_SCHEMA = (
    "country string, location string, parameter string, measured_at timestamp"
)
_TIMELY_SCHEMA = (
    f"msg_offset bigint, position int, {_SENSOR_TIME_SCHEMA}, unit string, value double"
)
_LATE_SCHEMA = f"{_TIMELY_SCHEMA}, behind_seconds bigint, seen_before boolean"


def _keep_first_offset(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("first_offset").alias("first_offset"))


_LATEST_EVENT_TIME_TABLE = Table("newest", SENSOR_KEY, _SENSOR_TIME_SCHEMA)
_SEEN_TABLE = Table(
    "seen",
    (*SENSOR_KEY, "measured_at", "day"),
    f"{_SENSOR_TIME_SCHEMA}, day date, first_offset bigint",
    combine=_keep_first_offset,
    cluster_by=("day",),
)


def start_lateness(
    messages: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append each measurement to `output/late` or `output/timely`.

    Batches must arrive in offset order.
    """
    store = Store(messages.sparkSession, output)

    def process_batch(readings: DataFrame, batch_id: BatchId) -> None:
        store.apply_once(
            batch_id, lambda txn: _route_by_lateness(txn, readings, output, batch_id)
        )

    stream = timed_measurements(decode_snapshots(messages)).select(
        "msg_offset", "position", *SENSOR_KEY, "measured_at", "unit", "value"
    )
    return start_foreach_batch(stream, output, process_batch, interval, cached=True)


def _route_by_lateness(
    txn: Transaction, readings: DataFrame, output: str, batch_id: BatchId
) -> None:
    # Order by event time within a message so that its readings cannot make each other late.
    arrival_order = ["msg_offset", "measured_at"]
    with_max_time = materialize(
        with_previous_max(
            readings,
            txn.read(_LATEST_EVENT_TIME_TABLE),
            SENSOR_KEY,
            arrival_order,
            "measured_at",
        )
    )
    with_max_time = with_max_time.withColumn("day", utc_day("measured_at"))

    latest_event_time = F.max(F.greatest("record", "measured_at")).alias("measured_at")
    txn.upsert(
        _LATEST_EVENT_TIME_TABLE,
        with_max_time.groupBy(*SENSOR_KEY).agg(latest_event_time),
    )
    occurrences = with_max_time.withColumnRenamed("msg_offset", "first_offset")
    txn.upsert(_SEEN_TABLE, _keep_first_offset(occurrences, _SEEN_TABLE.keys))

    lag_micros = micros_between("measured_at", "record")
    is_late = (lag_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR).eqNullSafe(True)
    late_readings = with_max_time.filter(is_late)
    first_offsets = txn.read(
        _SEEN_TABLE, changed_keys_scope(late_readings, _SEEN_TABLE.keys)
    )
    late_with_details = join_lookup(
        late_readings, first_offsets, _SEEN_TABLE.keys, "inner"
    ).select(
        *readings.columns,
        floor_divide(lag_micros, MICROS_PER_SECOND).alias("behind_seconds"),
        (F.col("first_offset") < F.col("msg_offset")).alias("seen_before"),
    )
    append_once(late_with_details, f"{output}/late", batch_id)
    append_once(
        with_max_time.filter(~is_late).select(*readings.columns),
        f"{output}/timely",
        batch_id,
    )


def read_late(spark: SparkSession, output: str) -> DataFrame:
    """Read the late measurements, with their lag in seconds and a duplicate flag."""
    return read_appended(spark, f"{output}/late", _LATE_SCHEMA)


def read_timely(spark: SparkSession, output: str) -> DataFrame:
    """Read the measurements that arrived on time."""
    return read_appended(spark, f"{output}/timely", _TIMELY_SCHEMA)


@query
def stream_late_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measurements that arrived over two hours behind their sensor's latest event time."""
    output = new_folder(spark, "lateness")
    messages = stream_table_in_order(spark, data_dir, "snapshot_messages", output)
    start_lateness(messages, output).awaitTermination()
    return read_late(spark, output).drop("unit", "value")
