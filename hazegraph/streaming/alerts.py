"""Per-station alerts that open and close as PM2.5 levels cross thresholds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.decoding import decode_snapshots
from hazegraph.operators.keyed import first_per_key, last_per_key
from hazegraph.operators.ordered import filter_new_maxima, with_running_aggregates
from hazegraph.operators.readings import mass_measurements
from hazegraph.schemas import STATION_KEY
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.streaming.backlog import stream_table_in_order
from hazegraph.streaming.runtime import start_store_updates
from hazegraph.workspace import materialize, new_folder

# The gap between the two thresholds (hysteresis) keeps an alert from flapping.
OPEN_ABOVE, CLOSE_BELOW = 35.0, 25.0

_ALERT_SCHEMA = """
    country string, location string, opened_at timestamp, closed_at timestamp,
    n_readings bigint, peak_pm25 double
"""
_ALERTS_TABLE = Table("alerts", (*STATION_KEY, "opened_at"), _ALERT_SCHEMA)

# Per-station state: the latest accepted event time and the last segment's alert, if any.
_STATIONS_TABLE = Table(
    "stations", STATION_KEY, f"{_ALERT_SCHEMA}, measured_at timestamp"
)


def start_alerts(
    messages: DataFrame,
    output: str,
    interval: str | None = None,
    open_above: float = OPEN_ABOVE,
    close_below: float = CLOSE_BELOW,
) -> StreamingQuery:
    """Insert each alert in the micro-batch that opens it, and update it until it closes.

    Batches must arrive in offset order. A measurement is accepted only if it is newer than all
    previous ones from its station; duplicates, corrections and late arrivals are ignored.
    """
    if close_below > open_above:
        raise ValueError("an alert cannot close above the level at which it opens")
    valid_readings = (
        mass_measurements(decode_snapshots(messages), ["pm25"])
        .filter(
            is_finite_non_negative(F.col("value"))
            & (F.col("measured_at") <= F.col("sent_at"))
        )
        .select(*STATION_KEY, "measured_at", "msg_offset", "position", "value")
    )
    update = partial(_update_alerts, open_above=open_above, close_below=close_below)
    return start_store_updates(valid_readings, output, update, interval, cached=True)


def _update_alerts(
    txn: Transaction, copies: DataFrame, open_above: float, close_below: float
) -> None:
    station_state = txn.read(_STATIONS_TABLE)
    arrival_order = ["msg_offset", "position"]
    deduplicated = first_per_key(copies, [*STATION_KEY, "measured_at"], arrival_order)
    accepted = materialize(
        filter_new_maxima(
            deduplicated, station_state, STATION_KEY, arrival_order, "measured_at"
        )
    )

    # Carry each open alert forward as a single high reading, weighted by its reading count.
    open_alerts = (
        station_state.filter(
            F.col("opened_at").isNotNull() & F.col("closed_at").isNull()
        )
        .join(accepted.select(*STATION_KEY).distinct(), list(STATION_KEY), "left_semi")
        .select(*STATION_KEY, "opened_at", "peak_pm25", "n_readings")
    )
    series = accepted.select(
        *STATION_KEY, "measured_at", "value", F.lit(1).alias("weight")
    )
    segments = materialize(
        _split_alert_segments(series.union(open_alerts), open_above, close_below)
    )

    txn.upsert(
        _ALERTS_TABLE,
        segments.filter(F.col("opened_at").isNotNull()).drop("measured_at"),
    )
    txn.upsert(_STATIONS_TABLE, last_per_key(segments, STATION_KEY, ["measured_at"]))


def _split_alert_segments(
    series: DataFrame, open_above: float, close_below: float
) -> DataFrame:
    """Split each station's series after every reading below `close_below`.

    Return one row per segment. A segment contains at most one alert.
    """
    is_high = F.col("value") > open_above
    is_low = F.col("value") < close_below
    event_time = F.col("measured_at")
    prior_count = F.col("readings_before")
    with_counts = with_running_aggregates(
        series,
        STATION_KEY,
        epoch_hour(event_time),
        [event_time],
        stretch=(F.sum, is_low.cast("int")),
        readings_before=(F.sum, F.col("weight")),
    ).fillna({"stretch": 0, "readings_before": 0})
    n_readings = F.max(F.when(~is_low, prior_count + F.col("weight"))) - F.min(
        F.when(is_high, prior_count)
    )
    return (
        with_counts.groupBy(*STATION_KEY, "stretch")
        .agg(
            F.min(F.when(is_high, event_time)).alias("opened_at"),
            F.max(F.when(is_low, event_time)).alias("closed_at"),
            n_readings.alias("n_readings"),
            F.max("value").alias("peak_pm25"),
            F.max(event_time).alias("measured_at"),
        )
        .drop("stretch")
    )


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all stored alerts. `closed_at` is null for open alerts."""
    return Store(spark, output).read(_ALERTS_TABLE)


@query
def stream_pollution_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's PM2.5 alerts with reading count and peak; open alerts have no end time."""
    output = new_folder(spark, "alerts")
    messages = stream_table_in_order(spark, data_dir, "snapshot_messages", output)
    start_alerts(messages, output).awaitTermination()
    return read_alerts(spark, output)
