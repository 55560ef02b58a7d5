"""Commands that start streaming jobs."""

from argparse import Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazegraph.cli import options
from hazegraph.cli.options import (
    OUTPUT,
    Command,
    command,
    get_trigger_interval,
    required,
    topic,
    trigger,
)
from hazegraph.schemas import TABLE_SCHEMAS
from hazegraph.sources.files import read_numbered_lines, stream_response_files
from hazegraph.sources.tables import stream_parquet
from hazegraph.sources.topics import KafkaTopic, open_topic
from hazegraph.streaming.alerts import start_alerts
from hazegraph.streaming.archive import start_archive
from hazegraph.streaming.backlog import stream_in_order
from hazegraph.streaming.busiest_cities import start_busiest_cities
from hazegraph.streaming.city_as_of import start_city_as_of
from hazegraph.streaming.city_hourly import start_city_hourly
from hazegraph.streaming.feed import POLL_INTERVAL, start_feed
from hazegraph.streaming.geocoding import start_geocoding
from hazegraph.streaming.graph import StoredGraph
from hazegraph.streaming.lateness import start_lateness
from hazegraph.streaming.new_readings import start_new_readings
from hazegraph.streaming.quarantine import start_quarantine
from hazegraph.streaming.rolling_day import start_rolling_day
from hazegraph.streaming.silences import start_silences
from hazegraph.streaming.system import run_system
from hazegraph.streaming.tail import start_tail

_RESPONSE_OPTIONS = (
    required("--responses", "folder in which API responses land"),
    options.optional(
        "--bodies", "they are one JSON file each, not Parquet", action="store_true"
    ),
)

_ORDERED_OPTIONS = (OUTPUT, *trigger(), options.BATCH_ROWS)
_UNORDERED_OPTIONS = (OUTPUT, *trigger(), options.BATCH_SIZE)
_SUBSCRIPTION_OPTIONS = (*_UNORDERED_OPTIONS, options.start())

StreamStarter = Callable[[DataFrame, str, str | None], StreamingQuery]


def _subscribe(spark: SparkSession, args: Namespace, address: str) -> DataFrame:
    source = open_topic(spark, address, args.batch_size)
    return source.subscribe(args.start, args.output)


def _read_response_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.bodies:
        return stream_response_files(spark, args.responses)
    return stream_parquet(spark, args.responses, TABLE_SCHEMAS["api_responses"])


@command(*_RESPONSE_OPTIONS, topic(), OUTPUT, *trigger(POLL_INTERVAL))
def publish_feed(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish the snapshots in landed API responses."""
    responses = _read_response_stream(spark, args)
    return start_feed(
        responses,
        open_topic(spark, args.topic),
        args.output,
        get_trigger_interval(args),
    )


@command(topic("--snapshots"), topic("--cities"), options.KEYS, *_SUBSCRIPTION_OPTIONS)
def ingest(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Keep the archive and the graph current from both topics."""
    streams = [
        _subscribe(spark, args, address) for address in (args.snapshots, args.cities)
    ]
    graph = StoredGraph(spark, args.output, options.NODE_KEYS[args.keys])
    return graph.start(*streams, get_trigger_interval(args))


@command(
    *_RESPONSE_OPTIONS,
    required("--gazetteer", "the gazetteer file"),
    OUTPUT,
    options.KEYS,
)
def run_all(spark: SparkSession, args: Namespace) -> None:
    """Publish gazetteer and responses to topic folders, then ingest both."""
    run_system(
        _read_response_stream(spark, args),
        read_numbered_lines(spark, args.gazetteer),
        args.output,
        options.NODE_KEYS[args.keys],
    )


@command(
    topic(),
    options.start("latest"),
    options.optional("--console", "rows of each batch to print uncut", 0, type=int),
    *_UNORDERED_OPTIONS,
)
def tail(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Follow the station rows of the snapshot topic."""
    source = open_topic(spark, args.topic, args.batch_size)
    return start_tail(
        source, args.output, args.start, args.console, get_trigger_interval(args)
    )


@command(topic(), *options.GEOCODER, *_SUBSCRIPTION_OPTIONS)
def geocode_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Give each snapshot the city that a geocoder names."""
    messages = _subscribe(spark, args, args.topic)
    geocoder = options.build_geocoder(spark, args)
    return start_geocoding(messages, geocoder, args.output, get_trigger_interval(args))


@command(topic("--snapshots"), topic("--cities"), *_SUBSCRIPTION_OPTIONS)
def city_as_of(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Give each snapshot the gazetteer record that its city had at the time."""
    streams = [
        _subscribe(spark, args, address) for address in (args.snapshots, args.cities)
    ]
    return start_city_as_of(*streams, args.output, get_trigger_interval(args))


def _order_stream(stream: DataFrame, args: Namespace) -> DataFrame:
    order_col = stream.columns[0]
    return stream_in_order(
        stream, order_col, args.output, get_trigger_interval(args), args.batch_size
    )


def _subscribe_ordered(spark: SparkSession, args: Namespace, address: str) -> DataFrame:
    """Subscribe to a topic, sorting unless a single Kafka partition already provides the order."""
    source = open_topic(spark, address)
    if (
        isinstance(source, KafkaTopic)
        and source.partitions == 1
        and not source.in_source_order
    ):
        return _subscribe(spark, args, address)
    return _order_stream(source.subscribe(args.start, args.output), args)


def _build_topic_command(
    name: str, start_query: StreamStarter, stream_options: tuple, summary: str
) -> Command:
    def run(spark: SparkSession, args: Namespace) -> StreamingQuery:
        subscribe = (
            _subscribe_ordered if stream_options is _ORDERED_OPTIONS else _subscribe
        )
        return start_query(
            subscribe(spark, args, args.topic), args.output, get_trigger_interval(args)
        )

    return Command(name, summary, (topic(), options.start(), *stream_options), run)


def _build_history_command(
    name: str, start_query: StreamStarter, stream_options: tuple, summary: str
) -> Command:
    def run(spark: SparkSession, args: Namespace) -> StreamingQuery:
        read_stream = partial(
            stream_parquet, spark, args.history, TABLE_SCHEMAS["station_snapshots"]
        )
        history = (
            _order_stream(read_stream(), args)
            if stream_options is _ORDERED_OPTIONS
            else read_stream(args.batch_size)
        )
        return start_query(history, args.output, get_trigger_interval(args))

    history_option = required("--history", "Parquet folder in which snapshots land")
    return Command(name, summary, (history_option, *stream_options), run)


COMMANDS = (
    publish_feed,
    ingest,
    run_all,
    tail,
    geocode_stream,
    city_as_of,
    _build_topic_command(
        "archive",
        start_archive,
        _UNORDERED_OPTIONS,
        "Append a JSON station record per message.",
    ),
    _build_topic_command(
        "quarantine", start_quarantine, _UNORDERED_OPTIONS, "Set faulty messages aside."
    ),
    _build_topic_command(
        "city-hourly",
        start_city_hourly,
        _UNORDERED_OPTIONS,
        "Keep hourly statistics per city.",
    ),
    _build_topic_command(
        "new-readings",
        start_new_readings,
        _ORDERED_OPTIONS,
        "Pass each measurement on once.",
    ),
    _build_topic_command(
        "alerts", start_alerts, _ORDERED_OPTIONS, "Open and close fine-particle alerts."
    ),
    _build_topic_command(
        "lateness", start_lateness, _ORDERED_OPTIONS, "Set late measurements aside."
    ),
    _build_history_command(
        "rolling-day",
        start_rolling_day,
        _ORDERED_OPTIONS,
        "Keep 24-hour means per city.",
    ),
    _build_history_command(
        "silences",
        start_silences,
        _ORDERED_OPTIONS,
        "Notice stations that deliver nothing new.",
    ),
    _build_history_command(
        "busiest-cities",
        start_busiest_cities,
        _UNORDERED_OPTIONS,
        "Track the busiest cities.",
    ),
)
