"""Commands that run batch jobs."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hazegraph.catalog import all_queries
from hazegraph.cli import options
from hazegraph.cli.options import (
    KEYS,
    OUTPUT,
    REJECTS,
    command,
    optional,
    required,
    topic,
)
from hazegraph.operators.decoding import decode_cities, flatten_coordinates
from hazegraph.plans.feed import archive, dumps, messages
from hazegraph.plans.gazetteer import loading, refresh
from hazegraph.plans.geocoding import service
from hazegraph.plans.geocoding.csv_files import load_coordinates
from hazegraph.plans.geocoding.nearest_city import RADIUS_KM, add_nearest_city_to_csv
from hazegraph.plans.graph import export, retention
from hazegraph.plans.quality.cleaning import normalise_readings
from hazegraph.schemas import TABLE_SCHEMAS
from hazegraph.sinks.files import read_in_splits
from hazegraph.sinks.store import Store
from hazegraph.sources.answers import AnswerStore
from hazegraph.sources.files import read_numbered_lines
from hazegraph.sources.geocoders import ServiceGeocoder
from hazegraph.sources.tables import SCAN_BYTES_PER_TASK
from hazegraph.sources.topics import open_topic
from hazegraph.streaming.graph import StoredGraph

_GAZETTEER_OPTION = required("--file", "the semicolon-separated gazetteer file")
_GRAPH_OPTION = required("--graph", "folder of the stored graph")
_HISTORY_OPTION = required("--history", "Parquet table of landed snapshots")
_COORDINATES_OPTION = required(
    "--input", "CSV with latitude and longitude as second and third column"
)


def _read_history(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_in_splits(
        spark, [args.history], TABLE_SCHEMAS["station_snapshots"], SCAN_BYTES_PER_TASK
    )


@command(_GAZETTEER_OPTION, topic(), REJECTS)
def publish_gazetteer(spark: SparkSession, args: Namespace) -> None:
    """Publish the cities of a gazetteer file."""
    loading.publish_gazetteer_file(
        spark, args.file, open_topic(spark, args.topic), args.rejects
    )


@command(_GAZETTEER_OPTION, OUTPUT, REJECTS)
def refresh_gazetteer(spark: SparkSession, args: Namespace) -> None:
    """Merge a gazetteer file into a stored city table."""
    lines = read_numbered_lines(spark, args.file)
    changes = refresh.refresh_cities(Store(spark, args.output), lines, args.rejects)
    changes.groupBy("action").count().show()


@command(_HISTORY_OPTION, topic())
def publish_history(spark: SparkSession, args: Namespace) -> None:
    """Publish landed snapshots again."""
    messages.publish_history(_read_history(spark, args), open_topic(spark, args.topic))


@command(required("--input", "JSON-lines files"), topic(), REJECTS)
def replay(spark: SparkSession, args: Namespace) -> None:
    """Publish the records of saved JSON files."""
    dumps.replay_json_files(
        spark, args.input, open_topic(spark, args.topic), args.rejects
    )


@command(_HISTORY_OPTION, OUTPUT, KEYS)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load landed snapshots into the graph in bulk."""
    StoredGraph(spark, args.output, options.NODE_KEYS[args.keys]).backfill(
        _read_history(spark, args)
    )


@command(_GRAPH_OPTION, OUTPUT)
def export_graph(spark: SparkSession, args: Namespace) -> None:
    """Write the stored graph as node and edge CSV files."""
    export.export_graph(StoredGraph(spark, args.graph).read(), args.output)


@command(
    _GRAPH_OPTION, required("--before", "the first UTC day to keep, as YYYY-MM-DD")
)
def expire_graph(spark: SparkSession, args: Namespace) -> None:
    """Replace the older measurements of the stored graph by daily summaries."""
    retention.summarise_before(spark, args.graph, date.fromisoformat(args.before))


@command(_COORDINATES_OPTION, OUTPUT)
def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a coordinates CSV into a typed table."""
    load_coordinates(spark, args.input, args.output)


@command(
    required("--points", "Parquet table with latitude and longitude"),
    _HISTORY_OPTION,
    OUTPUT,
    *options.GEOCODER,
    optional("--sweeps", "how often an unsettled position is asked for", 3, type=int),
    optional("--quota", "most requests to make in this run", type=int),
)
def fill_answers(spark: SparkSession, args: Namespace) -> None:
    """Store a geocoder's answers for all point and station positions."""
    history = flatten_coordinates(_read_history(spark, args))
    coordinates = service.get_distinct_coordinates(
        spark.read.parquet(args.points), history
    )
    cache = AnswerStore(spark, args.output, options.build_geocoder(spark, args))
    cache.fill(coordinates, args.sweeps, args.quota)


@command(_COORDINATES_OPTION, OUTPUT, *options.GEOCODER, options.GEOCODER_CACHE)
def geocode_csv(spark: SparkSession, args: Namespace) -> None:
    """Add the city that a geocoder names to a coordinates CSV."""
    geocoder = options.build_geocoder(spark, args)
    if isinstance(geocoder, ServiceGeocoder):
        cache_dir = args.answers or f"{args.output.rstrip('/')}-answers"
        geocoder = AnswerStore(spark, cache_dir, geocoder)
    service.geocode_csv(spark, args.input, args.output, geocoder)


@command(
    _COORDINATES_OPTION,
    OUTPUT,
    topic("--cities"),
    optional("--radius-km", "how far away a city may be", RADIUS_KM, type=float),
)
def nearest_city(spark: SparkSession, args: Namespace) -> None:
    """Add the nearest gazetteer city to a coordinates CSV."""
    cities = decode_cities(open_topic(spark, args.cities).read())
    add_nearest_city_to_csv(args.input, args.output, cities, args.radius_km)


@command(_HISTORY_OPTION, OUTPUT)
def normalise(spark: SparkSession, args: Namespace) -> None:
    """Write the clean reading table and its rejects."""
    normalise_readings(flatten_coordinates(_read_history(spark, args)), args.output)


@command(required("--archive", "JSON archive filed by day"), OUTPUT)
def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Write the archive's distinct records with their counts."""
    archive.compact_archive(spark, args.archive, args.output)


@command(
    (
        "name",
        {
            "metavar": "NAME",
            "choices": list(all_queries()),
            "help": "one of: %(choices)s",
        },
    ),
    required("--data", "folder of the landed tables"),
    optional(
        "--output",
        "new Parquet folder for the result; without it, some rows are printed",
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query of the catalog over the landed tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


COMMANDS = (
    publish_gazetteer,
    refresh_gazetteer,
    publish_history,
    replay,
    backfill,
    export_graph,
    expire_graph,
    load_csv,
    fill_answers,
    geocode_csv,
    nearest_city,
    normalise,
    compact_archive,
    query,
)
