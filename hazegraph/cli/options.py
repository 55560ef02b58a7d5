"""Helpers for declaring CLI commands, and options shared between commands."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from hazegraph.operators.graph import BY_CITY, BY_STATION
from hazegraph.schemas import TABLE_SCHEMAS
from hazegraph.sources.geocoders import Geocoder, RecordedGeocoder, ServiceGeocoder
from hazegraph.sources.topics import Position

Run = Callable[[SparkSession, Namespace], Any]
Option = tuple[str, dict[str, Any]]

NODE_KEYS = {"city": BY_CITY, "station": BY_STATION}


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: tuple[Option, ...]
    run: Run

    def add_to(self, subparsers) -> None:
        parser = subparsers.add_parser(
            self.name, help=self.summary, description=self.summary
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[Run], Command]:
    """Turn a function into a command named after it, using its docstring as the help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )


def required(flag: str, help_text: str) -> Option:
    return flag, {"required": True, "help": help_text}


def optional(flag: str, help_text: str, default: Any = None, **kwargs: Any) -> Option:
    full_help = help_text if default is None else f"{help_text} (default: {default})"
    return flag, {"default": default, "help": full_help, **kwargs}


def topic(flag: str = "--topic") -> Option:
    return required(
        flag,
        "a folder, or kafka://HOST:PORT/NAME[?partitions=N&ledger=FOLDER&order=source]",
    )


def trigger(interval: str = "10 seconds") -> tuple[Option, ...]:
    return (
        optional("--interval", "time between micro-batches", interval),
        optional("--once", "work off what has arrived, then end", action="store_true"),
    )


def get_trigger_interval(args: Namespace) -> str | None:
    return None if args.once else args.interval


def start(default: str = "earliest") -> Option:
    return optional(
        "--start", "earliest, latest, an offset or a time", default, type=position
    )


def position(text: str) -> Position:
    """Parse a starting position. Timestamps without a time zone are treated as UTC."""
    if text in ("earliest", "latest"):
        return text
    if text.isdigit():
        return int(text)
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


OUTPUT = required("--output", "folder for the results")
REJECTS = required("--rejects", "folder for the table of rejected lines")
BATCH_SIZE = optional(
    "--batch-size", "most files, or Kafka messages, per micro-batch", type=int
)
BATCH_ROWS = optional("--batch-size", "most rows per micro-batch", type=int)
KEYS = optional(
    "--keys", "what gets a node of its own", "city", choices=list(NODE_KEYS)
)
GEOCODER = (
    required(
        "--geocoder", "URL of a service, or a Parquet table of recorded responses"
    ),
    optional(
        "--in-flight",
        "bound the open requests instead of sending one a second",
        type=int,
    ),
)
GEOCODER_CACHE = optional(
    "--answers", "folder that keeps a service's answers (default: OUTPUT-answers)"
)


def build_geocoder(spark: SparkSession, args: Namespace) -> Geocoder:
    if args.geocoder.startswith(("http://", "https://")):
        return ServiceGeocoder.limited(args.geocoder, args.in_flight)
    responses = spark.read.schema(TABLE_SCHEMAS["geocoder_responses"]).parquet(
        args.geocoder
    )
    return RecordedGeocoder(responses)
