"""Command-line interface: `python -m hazegraph COMMAND ...`."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from hazegraph.cli import batch, streams
from hazegraph.session import build_session


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "hazegraph", description="Air-quality jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in (*streams.COMMANDS, *batch.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. For a streaming job, await termination and propagate any failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazegraph").setLevel(logging.INFO)
    spark = spark or build_session(f"hazegraph {args.command}")
    spark.streams.resetTerminated()
    job = args.run(spark, args)
    if isinstance(job, StreamingQuery):
        # The job may depend on an upstream query, whose failure must also be raised.
        spark.streams.awaitAnyTermination()
        job.awaitTermination()
