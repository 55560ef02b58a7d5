"""Readers for the raw tables in a data directory. Each is a file or directory named `NAME.parquet`."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from hazegraph.filesystem import Location
from hazegraph.operators.decoding import (
    decode_cities,
    decode_snapshots,
    decode_stations,
    flatten_coordinates,
)
from hazegraph.schemas import TABLE_SCHEMAS
from hazegraph.sinks.files import read_in_splits

# Sizes are in compressed bytes; the uncompressed rows are 15-20x larger.
_BATCH_BYTES_PER_CORE = 32 * 2**20
SCAN_BYTES_PER_TASK = 16 * 2**20

_SNAPSHOT_TABLES = ("station_snapshots", "lowcost_snapshots", "snapshot_messages")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table without transforming it."""
    path = table_path(data_dir, name)
    if name in _SNAPSHOT_TABLES:
        return read_in_splits(spark, [path], TABLE_SCHEMAS[name], SCAN_BYTES_PER_TASK)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a raw table in micro-batches sized to the cluster, with no ordering guarantee."""
    max_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    path = table_path(data_dir, name)
    return stream_parquet(
        spark, path, TABLE_SCHEMAS[name], maxBytesPerTrigger=max_batch_bytes
    )


def stream_topics(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return streams of the raw snapshot and city topics."""
    return [
        stream_table(spark, data_dir, name)
        for name in ("snapshot_messages", "city_messages")
    ]


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options,
) -> DataFrame:
    """Stream a Parquet file, or the files under a directory, in file arrival order."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not Location(spark, path).is_file():
        return reader.parquet(path)
    # The file source only accepts a directory or a glob, so match a single file with a glob.
    parent_dir, _, filename = path.rpartition("/")
    pattern = "{" + re.sub(r"([\\*?\[\]{},])", r"\\\1", filename) + "}"
    stream = reader.parquet(f"{parent_dir or '.'}/{pattern}")
    return spread(stream, like=spark.read.schema(schema).parquet(path))


def spread(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a Parquet scan that would leave most cores idle during text parsing.

    Large inputs are returned unchanged. For a stream, parallelism is estimated from `like`, a batch
    scan of the same files.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    scan = df if like is None else like
    n_tasks = scan.rdd.getNumPartitions()
    if n_tasks <= 2 * n_cores and len(files := scan.inputFiles()) < n_cores:
        n_tasks = min(
            n_tasks,
            sum(Location(spark, unquote(file)).count_row_groups() for file in files),
        )
    return df.repartition(n_cores) if 2 * n_tasks < n_cores else df


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table as flattened snapshots, with `snapshot_id` and `received_at`."""
    return flatten_coordinates(spread(read_table(spark, data_dir, "station_snapshots")))


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot topic as flattened snapshots, with `msg_offset` and `sent_at`."""
    return decode_snapshots(spread(read_table(spark, data_dir, "snapshot_messages")))


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot topic like `read_snapshots`, but without the measurements."""
    return decode_stations(spread(read_table(spark, data_dir, "snapshot_messages")))


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the city topic, with `msg_offset` and `sent_at`."""
    return decode_cities(spread(read_table(spark, data_dir, "city_messages")))
