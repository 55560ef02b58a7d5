"""Stream a backlog in ascending order and in bounded micro-batches, for order-dependent jobs.

Rows in the source files are unordered, so a per-trigger file or byte limit would produce
out-of-order batches. A staging query therefore sorts the available data into small files, which
costs only a distributed sort. The job then reads these files oldest first, a few per batch.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession

from hazegraph.filesystem import Location
from hazegraph.schemas import TABLE_SCHEMAS
from hazegraph.session import with_split_limit
from hazegraph.sinks.files import BatchId
from hazegraph.sources.tables import SCAN_BYTES_PER_TASK, stream_parquet, table_path
from hazegraph.streaming.runtime import start_foreach_batch

ROWS_PER_CORE = 250_000

# Just under two files' worth of rows, since range boundaries are sampled and partitions are uneven.
ROWS_PER_SORT_TASK = 450_000


def stream_in_order(
    source: DataFrame,
    order: str,
    output: str,
    interval: str | None = None,
    rows_per_batch: int | None = None,
) -> DataFrame:
    """Return the stream batched in ascending ranges of `order`, staged in `output/_sorted`.

    Data that arrives later must also sort later. With an `interval`, the sort query keeps running
    in the background; without one, this blocks until the available data is sorted.
    """
    return _start_sorted_stream(
        source.sparkSession, source, order, output, interval, rows_per_batch
    )


def _start_sorted_stream(
    spark: SparkSession,
    source: DataFrame,
    order: str,
    output: str,
    interval: str | None,
    rows_per_batch: int | None,
) -> DataFrame:
    staging_dir = f"{output}/_sorted"
    n_cores = spark.sparkContext.defaultParallelism
    rows_per_batch = rows_per_batch or n_cores * ROWS_PER_CORE
    files_per_batch = min(n_cores, rows_per_batch)
    files_dir = Location(spark, staging_dir) / "files"
    files_dir.make_folder()

    def write_sorted_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        target_dir = files_dir / f"batch={batch_id.number:09d}"
        if target_dir.exists():
            return
        temp_dir = target_dir.draft()
        n_tasks = max(n_cores, math.ceil(batch_df.count() / ROWS_PER_SORT_TASK))
        partitioned = batch_df.repartitionByRange(n_tasks, order)
        writer = partitioned.sortWithinPartitions(order).write
        writer.option("maxRecordsPerFile", rows_per_batch // files_per_batch).parquet(
            temp_dir.uri
        )
        for filename in sorted(temp_dir.entry_names(), key=_parse_part_file_numbers):
            (temp_dir / filename).touch()
        temp_dir.move_to(target_dir)

    sort_query = start_foreach_batch(source, staging_dir, write_sorted_batch, interval)
    if not interval:
        sort_query.awaitTermination()
    return stream_parquet(spark, files_dir.uri, source.schema.toDDL(), files_per_batch)


def stream_table_in_order(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output: str,
    rows_per_batch: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Stream a raw table ordered by its first column, the arrival sequence number.

    Pass a `schema` with only the fields the job reads to prune the rest before the sort.
    """
    scan_session = with_split_limit(spark, SCAN_BYTES_PER_TASK)
    source = stream_parquet(
        scan_session, table_path(data_dir, name), schema or TABLE_SCHEMAS[name]
    )
    return _start_sorted_stream(
        spark, source, source.columns[0], output, None, rows_per_batch
    )


def _parse_part_file_numbers(name: str) -> list[int]:
    """Parse the partition and file numbers from a name like `part-00003-UUID-c001.snappy.parquet`."""
    match = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name)
    return list(map(int, match.groups())) if match else []
