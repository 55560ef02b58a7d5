"""File sinks: append-only folders, Parquet tables and CSV files."""

import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from hazegraph.filesystem import Location
from hazegraph.functions.json_text import KEEP_NULLS
from hazegraph.session import with_split_limit

# RFC 4180 quoting, preserving whitespace. Null is an empty field and the empty string is `""`.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads `""` as null unless `nullValue` is set to a different string.
_KEEP_EMPTY_STRINGS = {"nullValue": "\u0000null\u0000"}


class BatchId(NamedTuple):
    """Identifier of a writer's batch. Numbers increase, and a retried batch keeps its number."""

    writer: str
    number: int

    @classmethod
    def one_off(cls) -> "BatchId":
        """Create a unique ID for a job run that writes a single batch."""
        return cls(uuid.uuid4().hex, 0)


def append_once(
    rows: DataFrame,
    folder: str,
    batch_id: BatchId,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    before_commit: Callable[[DataFrame], None] | None = None,
) -> bool:
    """Atomically append a batch to a folder. Return True if written, False if it already exists.

    `before_commit` is called with the staged rows before they become visible to readers.
    """
    spark = rows.sparkSession
    target = Location(spark, folder) / f"batch={batch_id.number:09d}-{batch_id.writer}"
    if target.exists():
        return False
    staging = target.draft()
    rows.write.save(
        staging.uri, file_format, partitionBy=list(partition_by), **KEEP_NULLS
    )
    if before_commit:
        before_commit(spark.read.load(staging.uri, file_format, rows.schema))
    staging.move_to(target)
    return True


def read_appended(
    spark: SparkSession, folder: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all batches that `append_once` has written to a folder."""
    if not Location(spark, folder).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).load(folder, file_format, recursiveFileLookup=True)


def read_in_splits(
    spark: SparkSession, paths: Sequence[str], schema: str, max_bytes: int
) -> DataFrame:
    """Read Parquet files with splits capped at `max_bytes`.

    Use this for highly compressed files, where a default split is too large to sort in memory.
    """
    scan_df = with_split_limit(spark, max_bytes).read.schema(schema).parquet(*paths)
    # The union belongs to the caller's session, so only this scan is subject to the limit.
    return empty_dataframe(spark, schema).union(scan_df)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation."""
    return spark.range(0).limit(0).to(StructType()).to(StructType.fromDDL(schema))


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Write a Parquet table and read it back. Set `replace` to overwrite an existing table."""
    if partition_by:
        # Unlike a repartition, a rebalance also splits skewed partitions.
        rows = rows.hint("rebalance", *partition_by)
    writer = (
        _safe_overwrite_writer(rows, path, "parquet", partition_by)
        if replace
        else rows.write
    )
    writer.parquet(path, partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def replace_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write CSV files with headers, overwriting any previous output, and read them back."""
    _safe_overwrite_writer(rows, path, "csv").options(**CSV_OPTIONS).csv(path)
    reader = rows.sparkSession.read.options(**CSV_OPTIONS, **_KEEP_EMPTY_STRINGS)
    return reader.csv(path, rows.schema, multiLine=True, lineSep="\n")


def _safe_overwrite_writer(
    rows: DataFrame, path: str, extension: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if `path` contains anything but previous output."""
    target = Location(rows.sparkSession, path)
    if target.exists() and (
        target.is_file() or not _has_expected_layout(target, extension, partition_by)
    ):
        raise FileExistsError(
            f"{path} holds more than an earlier output, so it is not replaced"
        )
    return rows.write.mode("overwrite")


def _has_expected_layout(
    folder: Location, extension: str, partition_by: Sequence[str]
) -> bool:
    """Check that a folder contains only the expected partition directories and part files."""
    names = set(folder.entry_names()) - {"_SUCCESS", "_temporary"}
    if not partition_by:
        return all(re.fullmatch(rf"part-.*\.{extension}", name) for name in names)
    column, *remaining_cols = partition_by
    return all(
        name.startswith(f"{column}=")
        and _has_expected_layout(folder / name, extension, remaining_cols)
        for name in names
    )
