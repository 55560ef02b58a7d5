"""Compact and deduplicate the archive's many small JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.json_text import KEEP_NULLS
from hazegraph.operators.decoding import to_station_records
from hazegraph.schemas import RECORD_FIELDS, STATION_RECORD_SCHEMA
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_table
from hazegraph.workspace import new_folder


def archive_history(history: DataFrame, path: str) -> None:
    """Write one JSON record per landed snapshot, partitioned by UTC arrival day."""
    records = to_station_records(history, "received_at")
    records.write.partitionBy("day").options(**KEEP_NULLS).json(path)


def compact_archive(
    spark: SparkSession, archive_path: str, table_path: str
) -> DataFrame:
    """Write each day's distinct records with an `n_records` count, and reconcile the totals.

    The source archive is not modified.
    """
    records = spark.read.json(
        archive_path, f"{STATION_RECORD_SCHEMA}, day date", mode="FAILFAST"
    )
    deduplicated = records.groupBy("day", *RECORD_FIELDS).agg(
        F.count("*").alias("n_records")
    )
    compacted = write_table(deduplicated, table_path, partition_by=["day"])

    expected_count = spark.read.text(archive_path).count()
    actual_count = compacted.agg(F.sum("n_records")).first()[0] or 0
    if expected_count != actual_count:
        raise RuntimeError(
            f"{archive_path} has {expected_count} records, but {table_path} counts {actual_count}"
        )
    return compacted


@query
def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the history by day, and compact it into distinct station records with counts."""
    folder = new_folder(spark, "compaction")
    archive_history(
        read_table(spark, data_dir, "station_snapshots"), f"{folder}/archive"
    )
    return compact_archive(spark, f"{folder}/archive", f"{folder}/compacted")
