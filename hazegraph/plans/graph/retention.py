"""Retention policy that limits graph size by rolling up old measurements into daily summaries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.graph import (
    IS_MEASUREMENT_OF,
    MEASUREMENT_LABEL,
    NodeKeys,
    measurement_day,
)
from hazegraph.operators.keyed import first_per_key
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.sources.tables import read_history
from hazegraph.streaming.graph import StoredGraph, graph_tables
from hazegraph.workspace import new_folder

# The catalog query retains measurements on or after this date.
RETENTION_CUTOFF = date(2024, 3, 4)


def summarise_before(spark: SparkSession, graph_dir: str, cutoff: date) -> None:
    """Replace measurements before the `cutoff` UTC date, and their edges, with daily summaries.

    Only expired days are read. Summaries and deletes are committed atomically, so an interrupted
    run changes nothing. Summaries are immutable: the feed redelivers old measurements, and any that
    fall under an existing summary are deleted by the next run without being counted. Like any
    graph writer, this must not run concurrently with ingestion.
    """
    keys = StoredGraph(spark, graph_dir).keys
    tables = graph_tables(keys)
    summary_table = _summary_table(keys)

    def roll_up_expired(txn: Transaction) -> None:
        expired = txn.on_days(None, cutoff).read(tables[MEASUREMENT_LABEL])
        new_summaries = _aggregate_by_day(expired, summary_table.keys).withColumn(
            "summarised_at", F.current_timestamp()
        )
        txn.upsert(summary_table, new_summaries)
        for name in (MEASUREMENT_LABEL, IS_MEASUREMENT_OF):
            txn.expire(tables[name], cutoff)

    Store(spark, graph_dir).apply(roll_up_expired)


def daily_overview(spark: SparkSession, graph_dir: str) -> DataFrame:
    """Return daily metrics and edge counts for both summarised and retained measurements."""
    keys = StoredGraph(spark, graph_dir).keys
    view = Store(spark, graph_dir).view()
    tables = graph_tables(keys)
    summary_table = _summary_table(keys)
    # Force a sort-merge join: based on file size, Spark would broadcast millions of edges.
    edges = (
        view.read(tables[IS_MEASUREMENT_OF])
        .withColumn("edge", F.lit(True))
        .hint("merge")
    )
    nodes = view.read(tables[MEASUREMENT_LABEL]).join(
        edges, list(keys.measurement), "left"
    )
    retained = _aggregate_by_day(
        nodes, summary_table.keys, F.count("edge").alias("n_edges")
    )
    summarised = view.read(summary_table).withColumn("n_edges", F.lit(0))
    metric_cols = retained.drop(*summary_table.keys).columns
    return retained.select(
        *summary_table.keys, F.lit("kept").alias("state"), *metric_cols
    ).union(summarised.select(*summary_table.keys, F.lit("summarised"), *metric_cols))


@query
def graph_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a graph from the history, summarise expired days, and report on all days."""
    graph_dir = new_folder(spark, "graph")
    StoredGraph(spark, graph_dir).backfill(read_history(spark, data_dir))
    summarise_before(spark, graph_dir, RETENTION_CUTOFF)
    return daily_overview(spark, graph_dir)


def _summary_table(keys: NodeKeys) -> Table:
    key_cols = [
        name for name in keys.measurement if name not in ("parameter", "last_updated")
    ]
    key_cols += ["parameter", "unit"]
    key_ddl = ", ".join(f"{name} string" for name in key_cols)
    return Table(
        "DailySummary",
        (*key_cols, "day"),
        f"""{key_ddl}, day date, n_measurements bigint,
        mean_value double, max_value double, summarised_at timestamp""",
        combine=lambda df, key: first_per_key(df, key, ["summarised_at"]),
        cluster_by=("day",),
    )


def _aggregate_by_day(
    nodes: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    valid_value = F.when(is_finite_non_negative(F.col("value")), F.col("value"))
    return (
        nodes.withColumn("day", measurement_day())
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_measurements"),
            F.avg(valid_value).alias("mean_value"),
            F.max(valid_value).alias("max_value"),
            *extra_aggs,
        )
    )
