"""Find the most frequent cities (heavy hitters) in the snapshot stream with a fixed-size summary.

Uses a Misra-Gries summary, merged per micro-batch as in Agarwal et al., "Mergeable Summaries"
(PODS 2012). It undercounts a city by at most `total_rows / (MAX_COUNTERS + 1)`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hazegraph.catalog import query
from hazegraph.operators.keyed import all_not_null
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.sources.tables import stream_table
from hazegraph.streaming.runtime import start_store_updates
from hazegraph.workspace import materialize, new_folder

MAX_COUNTERS = 2_000

# With an error under 0.05%, every city with at least 0.15% of rows is reported and none below 0.1%.
MIN_REPORTED_SHARE = 0.001

_SUMMARY_TABLE = Table(
    "summary",
    ("summary",),
    "summary string, total_rows bigint, counters array<struct<approx_rows: bigint, city: string>>",
)


def start_busiest_cities(
    snapshots: DataFrame,
    output: str,
    interval: str | None = None,
    counters: int = MAX_COUNTERS,
) -> StreamingQuery:
    """Maintain a summary of at most `counters` cities for a stream with a `city` column."""
    cities = snapshots.select("city").filter(all_not_null("city"))
    return start_store_updates(
        cities, output, partial(_merge_batch, size=counters), interval
    )


def _merge_batch(txn: Transaction, cities: DataFrame, size: int) -> None:
    summary = txn.read(_SUMMARY_TABLE)
    batch_counts = materialize(
        cities.groupBy("city").agg(F.count("*").alias("approx_rows"))
    )
    totals = summary.select("total_rows").union(batch_counts.select("approx_rows"))
    top_counters = (
        batch_counts.unionByName(summary.select(F.inline("counters")))
        .groupBy("city")
        .agg(F.sum("approx_rows").alias("approx_rows"))
        .orderBy(F.desc("approx_rows"), "city")
        .limit(size + 1)
        .agg(F.collect_list(F.struct("approx_rows", "city")).alias("counters"))
    )
    # If the summary is over capacity, subtract the minimum from every counter to evict the smallest.
    decrement = F.when(
        F.size("counters") > size, F.array_min("counters.approx_rows")
    ).otherwise(0)
    decremented = F.transform(
        "counters",
        lambda counter: counter.withField(
            "approx_rows", counter["approx_rows"] - F.col("cut")
        ),
    )
    merged = top_counters.withColumn("cut", decrement).select(
        F.lit("cities").alias("summary"),
        totals.agg(F.sum("total_rows")).scalar().alias("total_rows"),
        F.filter(decremented, lambda counter: counter["approx_rows"] > 0).alias(
            "counters"
        ),
    )
    txn.upsert(_SUMMARY_TABLE, merged)


def read_busiest_cities(
    spark: SparkSession, output: str, share: float = MIN_REPORTED_SHARE
) -> DataFrame:
    """Read the cities whose estimated count is at least `share` of the exact total."""
    counters = (
        Store(spark, output)
        .read(_SUMMARY_TABLE)
        .select(F.inline("counters"), "total_rows")
    )
    heavy_hitters = counters.filter(F.col("approx_rows") / F.col("total_rows") >= share)
    return heavy_hitters.select("city", "approx_rows", "total_rows")


@query
def approx_busiest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for cities with roughly 0.1% or more of all snapshots."""
    output = new_folder(spark, "busiest-cities")
    snapshots = stream_table(spark, data_dir, "station_snapshots")
    start_busiest_cities(snapshots, output).awaitTermination()
    return read_busiest_cities(spark, output)
