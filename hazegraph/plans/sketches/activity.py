"""Approximate distinct counts and percentiles of the raw history using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import utc_day
from hazegraph.functions.values import is_finite_non_negative
from hazegraph.operators.decoding import explode_measurements
from hazegraph.operators.keyed import all_not_null
from hazegraph.schemas import STATION_KEY
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import new_folder

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 %.
HLL_BITS = 14

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def activity_sketches(history: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of stations and measurements per country and ingestion day."""
    exploded_df = history.filter(all_not_null(*STATION_KEY)).select(
        *STATION_KEY,
        utc_day("received_at").alias("day"),
        F.inline_outer("measurements"),
    )
    key_cols = ("parameter", "lastUpdated")
    measurement_hash = F.when(
        all_not_null(*key_cols), F.xxhash64(*STATION_KEY, *key_cols)
    )
    return exploded_df.groupBy("country", "day").agg(
        F.hll_sketch_agg(F.xxhash64(*STATION_KEY), HLL_BITS).alias("stations"),
        F.hll_sketch_agg(measurement_hash, HLL_BITS).alias("measurements"),
    )


def activity_totals(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate counts per country and day, per country, per day and overall."""

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")

    return sketches.cube("country", "day").agg(
        estimate_distinct("stations"), estimate_distinct("measurements")
    )


@query
def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations and measurements by country and day, with subtotals and totals."""
    sketches_df = activity_sketches(read_history(spark, data_dir))
    return activity_totals(
        write_table(sketches_df, new_folder(spark, "activity-sketches"))
    )


def value_percentiles(history: DataFrame) -> DataFrame:
    """Count valid values and estimate percentiles per parameter and unit, without deduplicating."""
    measurements_df = explode_measurements(history)
    estimates = F.percentile_approx("value", list(PERCENTILES.values()), RANK_ACCURACY)
    return (
        measurements_df.filter(
            all_not_null("parameter", "unit") & is_finite_non_negative(F.col("value"))
        )
        .groupBy("parameter", "unit")
        .agg(
            F.count("*").alias("n_values"),
            *[estimates[index].alias(name) for index, name in enumerate(PERCENTILES)],
        )
    )


@query
def approx_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate global percentiles of each pollutant's raw values, for thresholds and map scales."""
    return value_percentiles(read_history(spark, data_dir))
