"""Daily and hourly city-level tables for dashboards and exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour, hour_start
from hazegraph.operators.keyed import all_not_null
from hazegraph.operators.quantiles import compute_quantiles
from hazegraph.operators.readings import city_readings, parameter_mean, readings
from hazegraph.schemas import FEED_CITY_KEY
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co")


def daily_statistics(history: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and exact quantiles per city, parameter, unit and day."""
    keys = [*FEED_CITY_KEY, "parameter", "unit", "day"]
    values = materialize(
        readings(history, ["city", "day"])
        .filter(all_not_null("city"))
        .select(*keys, "location", "value")
        # Cluster rows by group so that the repeated key columns compress well.
        .sortWithinPartitions(F.xxhash64(*keys))
    )
    summary = values.groupBy(*keys).agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("location").alias("n_stations"),
        F.min("value").alias("min_value"),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("max_value"),
    )
    quantiles = {"median_value": 0.5, "p95_value": 0.95}
    return summary.join(compute_quantiles(values, keys, "value", quantiles), keys)


def write_daily_statistics(history: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `daily_statistics`, and read it back."""
    return write_table(daily_statistics(history), path, replace=True)


@query
def city_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table of daily statistics per city and pollutant, and read it back."""
    return write_daily_statistics(
        read_history(spark, data_dir), new_folder(spark, "city-daily")
    )


def pivot_hourly_means(history: DataFrame) -> DataFrame:
    """Pivot to one row per city and hour, with a mean column per pollutant and a station count."""
    # Including day in the grouping key lets each task deduplicate stations without a shuffle.
    return (
        city_readings(history, POLLUTANTS, ["day"])
        .groupBy(
            *FEED_CITY_KEY,
            "day",
            hour_start(epoch_hour("measured_at")).alias("hour_start"),
        )
        .agg(
            *[parameter_mean(name).alias(name) for name in POLLUTANTS],
            F.count_distinct("location").alias("n_stations"),
        )
        .drop("day")
    )


@query
def city_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly table per city with one column per pollutant, and read it back."""
    return write_table(
        pivot_hourly_means(read_history(spark, data_dir)),
        new_folder(spark, "city-wide"),
    )
