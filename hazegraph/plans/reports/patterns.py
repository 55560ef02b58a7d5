"""Patterns in each city's readings: daily cycles, trends and correlations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.geo import has_valid_coordinates
from hazegraph.functions.robust import theil_sen_slope
from hazegraph.functions.times import hour_of_day, is_weekend, solar_hour
from hazegraph.operators.keyed import all_not_null
from hazegraph.operators.readings import city_readings, daily_means
from hazegraph.schemas import FEED_CITY_KEY
from hazegraph.sources.tables import read_history

MIN_TREND_DAYS = 7
MIN_CORRELATED_PAIRS = 24

# Slopes and correlations this close to zero are treated as floating-point error.
_EPSILON = 1e-9


def local_readings(history: DataFrame, *parameters: str) -> DataFrame:
    """Return city readings with `local_hour` and `weekend` derived from the snapshot longitude."""
    hour = solar_hour("measured_at", F.col("longitude"))
    cleaned_df = history.withColumn(
        "longitude", F.when(has_valid_coordinates(), F.col("longitude"))
    )
    readings_df = city_readings(cleaned_df, parameters, ["longitude"]).filter(
        all_not_null("longitude")
    )
    return readings_df.withColumns(
        {"weekend": is_weekend(hour), "local_hour": hour_of_day(hour)}
    )


def daily_cycle(history: DataFrame) -> DataFrame:
    """Average readings per city, pollutant and local hour, separately for weekdays and weekends."""
    return (
        local_readings(history)
        .groupBy(*FEED_CITY_KEY, "parameter", "weekend", "local_hour")
        .agg(F.count("*").alias("n_readings"), F.avg("value").alias("mean_value"))
    )


@query
def city_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean pollutant levels by local hour, for weekdays and weekends."""
    return daily_cycle(read_history(spark, data_dir))


def trends(history: DataFrame) -> DataFrame:
    """Compute the Theil-Sen slope of the daily means per city and pollutant.

    A series has one point per calendar day regardless of reading volume, so it fits in one row.
    """
    point = F.struct(F.unix_date("day").alias("day"), "mean")
    return (
        daily_means(city_readings(history), [*FEED_CITY_KEY, "parameter"])
        .groupBy(*FEED_CITY_KEY, "parameter")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.collect_list(point).alias("series"),
        )
        .filter(F.col("n_days") >= MIN_TREND_DAYS)
        .withColumn(
            "slope_per_day", _snap_to_zero(theil_sen_slope("series.day", "series.mean"))
        )
        .drop("series")
    )


@query
def city_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's pollutant trends with a slope that is robust to outlier days."""
    return trends(read_history(spark, data_dir))


def correlations(history: DataFrame) -> DataFrame:
    """Correlate each pollutant pair per city, matching readings on station and timestamp."""
    # A station has one reading per parameter and timestamp, so the collected arrays stay small.
    grouped_df = (
        city_readings(history, carry=["day"])
        .groupBy("measured_at", "location", *FEED_CITY_KEY, "day")
        .agg(
            F.sort_array(F.collect_list(F.struct("parameter", "value"))).alias(
                "readings"
            )
        )
    )
    remaining_readings = F.slice("readings", F.col("index") + 2, F.size("readings"))
    pairs_df = grouped_df.select(
        "*", F.posexplode("readings").alias("index", "a")
    ).select(*FEED_CITY_KEY, "a", F.explode(remaining_readings).alias("b"))
    a, b = F.col("a.value"), F.col("b.value")
    has_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        pairs_df.groupBy(
            *FEED_CITY_KEY,
            F.col("a.parameter").alias("parameter_a"),
            F.col("b.parameter").alias("parameter_b"),
        )
        .agg(
            F.count("*").alias("n_pairs"),
            F.when(has_variance, _snap_to_zero(pearson)).alias("correlation"),
        )
        .filter(F.col("n_pairs") >= MIN_CORRELATED_PAIRS)
    )


@query
def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of pollutants in each city."""
    return correlations(read_history(spark, data_dir))


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
