"""Global overview reports: latest readings, rankings, rollups and population exposure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import MICROS_PER_SECOND, micros_between
from hazegraph.functions.values import (
    round_for_comparison,
    floor_divide,
    is_finite_non_negative,
)
from hazegraph.operators.keyed import last_per_key
from hazegraph.operators.ordered import with_rank
from hazegraph.operators.places import get_latest_cities_by_name
from hazegraph.operators.readings import city_readings, daily_means, timed_measurements
from hazegraph.plans.reports.guidelines import DAILY_LIMITS
from hazegraph.schemas import FEED_CITY_KEY, STATION_KEY
from hazegraph.sources.tables import read_cities, read_history, read_snapshots
from hazegraph.workspace import materialize

MIN_RANKED_READINGS = 24

# Grouping columns for each rollup level.
ROLLUP_LEVELS = {
    "city": ("country", "region", "city"),
    "region": ("country", "region"),
    "country": ("country",),
    "world": (),
}


def latest_readings(snapshots: DataFrame, cities: DataFrame) -> DataFrame:
    """Return the latest valid measurement per city, pollutant and unit.

    Each measurement's age is relative to the most recent message.
    """
    keys = (*FEED_CITY_KEY, "parameter", "unit")
    order_by = ("measured_at", "msg_offset", "position")
    is_valid = is_finite_non_negative(F.col("value")) & (
        F.col("measured_at") <= F.col("sent_at")
    )
    valid_df = timed_measurements(snapshots, having=keys).filter(is_valid)
    latest_df = last_per_key(
        valid_df.select(*keys, *order_by, "value", "location"), keys, order_by
    )

    max_sent_at = snapshots.agg(F.max("sent_at")).scalar()
    age_minutes = floor_divide(F.col("age_micros"), 60 * MICROS_PER_SECOND).alias(
        "age_minutes"
    )
    return (
        latest_df.withColumn("age_micros", micros_between("measured_at", max_sent_at))
        .join(
            get_latest_cities_by_name(cities, "population"), list(FEED_CITY_KEY), "left"
        )
        .select(*keys, "measured_at", "value", "location", age_minutes, "population")
    )


@query
def city_latest_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading of each pollutant for every city, with the city's population."""
    return latest_readings(
        read_snapshots(spark, data_dir), read_cities(spark, data_dir)
    )


def pollution_ranking(history: DataFrame) -> DataFrame:
    """Rank cities by the average of their stations' PM2.5 means, weighting stations equally."""
    city_means_df = materialize(
        city_readings(history, ["pm25"])
        .groupBy(*FEED_CITY_KEY, "location")
        .agg(F.avg("value").alias("mean"), F.count("*").alias("n_readings"))
        .filter(F.col("n_readings") >= MIN_RANKED_READINGS)
        .groupBy(*FEED_CITY_KEY)
        .agg(F.count("*").alias("n_stations"), F.avg("mean").alias("mean_pm25"))
    )
    # Duplicate each city row to compute the global and per-country ranks in one pass.
    exploded_df = city_means_df.withColumn(
        "worldwide", F.explode(F.lit([True, False]))
    ).withColumns(
        {
            "contest": F.when(F.col("worldwide"), "").otherwise(F.col("country")),
            "score": round_for_comparison("mean_pm25"),
        }
    )
    ranked_df = with_rank(exploded_df, ["worldwide", "contest"], "score", "rank")
    return ranked_df.groupBy(*city_means_df.columns).agg(
        F.max_by("rank", "worldwide").alias("world_rank"),
        F.min_by("rank", "worldwide").alias("country_rank"),
    )


@query
def city_pollution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by PM2.5 pollution, worldwide and within their country."""
    return pollution_ranking(read_history(spark, data_dir))


def hierarchy_rollup(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate each pollutant at every level in `ROLLUP_LEVELS`, for cities in the gazetteer.

    Readings are pre-aggregated per station, so the grouping sets expand only the aggregated rows.
    """
    station_stats_df = (
        city_readings(history)
        .groupBy("parameter", *FEED_CITY_KEY, F.struct(*STATION_KEY).alias("station"))
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )
    regions_df = get_latest_cities_by_name(cities, "admin_name").withColumnRenamed(
        "admin_name", "region"
    )
    geo_cols = ROLLUP_LEVELS["city"]
    level = F.lit(list(ROLLUP_LEVELS))[sum(F.grouping(column) for column in geo_cols)]
    aggregations = {
        "n_readings": F.sum("n"),
        "n_stations": F.count_distinct("station"),
        "mean_value": F.sum("total") / F.sum("n"),
        "max_value": F.max("peak"),
    }
    return (
        station_stats_df.join(regions_df, list(FEED_CITY_KEY))
        .groupingSets(
            [("parameter", *cols) for cols in ROLLUP_LEVELS.values()],
            "parameter",
            *geo_cols
        )
        .agg(
            level.alias("level"),
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
        .select("level", "parameter", *geo_cols, *aggregations)
    )


@query
def world_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each pollutant at city, region, country and world level."""
    return hierarchy_rollup(read_history(spark, data_dir), read_cities(spark, data_dir))


def weighted_exposure(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute population-weighted PM2.5 and the population above the limit per country and day."""
    population = F.col("population")
    population_df = get_latest_cities_by_name(cities, "population").filter(
        population > 0
    )
    population_above = F.when(
        round_for_comparison("mean") > DAILY_LIMITS["pm25"], population
    ).otherwise(0.0)
    return (
        daily_means(city_readings(history, ["pm25"]), FEED_CITY_KEY)
        .join(population_df, list(FEED_CITY_KEY))
        .groupBy("country", "day")
        .agg(
            F.count("*").alias("n_cities"),
            F.sum(population).alias("population"),
            (F.sum(F.col("mean") * population) / F.sum(population)).alias(
                "weighted_pm25"
            ),
            F.sum(population_above).alias("population_above"),
        )
    )


@query
def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily population-weighted PM2.5 exposure."""
    return weighted_exposure(
        read_history(spark, data_dir), read_cities(spark, data_dir)
    )
