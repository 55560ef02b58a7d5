"""Nearest-neighbour search for cities with similar daily PM2.5 levels."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.operators.neighbours import find_nearest_neighbours
from hazegraph.operators.readings import city_readings, daily_means
from hazegraph.schemas import FEED_CITY_KEY
from hazegraph.sources.tables import read_history

FIRST_DAY = date(2024, 2, 26)
N_DAYS = 14
N_SIMILAR = 5


def find_similar_cities(
    history: DataFrame, first_day: date, n_days: int = N_DAYS, k: int = N_SIMILAR
) -> DataFrame:
    """Find each city's `k` nearest neighbours by daily mean PM2.5.

    Only cities with a mean for every day of the period are included.
    """
    vectors_df = (
        daily_means(city_readings(history, ["pm25"]), FEED_CITY_KEY)
        .filter(F.col("day").between(first_day, first_day + timedelta(n_days - 1)))
        .groupBy(F.struct(*FEED_CITY_KEY).alias("id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "mean")))["mean"].alias(
                "vector"
            )
        )
        .filter(F.size("vector") == n_days)
    )
    return find_nearest_neighbours(vectors_df, k).select(
        "id.*",
        "rank",
        *[
            F.col(f"neighbour.{name}").alias(f"similar_{name}")
            for name in FEED_CITY_KEY
        ],
        "distance",
    )


@query
def approx_similar_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city, find the five cities with the most similar daily PM2.5 levels."""
    return find_similar_cities(read_history(spark, data_dir), FIRST_DAY)
