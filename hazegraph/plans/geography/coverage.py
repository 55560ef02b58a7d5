"""Station coverage and interpolated PM2.5 estimates for gazetteer cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.concurrency import run_concurrently
from hazegraph.operators.keyed import join_lookup
from hazegraph.operators.places import located_cities, located_stations
from hazegraph.operators.readings import mass_readings
from hazegraph.operators.spatial import nearest, sum_within_radius
from hazegraph.schemas import COORDINATE_KEY, STATION_KEY
from hazegraph.sources.tables import read_cities, read_history
from hazegraph.workspace import materialize, materialize_all

COVERAGE_RADIUS_KM = 25.0

IDW_RADIUS_KM = 50.0
IDW_MAX_STATIONS = 5


def estimate_city_pm25(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Estimate city PM2.5 from the nearest stations' means, weighted by inverse squared distance."""
    station_means = (
        mass_readings(history, ["pm25"])
        .groupBy(*STATION_KEY)
        .agg(F.avg("value").alias("mean"))
    )
    stations = located_stations(history).join(station_means, list(STATION_KEY))
    city_points = materialize(
        located_cities(cities).select("city_id", "city", *COORDINATE_KEY)
    )
    # Clamp distances to at least 1 km so that a very close station cannot dominate the estimate.
    weight = 1 / F.greatest("distance_km", F.lit(1.0)) ** 2
    estimates = (
        nearest(city_points, stations, STATION_KEY, IDW_RADIUS_KM, IDW_MAX_STATIONS)
        .groupBy(*COORDINATE_KEY)
        .agg(
            F.count("*").cast("int").alias("n_stations"),
            F.min("distance_km").alias("nearest_km"),
            (F.sum(F.col("mean") * weight) / F.sum(weight)).alias("pm25_estimate"),
        )
    )
    return join_lookup(city_points, estimates, COORDINATE_KEY, "inner").drop(
        *COORDINATE_KEY
    )


@query
def city_estimate_from_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 from nearby stations for gazetteer cities, including unmonitored ones."""
    return estimate_city_pm25(
        read_history(spark, data_dir), read_cities(spark, data_dir)
    )


def city_coverage(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Count the stations in each city's coverage radius and find the nearest at any distance."""
    stations, city_points = materialize_all(
        located_stations(history), located_cities(cities)
    )
    station_counts, nearest_stations = run_concurrently(
        history.sparkSession,
        lambda: sum_within_radius(city_points, stations, F.lit(1), COVERAGE_RADIUS_KM),
        lambda: nearest(city_points, stations, STATION_KEY),
    )
    return join_lookup(
        city_points,
        nearest_stations.join(station_counts, list(COORDINATE_KEY), "left"),
        COORDINATE_KEY,
    ).select(
        "city_id",
        "city",
        "population",
        F.coalesce("total", F.lit(0)).alias("n_within_25km"),
        F.col("country").alias("station_country"),
        F.col("location").alias("station_location"),
        F.col("distance_km").alias("nearest_km"),
    )


@query
def monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gazetteer city's nearby station count and distance to the nearest station."""
    return city_coverage(read_history(spark, data_dir), read_cities(spark, data_dir))
