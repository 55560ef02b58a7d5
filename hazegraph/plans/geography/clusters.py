"""Spatial clustering of stations into sites and cities into metropolitan areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.values import desc_nulls_last_key
from hazegraph.operators.keyed import join_lookup
from hazegraph.operators.places import located_cities, located_stations
from hazegraph.operators.spatial import with_cluster
from hazegraph.schemas import STATION_KEY
from hazegraph.sources.tables import read_cities, read_history
from hazegraph.workspace import materialize

SITE_RADIUS_KM = 0.1
METRO_RADIUS_KM = 5.0


def group_into_sites(
    history: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Label each station with its site's lowest station key and station count.

    Stations at (0, 0) are excluded because those coordinates are a placeholder, not a real site.
    """
    has_location = (F.col("latitude") != 0) | (F.col("longitude") != 0)
    stations = with_cluster(
        materialize(located_stations(history).filter(has_location)), radius_km
    )
    site_key = F.struct(*[F.col(name).alias(f"site_{name}") for name in STATION_KEY])
    sites = stations.groupBy("cluster").agg(
        F.min(site_key).alias("site"), F.count("*").alias("site_size")
    )
    return join_lookup(stations, sites, ["cluster"], "inner").select(
        *STATION_KEY, "site.*", "site_size"
    )


@query
def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations by physical site so that renamed and co-located stations count once."""
    return group_into_sites(read_history(spark, data_dir))


def group_into_metros(
    cities: DataFrame, radius_km: float = METRO_RADIUS_KM
) -> DataFrame:
    """Label each city with its metro area's most populous city, city count and population."""
    clustered = with_cluster(materialize(located_cities(cities)), radius_km)
    city_sort_key = F.struct(
        desc_nulls_last_key(F.col("population")).alias("size"),
        F.col("city_id").alias("metro_id"),
        F.col("city").alias("metro_name"),
    )
    metros = clustered.groupBy("cluster").agg(
        F.min(city_sort_key).alias("core"),
        F.count("*").alias("n_cities"),
        F.coalesce(F.sum("population"), F.lit(0.0)).alias("metro_population"),
    )
    return join_lookup(clustered, metros, ["cluster"], "inner").select(
        "city_id",
        "city",
        "core.metro_id",
        "core.metro_name",
        "n_cities",
        "metro_population",
    )


@query
def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group gazetteer cities into metropolitan areas by single-linkage clustering at 5 km."""
    return group_into_metros(read_cities(spark, data_dir))
