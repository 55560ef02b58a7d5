"""Offline reverse geocoding using the nearest gazetteer city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.geo import UNRESOLVED, has_valid_coordinates
from hazegraph.functions.responses import succeeded
from hazegraph.operators.keyed import last_per_key, join_lookup
from hazegraph.operators.places import located_cities
from hazegraph.operators.spatial import nearest
from hazegraph.plans.geocoding.csv_files import enrich_csv
from hazegraph.plans.geocoding.service import extract_place_names
from hazegraph.schemas import COORDINATE_KEY, STATION_KEY
from hazegraph.sinks.files import replace_csv
from hazegraph.sources.tables import read_cities, read_stations, read_table, spread
from hazegraph.workspace import materialize, new_folder

RADIUS_KM = 25.0

# Placeholders, besides null, that the feed uses when a station's city is unknown.
MISSING_CITY_VALUES = ("", "N/A")


def with_nearest_city(
    points: DataFrame, cities: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Add `city`, `city_id` and `distance_km`; the city is `---` if none lies within the radius."""
    targets = located_cities(cities).select("city_id", "city", *COORDINATE_KEY)
    matches = nearest(
        points.filter(has_valid_coordinates()), targets, ["city_id"], radius_km
    )
    enriched = join_lookup(points, matches, COORDINATE_KEY).fillna({"city": UNRESOLVED})
    return enriched.select(*points.columns, "city", "city_id", "distance_km")


def add_nearest_city_to_csv(
    input_path: str, output_path: str, cities: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Enrich a coordinates CSV with the nearest city, and return the written output."""
    return enrich_csv(
        cities.sparkSession,
        input_path,
        output_path,
        lambda points: with_nearest_city(points, cities, radius_km),
    )


@query
def coordinates_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each point to the nearest gazetteer city within 25 km, and write the result as CSV."""
    points = read_table(spark, data_dir, "coordinate_points")
    enriched = with_nearest_city(points, read_cities(spark, data_dir))
    return replace_csv(enriched, new_folder(spark, "nearest-city"))


def fill_missing_cities(
    snapshots: DataFrame, cities: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Fill a missing `city` with the nearest city in the same country, and add `city_source`."""
    snapshots = materialize(snapshots)
    is_missing = F.col("city").isNull() | F.col("city").isin(*MISSING_CITY_VALUES)
    without_city = snapshots.filter(is_missing).drop("city")
    targets = (
        located_cities(cities).drop("population").withColumnRenamed("iso2", "country")
    )
    probes = without_city.filter(has_valid_coordinates())
    matches = nearest(probes, targets, ["city_id"], radius_km, on=["country"])

    join_keys = ["country", *COORDINATE_KEY]
    city_source = F.when(F.col("city").isNull(), "none").otherwise("nearest")
    filled = join_lookup(without_city, matches.select(*join_keys, "city"), join_keys)
    with_city = snapshots.filter(~is_missing).withColumn("city_source", F.lit("feed"))
    return with_city.unionByName(filled.withColumn("city_source", city_source))


@query
def station_city_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshot messages, filling missing cities with the nearest in the same country."""
    snapshots = read_stations(spark, data_dir).select(
        "msg_offset", *STATION_KEY, "city", *COORDINATE_KEY
    )
    return fill_missing_cities(snapshots, read_cities(spark, data_dir)).drop(
        *COORDINATE_KEY
    )


def gazetteer_agreement(
    responses: DataFrame, cities: DataFrame, radius_km: float = RADIUS_KM
) -> DataFrame:
    """Count geocoded places, those with a name, and those whose name matches the nearest city.

    Counts are grouped by the country of the nearest gazetteer city.
    """
    geocoded = extract_place_names(
        responses.filter(succeeded() & has_valid_coordinates())
    )
    name = F.when(
        (F.col("taken_from") != "none") & (F.col("place") != ""), F.col("place")
    )
    places = materialize(
        last_per_key(
            geocoded.select(*COORDINATE_KEY, "request_id", name.alias("name")),
            COORDINATE_KEY,
            ["request_id"],
        )
    )
    matches = nearest(
        places, located_cities(cities).drop("population"), ["city_id"], radius_km
    )
    return (
        places.join(matches, list(COORDINATE_KEY), "left")
        .groupBy("iso2")
        .agg(
            F.count("*").alias("n_places"),
            F.count("name").alias("n_named"),
            F.count_if(F.col("name") == F.col("city")).alias("n_agree"),
        )
    )


@query
def geocoder_gazetteer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the geocoder result matches the nearest gazetteer city, per country."""
    responses = spread(read_table(spark, data_dir, "geocoder_responses"))
    return gazetteer_agreement(responses, read_cities(spark, data_dir))
