"""Resolve each station to a gazetteer city by exact name, fuzzy name or position.

The graph links by exact name only, which drops every station whose city is missing or misspelt
and can match a distant city with the same name. Here name and position must agree when both exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.concurrency import run_concurrently
from hazegraph.functions.geo import distance_km, has_valid_coordinates
from hazegraph.operators.keyed import join_lookup
from hazegraph.operators.places import get_latest_stations, located_cities
from hazegraph.operators.spatial import nearest
from hazegraph.plans.gazetteer.matching import PLAUSIBLE_KM, match_city_names
from hazegraph.plans.geocoding.nearest_city import RADIUS_KM
from hazegraph.schemas import FEED_CITY_KEY, COORDINATE_KEY, STATION_KEY
from hazegraph.sources.tables import read_cities, read_history
from hazegraph.workspace import materialize_all


def resolve_stations(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each station's latest record with a `city_id` and the first `method` that matched.

    name: the nearest city with the exact name and country, within `PLAUSIBLE_KM`.
    spelling: the best match within one edit, unless valid coordinates put it beyond `PLAUSIBLE_KM`.
    position: the nearest city within `RADIUS_KM`, regardless of name and country.
    none: no match.
    """
    stations, city_locations = materialize_all(
        get_latest_stations(history), located_cities(cities)
    )
    probes = stations.filter(has_valid_coordinates())
    targets = city_locations.select(
        F.col("iso2").alias("country"), "city", "city_id", *COORDINATE_KEY
    )
    by_name, by_spelling, by_position = run_concurrently(
        history.sparkSession,
        lambda: nearest(probes, targets, ["city_id"], PLAUSIBLE_KM, on=FEED_CITY_KEY),
        lambda: match_city_names(stations, cities).join(
            targets.drop(*FEED_CITY_KEY), "city_id"
        ),
        lambda: nearest(
            probes,
            city_locations.select("city_id", *COORDINATE_KEY),
            ["city_id"],
            RADIUS_KM,
        ),
    )

    lookups = {
        "name": (by_name, [*FEED_CITY_KEY, *COORDINATE_KEY]),
        "spelling": (by_spelling, FEED_CITY_KEY),
        "position": (by_position, COORDINATE_KEY),
    }
    for method, (matches, join_keys) in lookups.items():
        candidate = F.struct(
            "city_id", F.lit(method).alias("method"), *COORDINATE_KEY
        ).alias(method)
        stations = join_lookup(
            stations, matches.select(*join_keys, candidate), join_keys
        )

    spelling_distance_km = distance_km(
        *map(F.col, COORDINATE_KEY),
        *[F.col("spelling")[axis] for axis in COORDINATE_KEY]
    )
    spelling_match = F.when(
        ~has_valid_coordinates() | (spelling_distance_km <= PLAUSIBLE_KM),
        F.col("spelling"),
    )
    resolved = stations.withColumn(
        "link", F.coalesce("name", spelling_match, "position")
    )
    links = resolved.select(*STATION_KEY, "city", "link.city_id", "link.method")
    return links.fillna({"method": "none"})


@query
def station_city_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each station's gazetteer city by exact name, then by spelling, then by position."""
    return resolve_stations(read_history(spark, data_dir), read_cities(spark, data_dir))
