"""Validate the feed's city names and station coordinates against the gazetteer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.geo import has_valid_coordinates
from hazegraph.functions.text import fold_name, one_edit_patterns
from hazegraph.functions.values import desc_nulls_last_key
from hazegraph.operators.keyed import all_not_null, first_per_key, join_lookup
from hazegraph.operators.places import (
    get_latest_cities_by_id,
    get_latest_stations,
    located_cities,
)
from hazegraph.operators.spatial import nearest
from hazegraph.schemas import FEED_CITY_KEY, COORDINATE_KEY, STATION_KEY
from hazegraph.sources.tables import read_cities, read_history
from hazegraph.workspace import materialize, materialize_all

PLAUSIBLE_KM = 50.0


def match_city_names(history: DataFrame, cities: DataFrame) -> DataFrame:
    """Fuzzy-match each city name in the feed to a gazetteer city in the same country.

    Normalized names must be within one edit. Candidates are ranked by fewest edits, then largest
    population, then smallest id. Only the top city per country and pattern is kept, which avoids
    join fan-out on common names.
    """
    feed_names = materialize(
        history.filter(all_not_null(*FEED_CITY_KEY)).select(*FEED_CITY_KEY).distinct()
    )
    gazetteer = get_latest_cities_by_id(cities).select(
        F.col("iso2").alias("country"),
        fold_name("city").alias("folded_name"),
        desc_nulls_last_key(F.col("population")).alias("size"),
        F.col("id").alias("city_id"),
        F.col("city").alias("matched_name"),
    )
    gazetteer_patterns = _with_edit_patterns(gazetteer, "folded_name")
    feed_patterns = _with_edit_patterns(
        feed_names.withColumn("folded_city", fold_name("city")), "folded_city"
    )
    candidates = feed_patterns.join(
        first_per_key(
            gazetteer_patterns, ["country", "pattern"], ["size", "city_id"]
        ).drop("edits"),
        ["country", "pattern"],
    )
    best_candidates = first_per_key(
        candidates, FEED_CITY_KEY, ["edits", "size", "city_id"]
    )
    matches = best_candidates.select(*FEED_CITY_KEY, "city_id", "matched_name", "edits")
    return feed_names.join(matches, list(FEED_CITY_KEY), "left")


def _with_edit_patterns(df: DataFrame, name_col: str) -> DataFrame:
    """Explode each name into an exact-match row (0 `edits`) and one row per one-edit pattern."""
    name = F.col(name_col)
    exact_pattern = F.array(F.unhex(F.sha1(name)))
    patterns = F.when(name != "", F.concat(exact_pattern, one_edit_patterns(name)))
    exploded = df.select("*", F.posexplode(patterns).alias("edits", "pattern")).drop(
        name_col
    )
    return exploded.withColumn("edits", F.least("edits", F.lit(1)))


@query
def city_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the feed's city names to the gazetteer, tolerating case, accents, padding and typos."""
    return match_city_names(read_history(spark, data_dir), read_cities(spark, data_dir))


def validate_station_positions(
    history: DataFrame, cities: DataFrame, max_distance_km: float = PLAUSIBLE_KM
) -> DataFrame:
    """Validate each station's latest coordinates against the nearest city with a matching name."""
    stations, city_locations = materialize_all(
        get_latest_stations(history), located_cities(cities)
    )
    targets = city_locations.select(
        F.col("iso2").alias("country"), "city", "city_id", *COORDINATE_KEY
    )

    position_keys = [*FEED_CITY_KEY, *COORDINATE_KEY]
    reported_positions = stations.select(*position_keys)
    probes = reported_positions.unionByName(_swap_lat_lon(reported_positions)).filter(
        has_valid_coordinates()
    )
    matches = materialize(nearest(probes, targets, ["city_id"], on=FEED_CITY_KEY))
    swapped_matches = _swap_lat_lon(matches).select(
        *position_keys, F.col("distance_km").alias("swapped_km")
    )
    known_names = (
        targets.select(*FEED_CITY_KEY).distinct().withColumn("known", F.lit(True))
    )

    for lookup, join_keys in [
        (known_names, FEED_CITY_KEY),
        (matches, position_keys),
        (swapped_matches, position_keys),
    ]:
        stations = join_lookup(stations, lookup, join_keys)
    verdict = _classify_position(max_distance_km).alias("verdict")
    return stations.select(*STATION_KEY, "city", "city_id", "distance_km", verdict)


def _swap_lat_lon(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"latitude": F.col("longitude"), "longitude": F.col("latitude")}
    )


def _classify_position(max_distance_km: float) -> Column:
    return (
        F.when(F.col("known").isNull(), "no_city")
        .when(F.col("distance_km") <= max_distance_km, "ok")
        .when(F.col("swapped_km") <= max_distance_km, "swapped")
        .when(~has_valid_coordinates(), "bad_coordinates")
        .otherwise("far")
    )


@query
def station_position_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each station is near its reported city, and detect swapped coordinates."""
    return validate_station_positions(
        read_history(spark, data_dir), read_cities(spark, data_dir)
    )
