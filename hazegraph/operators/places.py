"""Deduplicate city messages and station snapshots to get the latest state of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegraph.functions.geo import has_valid_coordinates
from hazegraph.operators.keyed import all_not_null, last_per_key
from hazegraph.schemas import FEED_CITY_KEY, COORDINATE_KEY, STATION_KEY


def get_latest_cities_by_id(cities: DataFrame) -> DataFrame:
    """Return the latest decoded message for each gazetteer `id`."""
    records = cities.select(
        "id", "msg_offset", "city", "iso2", "population", *COORDINATE_KEY
    )
    return last_per_key(
        records.filter(all_not_null("id")), ["id"], ["msg_offset"]
    ).drop("msg_offset")


def located_cities(cities: DataFrame) -> DataFrame:
    """Return cities whose latest record has a name and valid coordinates, keyed by `city_id`."""
    return (
        get_latest_cities_by_id(cities)
        .filter(all_not_null("city") & has_valid_coordinates())
        .withColumns({name: F.col(name).cast("double") for name in COORDINATE_KEY})
        .withColumnRenamed("id", "city_id")
    )


def get_latest_cities_by_name(cities: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the latest message for each feed key (`city` and `country` code)."""
    records = cities.select(
        F.col("iso2").alias("country"), "city", "msg_offset", *columns
    )
    latest = last_per_key(
        records.filter(all_not_null(*FEED_CITY_KEY)), FEED_CITY_KEY, ["msg_offset"]
    )
    return latest.drop("msg_offset")


def get_latest_stations(history: DataFrame) -> DataFrame:
    """Return each station's city and coordinates from its latest snapshot, even if invalid."""
    snapshots = history.filter(all_not_null(*STATION_KEY)).select(
        *STATION_KEY, "snapshot_id", "city", *COORDINATE_KEY
    )
    return last_per_key(snapshots, STATION_KEY, ["snapshot_id"]).drop("snapshot_id")


def located_stations(history: DataFrame) -> DataFrame:
    """Return the latest valid coordinates reported by each station."""
    return get_latest_stations(history.filter(has_valid_coordinates())).drop("city")
