"""Decode messages into flat rows. All transformations support batch and streaming DataFrames.

A *flat snapshot* has the columns city, country, location, latitude, longitude and measurements,
plus any ingestion metadata columns.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegraph import schemas
from hazegraph.functions.json_text import (
    decode_object,
    extract_array_elements,
    decode_utf8,
)
from hazegraph.functions.responses import succeeded
from hazegraph.functions.times import utc_day
from hazegraph.operators.keyed import with_column_evaluated_once


def flatten_coordinates(snapshots: DataFrame) -> DataFrame:
    """Flatten the `coordinates` struct of nested snapshots, such as the landed history."""
    return snapshots.select("*", "coordinates.*").drop("coordinates")


def decode_snapshots(messages: DataFrame) -> DataFrame:
    """Add each `payload`'s flat snapshot columns (null if malformed) and a `well_formed` flag."""
    # A single non-object element makes the parser reject the whole array. Only in that case,
    # fall back to decoding each element separately.
    snapshots = _decode_flat(messages, schemas.SNAPSHOT_SCHEMA)
    return snapshots.withColumn(
        "measurements", F.coalesce("measurements", _decode_measurements_leniently())
    )


# These two expressions are cached because building them takes hundreds of JVM calls.
@cache
def _decode_payload(schema: str) -> Column:
    return decode_object(decode_utf8(F.col("payload")), schema)


@cache
def _decode_measurements_leniently() -> Column:
    elements = extract_array_elements(decode_utf8(F.col("payload")), "measurements")
    return F.transform(
        elements, lambda element: decode_object(element, schemas.MEASUREMENT_SCHEMA)
    )


def decode_stations(messages: DataFrame) -> DataFrame:
    """Decode messages like `decode_snapshots`, but skip parsing the measurements."""
    return _decode_flat(messages, schemas.SNAPSHOT_STATION_SCHEMA)


def describe_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """Select the decoded `columns` and `n_measurements`; the raw text is available as `message`."""
    extra_cols = F.col("payload").cast("string").alias("message"), measurement_count()
    return (
        decode_snapshots(messages)
        .select("*", *extra_cols)
        .select(*columns, "n_measurements")
    )


def _decode_flat(messages: DataFrame, schema: str) -> DataFrame:
    well_formed = F.col("_snapshot").isNotNull().alias("well_formed")
    decoded = with_column_evaluated_once(messages, "_snapshot", _decode_payload(schema))
    return flatten_coordinates(
        decoded.select(*messages.columns, well_formed, "_snapshot.*")
    )


def decode_cities(messages: DataFrame) -> DataFrame:
    """Replace `payload` with the decoded city columns, renaming `name` to `city`."""
    return with_column_evaluated_once(
        messages, "_city", _decode_payload(schemas.CITY_SCHEMA)
    ).select(
        *messages.drop("payload").columns,
        F.col("_city.name").alias("city"),
        F.coalesce("_city.asciiName", "_city.city_ascii").alias("ascii_name"),
        "_city.latitude",
        "_city.longitude",
        "_city.country",
        "_city.iso2",
        "_city.iso3",
        F.coalesce("_city.adminName", "_city.admin_name").alias("admin_name"),
        "_city.capital",
        "_city.population",
        "_city.id",
    )


def explode_responses(responses: DataFrame) -> DataFrame:
    """Explode each API response's `body` into one row per result, with `position` and `message`.

    A response without results yields one row with both set to null. Its `problem` is `failed` for
    a failed request, `unreadable` for an unparseable body, or null if `n_results` is simply zero.
    """
    results = F.when(succeeded(), extract_array_elements(F.col("body"), "results"))
    problem = F.when(~succeeded(), "failed").when(
        F.col("results").isNull(), "unreadable"
    )
    decoded = responses.withColumn("results", results).withColumn("problem", problem)
    decoded = decoded.withColumn("n_results", F.array_size("results"))
    exploded = decoded.select(
        "*", F.posexplode_outer("results").alias("position", "message")
    )
    return exploded.drop("body", "results")


def explode_measurements(snapshots: DataFrame) -> DataFrame:
    """Return one row per measurement, with its `position`; null elements yield null fields."""
    exploded = snapshots.select(
        "*", F.posexplode("measurements").alias("position", "_element")
    )
    return exploded.select(
        *snapshots.drop("measurements", "payload").columns,
        "position",
        F.col("_element.lastUpdated").alias("last_updated"),
        "_element.parameter",
        "_element.value",
        "_element.unit",
    )


def to_station_records(snapshots: DataFrame, arrival_time_col: str) -> DataFrame:
    """Select each snapshot's archived fields and the UTC arrival `day` it is stored under."""
    return snapshots.select(
        *schemas.RECORD_FIELDS, utc_day(arrival_time_col).alias("day")
    )


def measurement_count() -> Column:
    """Return `n_measurements`, the size of the `measurements` array, or null if it is missing."""
    return F.array_size("measurements").alias("n_measurements")
