"""Reverse geocoding of coordinates to place names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.geo import UNRESOLVED, has_valid_coordinates
from hazegraph.functions.responses import (
    address_of,
    is_settled,
    place_name,
    place_source,
    succeeded,
)
from hazegraph.operators.keyed import (
    all_not_null,
    last_per_key,
    join_lookup,
    with_column_evaluated_once,
)
from hazegraph.operators.ordered import with_row_number
from hazegraph.plans.geocoding.csv_files import enrich_csv
from hazegraph.schemas import COORDINATE_KEY
from hazegraph.sources.answers import AnswerStore
from hazegraph.sources.geocoders import (
    Geocoder,
    RecordedGeocoder,
    ReplayedGeocoder,
    get_configured_geocoder,
)
from hazegraph.sources.tables import read_history, read_table, spread
from hazegraph.workspace import materialize, new_folder, shared_folder


def extract_place_names(responses: DataFrame) -> DataFrame:
    """Add each response's `place` name and the address field it came from (`taken_from`)."""
    address = F.col("address")
    parsed = with_column_evaluated_once(
        responses, "address", F.when(succeeded(), address_of(F.col("body")))
    )
    with_place = parsed.withColumns(
        {"place": place_name(address), "taken_from": place_source(address)}
    )
    return with_place.drop("address")


@query
def geocoder_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city from each recorded geocoder response, falling back to the town."""
    place_names = extract_place_names(
        spread(read_table(spark, data_dir, "geocoder_responses"))
    )
    return place_names.select("request_id", *COORDINATE_KEY, "place", "taken_from")


def with_geocoded_city(points: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Add `city` from the latest successful response, geocoding each distinct coordinate once."""
    responses = geocoder(
        points.filter(all_not_null(*COORDINATE_KEY)).select(*COORDINATE_KEY).distinct()
    )
    place_names = _latest_place_names(responses.filter(succeeded()))
    return join_lookup(points, place_names, COORDINATE_KEY).fillna({"city": UNRESOLVED})


def _latest_place_names(responses: DataFrame) -> DataFrame:
    place_names = extract_place_names(responses).select(
        *COORDINATE_KEY, "request_id", F.col("place").alias("city")
    )
    return last_per_key(place_names, COORDINATE_KEY, ["request_id"]).drop("request_id")


def geocode_csv(
    spark: SparkSession, input_path: str, output_path: str, geocoder: Geocoder
) -> DataFrame:
    """Write a copy of a coordinates CSV with a `city` column, then read it back and return it."""
    return enrich_csv(
        spark,
        input_path,
        output_path,
        lambda points: with_geocoded_city(points, geocoder),
    )


def geocode_with_cache(
    points: DataFrame, cached_responses: DataFrame, service: Geocoder | None
) -> DataFrame:
    """Add `city`, calling the service only for valid coordinates with no final cached response.

    `outcome` is `recorded`, `live`, `failed`, `invalid`, or `pending` if there is no service.
    """
    coordinates = materialize(
        points.filter(has_valid_coordinates()).select(*COORDINATE_KEY).distinct()
    )

    def resolve_place_names(
        geocoder: Geocoder, to_geocode: DataFrame, outcome: str
    ) -> DataFrame:
        final_responses = geocoder(to_geocode).filter(is_settled())
        return _latest_place_names(final_responses).withColumn(
            "outcome", F.lit(outcome)
        )

    place_names = materialize(
        resolve_place_names(RecordedGeocoder(cached_responses), coordinates, "recorded")
    )
    if service:
        cache_misses = coordinates.join(place_names, list(COORDINATE_KEY), "left_anti")
        place_names = place_names.union(
            resolve_place_names(service, cache_misses, "live")
        )
    fallback_outcome = F.when(
        has_valid_coordinates(), "failed" if service else "pending"
    ).otherwise("invalid")
    geocoded = join_lookup(points, place_names, COORDINATE_KEY).fillna(
        {"city": UNRESOLVED}
    )
    return geocoded.withColumn("outcome", F.coalesce("outcome", fallback_outcome))


@query
def geocode_live_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse geocode every point, calling the session's geocoding service on cache misses."""
    service = get_configured_geocoder(spark)
    store_dir = spark.conf.get(
        "spark.hazegraph.geocoder.answers", f"{shared_folder(spark)}/answers"
    )
    return geocode_with_cache(
        read_table(spark, data_dir, "coordinate_points"),
        read_table(spark, data_dir, "geocoder_responses"),
        service and AnswerStore(spark, store_dir, service),
    )


def get_distinct_coordinates(points: DataFrame, history: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates across points and snapshots."""
    return (
        points.select(*COORDINATE_KEY)
        .union(history.select(*COORDINATE_KEY))
        .filter(has_valid_coordinates())
        .distinct()
    )


@query
def geocoder_answer_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache responses for all coordinates in three passes, restarting halfway through the first."""
    points = read_table(spark, data_dir, "coordinate_points")
    coordinates = materialize(
        get_distinct_coordinates(points, read_history(spark, data_dir))
    )
    geocoder = ReplayedGeocoder(read_table(spark, data_dir, "geocoder_responses"))
    store_dir = new_folder(spark, "answers")
    for quota in (coordinates.count() // 2, None):
        store = AnswerStore(spark, store_dir, geocoder)
        store.fill(coordinates, sweeps=3, quota=quota)
    response_exprs = {
        "request_id": F.col("request_id"),
        "city": place_name(address_of(F.col("body"))),
    }
    final_response_cols = [
        F.when(F.col("settled"), expr).alias(name)
        for name, expr in response_exprs.items()
    ]
    return store.read().select(*COORDINATE_KEY, "n_requests", *final_response_cols)


def build_request_backlog(
    points: DataFrame, history: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the valid coordinates in use that have no final response, ranked by `priority`."""
    snapshots = history.select("snapshot_id", *COORDINATE_KEY).distinct()
    usage_counts = (
        points.select(*COORDINATE_KEY)
        .union(snapshots.select(*COORDINATE_KEY))
        .filter(has_valid_coordinates())
        .groupBy(*COORDINATE_KEY)
        .agg(F.count("*").alias("n_uses"))
    )
    attempts = responses.groupBy(*COORDINATE_KEY).agg(
        F.count("*").alias("n_attempts"),
        F.max("requested_at").alias("last_attempt_at"),
        F.max(is_settled()).alias("settled"),
    )
    backlog = (
        usage_counts.join(attempts, list(COORDINATE_KEY), "left")
        .fillna({"n_attempts": 0, "settled": False})
        .filter(~F.col("settled"))
        .drop("settled")
    )
    ranked = with_row_number(backlog, [F.desc("n_uses"), *COORDINATE_KEY], "priority")
    return ranked.select("priority", *backlog.columns)


@query
def geocoder_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coordinates that still need a geocoder request, most used first."""
    return build_request_backlog(
        read_table(spark, data_dir, "coordinate_points"),
        read_history(spark, data_dir),
        read_table(spark, data_dir, "geocoder_responses"),
    )
