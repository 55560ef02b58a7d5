"""Site selection for new stations to maximise population coverage.

Sites are selected greedily by marginal gain (newly covered population). Selecting a site only
reduces gains within twice the coverage radius, so a city that outranks all others within that
distance is guaranteed to be selected with its current gain. Each iteration selects all such cities
from a shortlist and recomputes only the gains near them.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.geo import to_cartesian, distance_km
from hazegraph.operators.places import located_cities, located_stations
from hazegraph.operators.spatial import sum_within_radius
from hazegraph.plans.geography.coverage import COVERAGE_RADIUS_KM
from hazegraph.schemas import COORDINATE_KEY
from hazegraph.sources.tables import read_cities, read_history
from hazegraph.workspace import materialize, materialize_all

N_SITES = 10
SHORTLIST_SIZE = 2_000

# Pads the radius a selected site can affect, so floating-point error cannot exclude boundary cities.
_MARGIN = 1.001


def choose_sites(
    stations: DataFrame,
    cities: DataFrame,
    n_sites: int = N_SITES,
    radius_km: float = COVERAGE_RADIUS_KM,
    shortlist: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Select and rank new sites, given geolocated stations and cities.

    Returns fewer than `n_sites` if no further site would cover additional population.
    """
    population = F.greatest("population", F.lit(0.0)).alias("people")
    city_points, stations = materialize_all(
        cities.select("city_id", "city", population, *COORDINATE_KEY), stations
    )
    covered = sum_within_radius(city_points, stations, F.lit(1), radius_km)
    uncovered = materialize(
        city_points.join(covered, list(COORDINATE_KEY), "left_anti")
    )

    candidates = materialize(_with_gain(uncovered, uncovered, radius_km))
    sites: list[Row] = []
    while top_candidates := _collect_top_candidates(candidates, shortlist):
        new_sites = _select_independent_candidates(
            top_candidates, 2 * radius_km * _MARGIN
        )[:n_sites]
        sites = sorted([*sites, *new_sites], key=_candidate_sort_key)[:n_sites]
        candidates = candidates.filter(~_is_near_any_site(new_sites, radius_km))
        # Gains never increase, so a candidate ranked below the last selected site stays below it.
        next_best = _collect_top_candidates(candidates, 1)
        if len(sites) == n_sites and all(
            _candidate_sort_key(city) > _candidate_sort_key(sites[-1])
            for city in next_best
        ):
            break
        candidates = materialize(_update_gains(candidates, new_sites, radius_km))
    return _build_site_report(uncovered, sites, radius_km)


def _candidate_sort_key(city: Row) -> tuple[float, str]:
    return -city.gain, city.city_id


def _with_gain(
    candidates: DataFrame, uncovered: DataFrame, radius_km: float
) -> DataFrame:
    gains = sum_within_radius(candidates, uncovered, F.col("people"), radius_km)
    return candidates.join(
        gains.withColumnRenamed("total", "gain"), list(COORDINATE_KEY)
    )


def _collect_top_candidates(candidates: DataFrame, shortlist: int) -> list[Row]:
    position = F.array(*to_cartesian(*map(F.col, COORDINATE_KEY)))
    ranked = candidates.filter(F.col("gain") > 0).orderBy(F.desc("gain"), "city_id")
    return ranked.withColumn("position", position).limit(shortlist).collect()


def _select_independent_candidates(
    ranked_candidates: list[Row], radius_km: float
) -> list[Row]:
    """Return the candidates with no higher-ranked candidate within `radius_km`.

    Chord distance is safe to use because it never exceeds the great-circle distance.
    """
    positions = np.array([city.position for city in ranked_candidates])
    return [
        city
        for rank, city in enumerate(ranked_candidates)
        if (
            np.linalg.norm(positions[:rank] - positions[rank], axis=1) > radius_km
        ).all()
    ]


def _update_gains(
    candidates: DataFrame, new_sites: list[Row], radius_km: float
) -> DataFrame:
    """Recompute the gains that included cities now covered by `new_sites`."""
    is_affected = _is_near_any_site(new_sites, 2 * radius_km * _MARGIN)
    nearby = candidates.filter(_is_near_any_site(new_sites, 3 * radius_km * _MARGIN))
    updated = _with_gain(candidates.filter(is_affected).drop("gain"), nearby, radius_km)
    return candidates.filter(~is_affected).unionByName(updated)


def _is_near_any_site(sites: list[Row], radius_km: float) -> Column:
    return _first_site_in_radius(sites, radius_km) > 0


def _first_site_in_radius(sites: list[Row], radius_km: float) -> Column:
    """Return the 1-based index of the first site within `radius_km` of the row, or 0 if none."""
    within_radius = F.zip_with(
        *[_field_array_literal(sites, axis, "double") for axis in COORDINATE_KEY],
        lambda lat, lon: distance_km(lat, lon, *map(F.col, COORDINATE_KEY))
        <= radius_km,
    )
    return F.array_position(within_radius, True).cast("int")


def _field_array_literal(rows: list[Row], field: str, data_type: str) -> Column:
    return F.lit([row[field] for row in rows]).cast(f"array<{data_type}>")


def _build_site_report(
    uncovered: DataFrame, sites: list[Row], radius_km: float
) -> DataFrame:
    """Count newly covered cities per site, assigning each city to the first site that covers it."""

    def get_site_field(field: str, data_type: str = "string") -> Column:
        return F.get(
            _field_array_literal(sites, field, data_type), F.col("pick") - 1
        ).alias(field)

    return (
        uncovered.groupBy(_first_site_in_radius(sites, radius_km).alias("pick"))
        .agg(F.count("*").alias("n_cities"))
        .filter(F.col("pick") > 0)
        .select(
            "pick",
            get_site_field("city_id"),
            get_site_field("city"),
            "n_cities",
            get_site_field("gain", "double"),
        )
    )


@query
def new_station_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ten cities where new stations would add the most population coverage at 25 km."""
    stations = located_stations(read_history(spark, data_dir))
    return choose_sites(stations, located_cities(read_cities(spark, data_dir)))
