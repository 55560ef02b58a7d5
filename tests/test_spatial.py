"""Tests for spatial search, connected components and site selection, compared with brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazegraph.crosscheck import prepend_views
from hazegraph.operators import cube_tree
from hazegraph.operators import neighbours, spatial
from hazegraph.operators.components import with_component
from hazegraph.operators.neighbours import find_nearest_neighbours
from hazegraph.operators.spatial import nearest, sum_within_radius, with_cluster
from hazegraph.plans.geography.siting import choose_sites, new_station_siting
from tests.support import brute_force
from tests.support.compare import assert_rows, run_sql, to_sorted_tuples

POINT_SCHEMA = "id int, latitude double, longitude double"


def generate_points(seed: int, size: int) -> list[tuple]:
    """Generate polar, antimeridian and inland point clusters of varying density, plus outliers."""
    rng = random.Random(seed)
    coords = [(90.0, 10.0), (0.0, 180.0), (0.0, 0.0), *[(48.0, 11.0)] * 30]
    while len(coords) < size:
        latitude, longitude = rng.choice([(48, 11), (48, 11), (89.9, 0), (0, 180)])
        stddev = rng.choice([0.002, 0.1, 0.5, 40])
        sampled_lat = math.degrees(
            math.asin(math.sin(math.radians(rng.gauss(latitude, stddev))))
        )
        coords.append((sampled_lat, (rng.gauss(longitude, stddev) + 180) % 360 - 180))
    return coords


PROBES = generate_points(1, 300)
TARGETS = generate_points(2, 900)


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch):
    """Lower the split threshold so the small test datasets span several cube tree levels."""
    monkeypatch.setattr(cube_tree, "CROWD", 48)


@pytest.fixture
def points(frame):
    return lambda coords: frame(
        [(n, *coord) for n, coord in enumerate(coords)], POINT_SCHEMA
    )


@pytest.mark.parametrize("radius_km, k", [(25, 1), (50, 5), (math.inf, 1)])
def test_nearest_matches_brute_force(points, radius_km, k):
    probes = sorted(set(PROBES))
    expected = [
        (*probe, int(target_id), float(distances[target_id]))
        for probe, distances in zip(probes, brute_force.distances_km(probes, TARGETS))
        for target_id in np.argsort(distances.round(9), kind="stable")[:k]
        if distances[target_id] <= radius_km
    ]
    assert_rows(
        nearest(points(PROBES), points(TARGETS), ["id"], radius_km, k), expected
    )


def test_nearest_ranks_few_candidate_pairs_per_probe(points, monkeypatch):
    rng = random.Random(6)
    pair_counts = []
    original_filter = spatial._keep_contenders
    coords = [(rng.uniform(10, 20), rng.uniform(10, 20)) for _ in range(3_100)]

    def count_and_filter_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_filter(pairs_df, *args)

    monkeypatch.setattr(spatial, "_keep_contenders", count_and_filter_pairs)
    assert nearest(points(coords[:100]), points(coords[100:]), ["id"]).count() == 100
    assert max(pair_counts) < 25 * 100


def test_nearest_respects_join_keys(frame):
    schema = f"code string, {POINT_SCHEMA}"
    targets_df = frame(
        [("a", 1, 0.0, 0.1), ("b", 2, 0.0, 0.0), (None, 3, 0.0, 0.0)], schema
    )
    probes_df = frame([(code, 0, 0.0, 0.0) for code in ("a", "c", None)], schema)
    assert_rows(
        nearest(probes_df, targets_df, ["id"], 25, on=["code"]).select("code", "id"),
        [("a", 1)],
    )


def test_nearest_requires_positive_radius(points):
    with pytest.raises(ValueError):
        nearest(points(PROBES), points(TARGETS), ["id"], 0)


def test_sum_within_radius_matches_brute_force(points):
    probes = sorted(set(PROBES))
    totals = (brute_force.distances_km(probes, TARGETS) <= 25) @ (
        np.arange(len(TARGETS)) + 1
    )
    expected = [(*probe, int(total)) for probe, total in zip(probes, totals) if total]
    assert_rows(
        sum_within_radius(points(PROBES), points(TARGETS), F.col("id") + 1, 25),
        expected,
    )


@pytest.mark.parametrize("radius_km", [0.1, 5])
def test_clusters_match_brute_force(points, radius_km):
    edges = np.argwhere(
        brute_force.distances_km(TARGETS, TARGETS) <= radius_km
    ).tolist()
    labelled = to_sorted_tuples(
        with_cluster(points(TARGETS), radius_km).select("id", "cluster")
    )
    assert len(labelled) == len(TARGETS)
    assert brute_force.group_by_label(labelled) == brute_force.brute_force_components(
        range(len(TARGETS)), edges
    )


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(400, n) for n in range(400, 600)]
    edges += [
        (rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(150)
    ] * 2
    nodes_df = frame([(n,) for n in range(900)], "node bigint")
    components_df = with_component(nodes_df, frame(edges, "a bigint, b bigint"))
    labelled = to_sorted_tuples(components_df.select("node", "component"))
    assert brute_force.group_by_label(labelled) == brute_force.brute_force_components(
        range(900), edges
    )


@pytest.mark.parametrize("n_cities, shortlist", [(150, 2_000), (150, 12), (8, 2_000)])
def test_siting_matches_greedy_reference(frame, points, n_cities, shortlist):
    rng = random.Random(4)
    populations = [None, -3, 0, 100, 100, 700]
    cities = [
        (str(n), "Town", rng.choice(populations), rng.uniform(0, 1), rng.uniform(0, 4))
        for n in range(n_cities)
    ]
    stations = [(0.5, 0.5), (0.1, 3.0)]
    schema = "city_id string, city string, population double, latitude double, longitude double"
    sites_df = choose_sites(
        points(stations), frame(cities, schema), 7, shortlist=shortlist
    )
    assert_rows(sites_df, brute_force.greedy_sites(stations, cities, 7, 25))


def test_siting_matches_greedy_reference_on_sample_tables(spark, sample_dir):
    stations_sql = prepend_views(
        "SELECT degrees(lat), degrees(lon) FROM located_stations"
    )
    cities_sql = prepend_views(
        "SELECT city_id, city, population, degrees(lat), degrees(lon) FROM located_cities"
    )
    inputs = [
        to_sorted_tuples(run_sql(sql, sample_dir)) for sql in (stations_sql, cities_sql)
    ]
    assert_rows(
        new_station_siting(spark, sample_dir), brute_force.greedy_sites(*inputs, 10, 25)
    )


@pytest.mark.parametrize(
    "size, thoroughness, recall", [(1500, 1.0, 1.0), (1500, 0.5, 0.97), (4, 0.5, 1.0)]
)
def test_nearest_neighbours_meet_recall_target(
    frame, monkeypatch, size, thoroughness, recall
):
    monkeypatch.setattr(neighbours, "_SLICE_ROWS", 100)
    vectors = np.random.default_rng(5).lognormal(size=(size, 14))
    vectors[: size // 3] = vectors[0]
    exact_distances = np.linalg.norm(vectors[:, None] - vectors[None], axis=2)
    k = min(5, size - 1)
    kth_distances = np.sort(exact_distances)[:, k]

    vectors_df = frame(
        list(enumerate(vectors.tolist())), "id int, vector array<double>"
    )
    actual = (
        find_nearest_neighbours(vectors_df, 5, thoroughness)
        .toPandas()
        .sort_values(["id", "rank"])
    )
    assert actual["rank"].tolist() == list(range(1, k + 1)) * size
    assert (actual["id"] != actual["neighbour"]).all()
    assert not actual.duplicated(["id", "neighbour"]).any()
    assert np.allclose(
        actual["distance"], exact_distances[actual["id"], actual["neighbour"]]
    )
    assert np.mean(actual["distance"] <= kth_distances[actual["id"]] + 1e-9) >= recall
