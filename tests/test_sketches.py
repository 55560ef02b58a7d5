"""Tests that approximate queries match exact results within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from hazegraph.crosscheck import prepend_views
from hazegraph.plans.sketches.activity import (
    approx_active_stations,
    approx_value_percentiles,
)
from hazegraph.plans.sketches.similar_cities import approx_similar_cities
from hazegraph.streaming.busiest_cities import approx_busiest_cities
from tests.support.compare import run_sql, to_sorted_tuples
from tests.support.inputs import load


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = prepend_views("""
        SELECT country, day, count(DISTINCT (code, location)),
               count(DISTINCT (code, location, parameter, last_updated))
                   FILTER (parameter IS NOT NULL AND last_updated IS NOT NULL)
        FROM (SELECT s.country, s.country AS code, s.location, s.received_at::DATE AS day,
                     parameter, last_updated
              FROM flat_history s LEFT JOIN history_measurements USING (snapshot_id))
        WHERE code IS NOT NULL AND location IS NOT NULL
        GROUP BY CUBE (country, day)
    """)
    expected = {
        row[:2]: row[2:] for row in to_sorted_tuples(run_sql(exact_sql, data_dir))
    }
    estimates = to_sorted_tuples(approx_active_stations(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(expected.keys())
    for row in estimates:
        assert row[2:] == pytest.approx(expected[row[:2]], rel=0.05, abs=2)


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = prepend_views("""
        SELECT parameter, unit, list(value) FROM history_measurements
        WHERE parameter IS NOT NULL AND unit IS NOT NULL AND isfinite(value) AND value >= 0
        GROUP BY ALL
    """)
    groups = {
        row[:2]: np.array(row[2])
        for row in to_sorted_tuples(run_sql(exact_sql, data_dir))
    }
    rows = to_sorted_tuples(approx_value_percentiles(spark, data_dir))
    assert len(rows) == len(groups)
    for parameter, unit, n_values, *estimates in rows:
        values = groups[parameter, unit]
        assert n_values == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert np.mean(values <= estimate) >= quantile - 0.002
            assert np.mean(values < estimate) <= quantile + 0.002


def test_busiest_cities_finds_heavy_hitters_within_error_bound(spark, data_dir):
    counts = Counter(
        load(data_dir, "station_snapshots")["city"].drop_null().to_pylist()
    )
    rows = to_sorted_tuples(approx_busiest_cities(spark, data_dir))
    error_bound = counts.total() / 1000
    assert {row[0] for row in rows} >= {
        city for city, n in counts.items() if n >= 2 * error_bound
    }
    for city, estimate, total in rows:
        assert total == counts.total()
        assert counts[city] >= error_bound >= abs(estimate - counts[city])


def test_similar_cities_recall_is_at_least_ninety_percent(spark, sample_dir):
    exact_sql = prepend_views("""
        SELECT country, city, list(mean ORDER BY day)
        FROM (SELECT country, city, day, avg(value) AS mean FROM pm25_readings
              WHERE city IS NOT NULL AND day BETWEEN '2024-02-26' AND '2024-03-10' GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 14
    """)
    profiles = {
        row[:2]: np.array(row[2])
        for row in to_sorted_tuples(run_sql(exact_sql, sample_dir))
    }
    neighbours_by_city = defaultdict(list)
    for country, city, rank, *other, distance in to_sorted_tuples(
        approx_similar_cities(spark, sample_dir)
    ):
        neighbours_by_city[country, city].append((rank, tuple(other), distance))

    assert neighbours_by_city.keys() == profiles.keys()
    hits = []
    for city, neighbours in neighbours_by_city.items():
        exact_distances = {
            other: np.linalg.norm(profiles[city] - profiles[other])
            for other in profiles
        }
        del exact_distances[city]
        ranks, neighbour_keys, distances = zip(*neighbours)
        assert ranks == (1, 2, 3, 4, 5) and len(set(neighbour_keys)) == 5
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx([exact_distances[key] for key in neighbour_keys])
        )
        hits += [
            distance <= sorted(exact_distances.values())[4] + 1e-9
            for distance in distances
        ]
    assert np.mean(hits) >= 0.9
