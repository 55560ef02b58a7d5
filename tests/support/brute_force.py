"""Brute-force reference implementations of the spatial and graph operators."""

import numpy as np


def distances_km(a, b) -> np.ndarray:
    """Return pairwise great-circle distances between (latitude, longitude) points in `a` and `b`."""

    def to_unit_vectors(points) -> np.ndarray:
        lat, lon = np.radians(np.array(points, float).reshape(-1, 2)).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    u = to_unit_vectors(a)[:, None]
    v = to_unit_vectors(b)[None]
    return (
        6371
        * 2
        * np.arctan2(np.linalg.norm(u - v, axis=2), np.linalg.norm(u + v, axis=2))
    )


def brute_force_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def group_by_label(pairs) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    members_by_label: dict = {}
    for member, label in pairs:
        members_by_label.setdefault(label, set()).add(member)
    return set(map(frozenset, members_by_label.values()))


def greedy_sites(stations, cities, n_sites: int, radius_km: float) -> list[tuple]:
    """Greedily select the sites that add the most population coverage.

    Each city is an (id, name, population, latitude, longitude) tuple.
    """
    cities = sorted(cities)
    points = [city[3:] for city in cities]
    populations = np.array([max(city[2] or 0, 0) for city in cities], float)
    within_radius = distances_km(points, points) <= radius_km
    uncovered = ~(distances_km(points, stations) <= radius_km).any(axis=1)
    selected_sites = []
    while len(selected_sites) < n_sites:
        gains = uncovered * (within_radius @ (populations * uncovered))
        best = gains.argmax()
        if gains[best] <= 0:
            break
        n_newly_covered = int((within_radius[best] & uncovered).sum())
        selected_sites.append(
            (
                len(selected_sites) + 1,
                *cities[best][:2],
                n_newly_covered,
                float(gains[best]),
            )
        )
        uncovered &= ~within_radius[best]
    return selected_sites
