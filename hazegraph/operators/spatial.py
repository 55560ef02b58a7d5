"""Exact geospatial searches: nearest neighbours, sums within a radius, and clustering.

Probes (query points) and targets are DataFrames with valid `latitude` and `longitude` columns.
Each distinct position is searched once, so callers join the result back to their rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegraph.functions.geo import to_cartesian
from hazegraph.operators.components import with_component
from hazegraph.operators.cube_tree import TOLERANCE_KM, CubeTree
from hazegraph.operators.keyed import top_k_per_key
from hazegraph.schemas import COORDINATE_KEY

# Distances that round to the same micrometre are treated as ties.
_TIE_TOLERANCE_KM = 1e-9


def nearest(
    probes: DataFrame,
    targets: DataFrame,
    tie_breakers: Sequence[str],
    radius_km: float = math.inf,
    k: int = 1,
    on: Sequence[str] = (),
) -> DataFrame:
    """Find the `k` nearest targets within the radius for each distinct probe position.

    Probe and target must match on the `on` columns. Ties are broken by the target's
    `tie_breakers` columns in ascending order. Returns `on`, the probe's coordinates, the
    target's remaining columns and `distance_km`.
    """
    position_keys = [*on, *COORDINATE_KEY]
    payload_cols = [
        name for name in targets.columns if name not in {*position_keys, *tie_breakers}
    ]
    entries = targets.select(
        *position_keys, F.struct(*tie_breakers, *payload_cols).alias("content")
    )
    targets_by_position = (
        top_k_per_key(entries, position_keys, ["content"], k)
        .groupBy(*position_keys)
        .agg(F.collect_list("content").alias("content"))
    )
    tree = CubeTree(targets_by_position, radius_km, on)
    matches = tree.search(
        probes, lambda pairs: _keep_contenders(pairs, tree.probe_keys, k), k
    )
    candidates = matches.select(
        *position_keys, "distance_km", F.explode("content").alias("content")
    )
    order = [F.rint(F.col("distance_km") / _TIE_TOLERANCE_KM), "content"]
    neighbours = top_k_per_key(candidates, position_keys, order, k)
    return neighbours.select(*position_keys, "content.*", "distance_km")


def sum_within_radius(
    probes: DataFrame, targets: DataFrame, weight: Column, radius_km: float
) -> DataFrame:
    """Sum the weights of the targets within the radius of each probe position as `total`.

    Positions with no target in range are omitted.
    """
    weights_by_position = targets.groupBy(*COORDINATE_KEY).agg(
        F.sum(weight).alias("content")
    )
    tree = CubeTree(weights_by_position, radius_km, additive=True)

    def sum_enclosed_cubes(pairs: DataFrame) -> DataFrame:
        boundary_cube = F.when(
            F.col("far") >= tree.reach - TOLERANCE_KM, F.col("cube")
        ).alias("cube")
        grouped = pairs.groupBy(*tree.probe_keys, "bound", boundary_cube)
        return grouped.agg(F.sum("content").alias("content"))

    return (
        tree.search(probes, sum_enclosed_cubes)
        .groupBy(*COORDINATE_KEY)
        .agg(F.sum("content").alias("total"))
    )


def with_cluster(points: DataFrame, radius_km: float) -> DataFrame:
    """Add a `cluster` id per connected component, linking points within the radius of each other.

    All points in a patch are within that radius of each other, so the graph uses patches as nodes,
    and one pair of points in range is enough to link two patches. `points` is scanned three times.
    """
    tree = CubeTree(
        points.select(*COORDINATE_KEY).distinct().withColumn("content", F.lit(True)),
        radius_km,
    )
    point_patch = tree.patch(to_cartesian(*map(F.col, COORDINATE_KEY)))

    def keep_nearest_per_patch(pairs: DataFrame) -> DataFrame:
        cross_patch_pairs = pairs.withColumn("patch", tree.node_patch()).filter(
            F.col("patch") != point_patch
        )
        return _keep_contenders(cross_patch_pairs, [*tree.probe_keys, "patch"], 1)

    matches = tree.search(points, keep_nearest_per_patch)
    edges = matches.select(point_patch.alias("a"), tree.node_patch().alias("b"))
    clustered = with_component(points.withColumn("node", point_patch), edges)
    return clustered.drop("node").withColumnRenamed("component", "cluster")


def _keep_contenders(pairs: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Prune pairs whose minimum distance exceeds the `k`-th smallest maximum distance per key."""
    max_distance_window = (
        Window.partitionBy(*keys)
        .orderBy("far")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bound = F.least(
        "bound", F.nth_value("far", k).over(max_distance_window) + TOLERANCE_KM
    )
    return pairs.withColumn("bound", bound).filter(F.col("near") <= F.col("bound"))
