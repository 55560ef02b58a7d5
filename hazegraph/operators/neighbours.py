"""k-nearest-neighbour search over vectors using Voronoi partitioning (Lu et al., VLDB 2012).

Sampled pivots partition the space into cells with similar point counts. Each vector is first
compared with the points in its own cell. The distance to its k-th local neighbour determines which
other cells could contain a closer one, and those cells are searched in a second pass.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegraph.operators.keyed import top_k_per_key
from hazegraph.workspace import materialize

# Limits the broadcast size to about one megabyte per dimension.
MAX_PIVOTS = 100_000

_MAX_MATRIX_CELLS = 4_000_000
_SLICE_ROWS = 50_000
_PROBE_SCHEMA = "point bigint, vector array<double>, cell int"
_PAIR_SCHEMA = "point bigint, other bigint, distance double"


def find_nearest_neighbours(
    df: DataFrame, k: int, radius_factor: float = 0.5
) -> DataFrame:
    """Find the `k` nearest other ids by `vector`; return `id`, `rank`, `neighbour` and `distance`.

    A cell is searched if its boundary is within `radius_factor` times the k-th neighbour distance
    in the vector's own cell. A factor of 1 gives exact results; lower values give approximate
    results by skipping cells that are unlikely to contain a closer neighbour.
    """
    df = materialize(df.select("id", "vector"))
    # Deduplicate vectors before searching. No result needs more than k + 1 ids per vector.
    points = materialize(
        top_k_per_key(df, ["vector"], ["id"], k + 1)
        .groupBy("vector")
        .agg(F.collect_list("id").alias("ids"))
        .withColumn("point", F.monotonically_increasing_id())
    )
    pairs = _find_nearest_points(points.drop("ids"), k + 1, radius_factor)
    candidates = (
        df.join(points.drop("ids"), "vector")
        .join(
            pairs.join(points.select(F.col("point").alias("other"), "ids"), "other"),
            "point",
        )
        .select("id", F.explode("ids").alias("neighbour"), "distance")
        .where(F.col("id") != F.col("neighbour"))
    )
    return top_k_per_key(candidates, ["id"], ["distance", "neighbour"], k)


def _find_nearest_points(points: DataFrame, k: int, radius_factor: float) -> DataFrame:
    """Pair each distinct `point` with its `k` nearest (`other`, `distance`), including itself."""
    n_pivots = min(MAX_PIVOTS, math.isqrt(points.count()) // 2 + 1)
    sample = points.orderBy(F.xxhash64("vector")).limit(n_pivots).collect()
    pivots = points.sparkSession.sparkContext.broadcast(
        np.array([row.vector for row in sample])
    )

    members = materialize(
        points.mapInPandas(partial(_assign_nearest_cells, pivots=pivots), _PROBE_SCHEMA)
    )
    local_pairs = materialize(_keep_k_nearest(_search_cells(members, members, k), k))
    radius = F.when(F.count("*") >= k, F.max("distance") * radius_factor).otherwise(
        math.inf
    )
    with_radius = members.join(
        local_pairs.groupBy("point").agg(radius.alias("reach")), "point"
    )
    probes = with_radius.mapInPandas(
        partial(_find_candidate_cells, pivots=pivots), _PROBE_SCHEMA
    )
    return _keep_k_nearest(
        local_pairs.union(_search_cells(materialize(probes), members, k)), k
    )


def _keep_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_key(pairs, ["point"], ["distance", "other"], k).drop("rank")


def _search_cells(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Pair each probe with the `k` nearest members in every slice of its target cell.

    To limit group size, a cell's probes and members are hashed into slices based on their row
    counts. Each cogroup compares one probe slice with one member slice.
    """

    def count_slices(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / _SLICE_ROWS).alias(name))

    # Safe to broadcast: there is at most one row per pivot.
    counts = count_slices(probes, "across").join(count_slices(members, "down"), "cell")
    counts = F.broadcast(materialize(counts))

    def assign_tiles(df: DataFrame, slice_col: str, replica_col: str) -> DataFrame:
        sliced = df.join(counts, "cell").withColumn(
            slice_col, F.pmod(F.xxhash64("point"), slice_col) + 1
        )
        tiles = sliced.withColumn(
            replica_col, F.explode(F.sequence(F.lit(1), replica_col))
        )
        return tiles.select("point", "vector", "cell", "across", "down")

    member_tiles = assign_tiles(members, "down", "across").toDF(
        "other", "target", "home", "column", "row"
    )
    return (
        assign_tiles(probes, "across", "down")
        .groupBy("cell", "across", "down")
        .cogroup(member_tiles.groupBy("home", "column", "row"))
        .applyInPandas(
            lambda probe_pdf, cell_pdf: _search_cell(probe_pdf, cell_pdf, k),
            _PAIR_SCHEMA,
        )
    )


def _search_cell(probes: pd.DataFrame, cell: pd.DataFrame, k: int) -> pd.DataFrame:
    if probes.empty or cell.empty:
        return pd.DataFrame()
    targets = np.stack(cell["target"])
    k = min(k, len(cell))
    results = []
    for chunk, vectors in _iter_chunks(probes, len(cell)):
        nearest_idx = np.argpartition(_squared_distances(vectors, targets), k - 1)[
            :, :k
        ]
        pairs = {
            "point": chunk["point"].to_numpy().repeat(k),
            "other": cell["other"].to_numpy()[nearest_idx].ravel(),
            "distance": np.linalg.norm(
                vectors[:, None] - targets[nearest_idx], axis=2
            ).ravel(),
        }
        results.append(pd.DataFrame(pairs))
    return pd.concat(results)


def _assign_nearest_cells(
    batches: Iterator[pd.DataFrame], pivots: Broadcast
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for chunk, vectors in _iter_chunks(batch, len(pivots.value)):
            yield chunk.assign(
                cell=_squared_distances(vectors, pivots.value).argmin(axis=1)
            )


def _find_candidate_cells(
    batches: Iterator[pd.DataFrame], pivots: Broadcast
) -> Iterator[pd.DataFrame]:
    """Replicate each point to every other cell whose boundary is within its radius (`reach`)."""
    for batch in batches:
        for chunk, vectors in _iter_chunks(batch, len(pivots.value)):
            own_cell_idx = np.arange(len(chunk)), chunk["cell"].to_numpy()
            sq_dists = _squared_distances(vectors, pivots.value)
            pivot_dists = np.sqrt(
                _squared_distances(pivots.value[own_cell_idx[1]], pivots.value)
            )
            radius = chunk["reach"].to_numpy()[:, None]
            in_radius = (sq_dists - sq_dists[own_cell_idx][:, None]) / (
                2 * radius
            ) <= pivot_dists
            in_radius[own_cell_idx] = False
            row_idx, cell_idx = np.nonzero(in_radius)
            yield chunk.iloc[row_idx][["point", "vector"]].assign(cell=cell_idx)


def _iter_chunks(
    pdf: pd.DataFrame, n_targets: int
) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Yield chunks of `pdf` with their vectors, sized so the distance matrix fits in memory."""
    chunk_size = max(1, _MAX_MATRIX_CELLS // n_targets)
    for start in range(0, len(pdf), chunk_size):
        chunk = pdf.iloc[start : start + chunk_size]
        yield chunk, np.stack(chunk["vector"])


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, centring first for precision."""
    centre = np.median(b, axis=0)
    a, b = a - centre, b - centre
    return np.maximum(
        (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0
    )
