"""A spatial index stored as a DataFrame and searched with one equi-join per level.

Points are converted to 3D Cartesian coordinates and bucketed into cubes as wide as the search
diameter, so a probe (query point) overlaps at most eight. A cube with more than `CROWD` distinct
points is split into sub-cubes. Each sub-cube is joined as a single row with its bounding box, and
is expanded at the next level only for probes that can neither fully accept nor prune it. This
bounds the fan-out per join key regardless of point density, without dropping any candidates. The
exception is cubes a few centimetres wide, which are not split further.
"""

import math
import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazegraph.functions.geo import to_cartesian, chord_km, distance_km
from hazegraph.operators.keyed import all_not_null, prepare_join_sides
from hazegraph.schemas import COORDINATE_KEY
from hazegraph.workspace import materialize

CROWD = 256

# Floating-point tolerance for distance bounds; the haversine distance decides borderline cases.
TOLERANCE_KM = 1e-8

_SPLITS_PER_AXIS = 4
_MIN_CUBE_KM = 1e-5
_AXES = ("x", "y", "z")


class CubeTree:
    """A spatial index over `points`, which have coordinates and a `content` column.

    Coordinates must be unique within each group of `on` columns. If `additive` is set, a cube's
    `content` is the sum over its points.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_km: float,
        on: Sequence[str] = (),
        additive: bool = False,
    ) -> None:
        if not radius_km > 0:
            raise ValueError(f"the radius must be positive, not {radius_km}")
        self.reach = chord_km(radius_km)
        self.probe_keys = ["lane", *on, *COORDINATE_KEY]
        self._radius_km = radius_km
        self._root_side = 2 * (self.reach + TOLERANCE_KM)
        self._on = list(on)

        points = materialize(
            _with_position(points.filter(all_not_null(*on, *COORDINATE_KEY)))
        )
        dense_cubes = materialize(self._crowded_cubes(points))
        self._depth = dense_cubes.agg(F.max("cube.level") + 1).first()[0] or 0
        if self._depth:
            leaf_points = self._with_leaf_level(points, dense_cubes)
            branches = self._branches(leaf_points, additive)
            nodes = self._leaves(leaf_points).unionByName(
                branches, allowMissingColumns=True
            )
        else:
            nodes = self._leaves(points.withColumn("leaf_level", F.lit(0)))
        self._levels = prepare_join_sides(
            nodes, F.col("parent.level"), range(self._depth + 1)
        )

    def search(
        self,
        probes: DataFrame,
        narrow: Callable[[DataFrame], DataFrame],
        k: int | None = None,
    ) -> DataFrame:
        """Pair each distinct probe position with the `content` within the search radius.

        Between levels, `narrow` receives the candidate pairs with the minimum (`near`) and maximum
        (`far`) Euclidean distance to each sub-cube. It may drop pairs, lower their `bound`, or
        accept an entire sub-cube by setting `cube` to null. Pairs that match a single point
        include its `distance_km`.

        If `k` is set, most pairs that cannot be among a probe's `k` nearest are pruned in the join.
        """

        def descend(pairs: DataFrame, level: int) -> DataFrame:
            return self._open(
                self._tighten(pairs, level, k) if k else pairs, level
            ).drop("parent")

        matches = []
        pairs = descend(self._roots(probes), 0)
        for level in range(1, self._depth + 1):
            pairs = materialize(narrow(pairs))
            matches.append(pairs.filter(F.col("cube").isNull()))
            pairs = descend(
                self._by_probe(pairs.filter(F.col("cube").isNotNull())), level
            )
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), matches, pairs
        )

    def patch(self, position: Iterable[Column]) -> Column:
        """Return the ID of a position's level-1 sub-cube, which is no wider than the radius."""
        return F.concat_ws("/", *self._indices(F.lit(1), position))

    def node_patch(self) -> Column:
        """Return the `patch` ID for the indexed side of a pair."""
        return self.patch(F.col(f"low_{axis}") for axis in _AXES)

    def _indices(self, level: Column, position: Iterable[Column]) -> list[Column]:
        scale = F.pow(F.lit(_SPLITS_PER_AXIS), level)
        return [F.floor(coord / self._root_side * scale) for coord in position]

    def _cube_at(self, level: Column, position: Iterable[str] = _AXES) -> Column:
        return _cube_key(level, self._indices(level, map(F.col, position)))

    def _with_cubes(
        self, points: DataFrame, min_level: int, max_level: Column
    ) -> DataFrame:
        per_level = points.withColumn(
            "level", F.explode(F.sequence(F.lit(min_level), max_level))
        )
        return per_level.withColumn("cube", self._cube_at(F.col("level")))

    def _crowded_cubes(self, points: DataFrame) -> DataFrame:
        max_level = max(
            0, int(math.log(self._root_side / _MIN_CUBE_KM, _SPLITS_PER_AXIS))
        )
        counts = (
            self._with_cubes(points, 0, F.lit(max_level))
            .groupBy(*self._on, "cube")
            .count()
        )
        return counts.filter(F.col("count") > CROWD).drop("count")

    def _with_leaf_level(self, points: DataFrame, dense_cubes: DataFrame) -> DataFrame:
        """Add `leaf_level`, the level of the largest unsplit cube containing each point."""
        levels = (
            self._with_cubes(points, 0, F.lit(self._depth - 1))
            .join(dense_cubes, [*self._on, "cube"], "left_semi")
            .groupBy(*self._on, *COORDINATE_KEY)
            .agg((F.max("level") + 1).alias("leaf_level"))
        )
        return points.join(levels, [*self._on, *COORDINATE_KEY], "left").fillna(
            {"leaf_level": 0}
        )

    def _leaves(self, leaf_points: DataFrame) -> DataFrame:
        parent = self._cube_at(F.col("leaf_level"))
        return leaf_points.select(
            *self._on,
            parent.alias("parent"),
            F.lit(None)
            .cast("struct<level: int, x: bigint, y: bigint, z: bigint>")
            .alias("cube"),
            F.struct(*COORDINATE_KEY).alias("target"),
            "content",
            *[
                F.col(axis).alias(f"{end}_{axis}")
                for end in ("low", "high")
                for axis in _AXES
            ],
        )

    def _branches(self, leaf_points: DataFrame, additive: bool) -> DataFrame:
        low_corner = [f"low_{axis}" for axis in _AXES]
        return (
            self._with_cubes(
                leaf_points.filter(F.col("leaf_level") > 0), 1, F.col("leaf_level")
            )
            .groupBy(*self._on, "cube")
            .agg(
                *[F.min(axis).alias(f"low_{axis}") for axis in _AXES],
                *[F.max(axis).alias(f"high_{axis}") for axis in _AXES],
                *([F.sum("content").alias("content")] if additive else []),
            )
            .withColumn("parent", self._cube_at(F.col("cube.level") - 1, low_corner))
        )

    def _by_probe(self, df: DataFrame) -> DataFrame:
        """Repartition by probe before the join fans out, avoiding a shuffle after a broadcast join.

        The partition key is an integer hash, `lane`, as Spark does not reuse a partitioning on
        double columns.
        """
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.withColumn("lane", F.hash(*self._on, *COORDINATE_KEY)).repartition(
            n_partitions, "lane"
        )

    def _roots(self, probes: DataFrame) -> DataFrame:
        """Pair each distinct probe with the eight root cubes its search radius can overlap."""
        corner = [F.col(axis) - self._root_side / 2 for axis in _AXES]
        offsets = [F.getbit("step", F.lit(bit)) for bit in range(len(_AXES))]
        indices = map(operator.add, self._indices(F.lit(0), corner), offsets)
        return (
            _with_position(
                self._by_probe(probes.select(*self._on, *COORDINATE_KEY).distinct())
            )
            .withColumn(
                "step", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(_AXES) - 1)))
            )
            .withColumns(
                {
                    "bound": F.lit(self.reach + TOLERANCE_KM),
                    "cube": _cube_key(F.lit(0), indices),
                }
            )
        )

    def _tighten(self, pairs: DataFrame, level: int, k: int) -> DataFrame:
        """Lower each pair's bound to a distance that encloses `k` children of its cube.

        Children are hashed into `k` buckets and the nearest in each bucket is used. Unlike
        ranking, this needs no sort, so the join output is aggregated as it is produced.
        """
        pair_keys = [*self.probe_keys, "bound"]
        indices = [F.col("parent")[axis].alias(axis) for axis in _AXES]
        bucket = F.pmod(F.hash(*[f"low_{axis}" for axis in _AXES]), F.lit(k)).alias(
            "lot"
        )
        enclosing_radius = F.when(F.count("*") == k, F.max("far") + TOLERANCE_KM)
        return (
            self._open(pairs, level)
            .groupBy(*pair_keys, *indices, bucket)
            .agg(F.min("far").alias("far"))
            .groupBy(*pair_keys, *_AXES)
            .agg(enclosing_radius.alias("enclosing"))
            .withColumn("bound", F.least("bound", "enclosing"))
            .withColumn("cube", _cube_key(F.lit(level), map(F.col, _AXES)))
        )

    def _open(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand each pair's cube into the children whose minimum distance is within its bound."""
        children = self._levels[level]
        probes = pairs.select(*self.probe_keys, "bound", F.col("cube").alias("parent"))
        gaps = [
            (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
            for axis in _AXES
        ]
        min_distance = _euclidean_norm(F.greatest(*gap, F.lit(0.0)) for gap in gaps)
        max_distance = _euclidean_norm(F.least(*gap) for gap in gaps)
        haversine_km = distance_km(
            *map(F.col, COORDINATE_KEY),
            F.col("target.latitude"),
            F.col("target.longitude"),
        )
        is_strictly_inside = F.col("near") < self.reach - TOLERANCE_KM
        return (
            _with_position(probes)
            .join(children, [*self._on, "parent"])
            .withColumns(
                {"near": min_distance, "far": max_distance, "distance_km": haversine_km}
            )
            .filter(F.col("near") <= F.col("bound"))
            .filter(
                is_strictly_inside
                | all_not_null("cube")
                | (haversine_km <= self._radius_km)
            )
            .drop("target", *_AXES)
        )


def _with_position(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(_AXES, to_cartesian(*map(F.col, COORDINATE_KEY)))))


def _cube_key(level: Column, indices: Iterable[Column]) -> Column:
    index_cols = [index.alias(axis) for index, axis in zip(indices, _AXES)]
    return F.struct(level.alias("level"), *index_cols)


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(
        reduce(operator.add, [component * component for component in components])
    )
