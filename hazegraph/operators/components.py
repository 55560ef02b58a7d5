"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegraph.workspace import materialize


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component`, the connected component ID of each `node` given the edges (a, b).

    Each iteration merges every node into the neighbour with the smallest hash, until no edges
    remain. This shrinks any graph by a constant factor, so even long chains take O(log n)
    iterations. A high-degree node costs one row per task, and adaptive query execution (AQE)
    handles partition sizing and skew in the joins.
    """
    mappings = []
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_merge_into_neighbour(edges, seed=len(mappings)))
        mappings.append(mapping)
        edges = materialize(
            _simplify_edges(_relabel(_relabel(edges, "a", mapping), "b", mapping))
        )

    # Each iteration's nodes are the previous iteration's labels, so compose the mappings in
    # reverse order, starting with the smallest.
    while len(mappings) > 1:
        mappings[-2:] = [_relabel(mappings[-2], "label", mappings[-1])]
    singletons = nodes.withColumn("component", F.col("node"))
    return _relabel(singletons, "component", mappings[0]) if mappings else singletons


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _merge_into_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `member` to a `label`: the lowest-hash node among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    member = F.explode(F.array("a", "b")).alias("member")
    candidates = edges.select(member, F.least(*hashed_endpoints).alias("to"))
    return candidates.groupBy("member").agg(F.min("to")["node"].alias("label"))


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("member").alias(column), F.col("label").alias("_label")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).drop("_label")
