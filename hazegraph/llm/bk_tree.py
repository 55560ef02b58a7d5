"""Burkhard-Keller trees (BK-trees) of 64-bit fingerprints under the Hamming distance.

A node's children are keyed by their distance to it. By the triangle inequality, any match within
a radius of a probe is in a subtree whose edge key is within that radius of the probe's distance
to the node, so the search prunes all other subtrees.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from hazegraph.llm.arrays import lengths_to_offsets, concat_ranges

# Nodes are stored breadth first, so a node's children are contiguous and ordered by distance.
# Bit d - 1 of `edges` is set if there is a child at distance d.
_NODE_DTYPE = np.dtype([("value", "<u8"), ("edges", "<u8"), ("first_child", "<u4")])


def build_tree(fingerprints: np.ndarray) -> bytes:
    """Build and serialise a BK-tree from a non-empty array of unsigned fingerprints."""
    first, *rest = fingerprints.tolist()
    root = first, {}
    for fingerprint in rest:
        value, children = root
        while distance := (value ^ fingerprint).bit_count():
            value, children = children.setdefault(distance, (fingerprint, {}))

    queue, nodes = [root], []
    for value, children in queue:
        nodes.append(
            (value, sum(1 << (distance - 1) for distance in children), len(queue))
        )
        queue.extend(children[distance] for distance in sorted(children))
    return np.array(nodes, _NODE_DTYPE).tobytes()


def search_trees(
    trees: Sequence[bytes], probes: np.ndarray, tree_indices: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree, yielding (probes, fingerprints) within `radius` for each level."""
    nodes = np.frombuffer(b"".join(trees), _NODE_DTYPE)
    tree_sizes = [len(tree) // _NODE_DTYPE.itemsize for tree in trees]
    roots = lengths_to_offsets(tree_sizes)[:-1]
    values = nodes["value"].copy()
    edges = nodes["edges"].copy()
    first_child = nodes["first_child"] + roots.repeat(tree_sizes)
    skip_masks = _edge_masks_below(range(-radius - 1, 64 - radius))
    visit_masks = _edge_masks_below(range(radius, 65 + radius)) & ~skip_masks

    frontier = roots[tree_indices]
    while len(frontier):
        distances = np.bitwise_count(probes ^ values[frontier])
        is_match = distances <= radius
        yield probes[is_match], values[frontier[is_match]]
        n_skipped = np.bitwise_count(edges[frontier] & skip_masks[distances])
        n_to_visit = np.bitwise_count(edges[frontier] & visit_masks[distances]).astype(
            np.int64
        )
        probes = probes.repeat(n_to_visit)
        frontier = concat_ranges(first_child[frontier] + n_skipped, n_to_visit)


def _edge_masks_below(distances: range) -> np.ndarray:
    return np.array(
        [(1 << min(max(distance, 0), 64)) - 1 for distance in distances], np.uint64
    )
