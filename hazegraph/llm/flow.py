"""Min-cost flow allocation of words from overlapping document pools to per-source quotas.

The network has edges from a start node to each pool, from each pool to its data sources, and from
each data source to the sink, with its quota as the capacity. The k-th pass over a pool costs
2k - 1 per word, so using a word k times costs k squared in total. Only the start-to-pool edges have
a cost. Any path from a pool on the lowest current pass is therefore a minimum-cost augmenting path,
and the successive shortest path algorithm reduces to saturating the passes in order.
"""

import math
from collections import deque
from collections.abc import Sequence
from fractions import Fraction


def allocate_capped_shares(
    total: Fraction, weights: Sequence, caps: Sequence
) -> list[Fraction]:
    """Allocate `total` by weight, capping each share and redistributing the excess."""
    weights, shares = [Fraction(weight) for weight in weights], [Fraction(0)] * len(
        weights
    )
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def min_cost_max_flow(
    pool_sizes: Sequence[int],
    sources_by_pool: Sequence[Sequence[int]],
    quotas: Sequence[int],
    max_passes: float,
) -> list[dict[int, int]]:
    """Return the number of words each pool allocates to each of its sources.

    The result is the minimum-cost maximum flow that uses no pool more than `max_passes` times.
    """
    flow = [dict.fromkeys(sources, 0) for sources in sources_by_pool]
    pools_by_source: list[list[int]] = [[] for _ in quotas]
    for pool, sources in enumerate(sources_by_pool):
        for source in sources:
            pools_by_source[source].append(pool)

    demand = list(quotas)
    for current_pass in range(1, math.ceil(max_passes) + 1):
        caps = (
            math.floor(Fraction(min(current_pass, max_passes)) * size)
            for size in pool_sizes
        )
        residual = [cap - sum(pool_flow.values()) for cap, pool_flow in zip(caps, flow)]
        for source in range(len(quotas)):
            while demand[source] and (
                path := _find_augmenting_path(source, pools_by_source, flow, residual)
            ):
                reverse_edges = [
                    (pool, old_source)
                    for (_, old_source), (pool, _) in zip(path, path[1:])
                ]
                reverse_caps = (
                    flow[pool][old_source] for pool, old_source in reverse_edges
                )
                bottleneck = min(demand[source], residual[path[0][0]], *reverse_caps)
                for pool, new_source in path:
                    flow[pool][new_source] += bottleneck
                for pool, old_source in reverse_edges:
                    flow[pool][old_source] -= bottleneck
                residual[path[0][0]] -= bottleneck
                demand[source] -= bottleneck
    return flow


def _find_augmenting_path(
    target: int,
    pools_by_source: list[list[int]],
    flow: list[dict[int, int]],
    residual: list[int],
) -> list[tuple[int, int]]:
    """Return the shortest augmenting path to `target` as (pool, source) edges, or an empty list.

    The first pool has residual capacity. Each later pool reroutes flow that it had allocated to
    the source of the preceding edge.
    """
    path_to_target = {target: []}
    queue = deque([target])
    while queue:
        source = queue.popleft()
        for pool in pools_by_source[source]:
            if residual[pool]:
                return [(pool, source), *path_to_target[source]]
        for pool in pools_by_source[source]:
            for other_source, edge_flow in flow[pool].items():
                if edge_flow and other_source not in path_to_target:
                    path_to_target[other_source] = [
                        (pool, source),
                        *path_to_target[source],
                    ]
                    queue.append(other_source)
    return []
