"""Outlier-robust statistics for which Spark has no built-in function."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def median_slope(x: np.ndarray, y: np.ndarray, at_once: int = 2**18) -> float:
    """Compute the exact Theil-Sen slope for distinct `x`, with about `at_once` slopes in memory."""

    def iter_slope_chunks() -> Iterator[np.ndarray]:
        step = max(1, at_once // len(x))
        for start in range(0, len(x), step):
            dx, dy = (axis - axis[start : start + step, None] for axis in (x, y))
            yield np.nan_to_num(dy[dx > 0] / dx[dx > 0])

    n_pairs = len(x) * (len(x) - 1) // 2
    median_ranks = {(n_pairs - 1) // 2, n_pairs // 2}
    return float(
        np.mean(
            [
                _select_by_rank(iter_slope_chunks, n_pairs, rank, at_once)
                for rank in median_ranks
            ]
        )
    )


def _select_by_rank(
    iter_chunks: Callable[[], Iterator[np.ndarray]],
    count: int,
    rank: int,
    n_pivots: int,
) -> float:
    """Select the value at `rank` among `count` finite values, rescanning them to bound memory.

    Each iteration ranks evenly sampled pivots and narrows the search to the two that bracket
    `rank`, which leaves about one in `n_pivots` of the values.
    """
    low, high = -np.inf, np.inf
    while True:
        stride = -(-count // n_pivots)
        samples = [
            chunk[(low < chunk) & (chunk < high)][::stride].copy()
            for chunk in iter_chunks()
        ]
        pivots = np.unique(np.concatenate([[low, high], *samples]))
        n_less, n_less_equal = sum(
            np.array([chunk.searchsorted(pivots, side) for side in ("left", "right")])
            for chunk in map(np.sort, iter_chunks())
        )
        idx = n_less_equal.searchsorted(rank, "right")
        if n_less[idx] <= rank:
            return pivots[idx]
        low, high, count = (
            pivots[idx - 1],
            pivots[idx],
            n_less[idx] - n_less_equal[idx - 1],
        )


@F.pandas_udf(DoubleType())
def theil_sen_slope(xs: pd.Series, ys: pd.Series) -> pd.Series:
    """Apply `median_slope` to each row of two array columns."""
    return pd.Series([median_slope(x, y) for x, y in zip(xs, ys)], dtype=float)
