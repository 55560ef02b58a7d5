"""Exact quantiles for groups of any size.

Spark's `percentile` holds all values of a group in the memory of one task. Here groups are counted
first, and only small ones are sorted in a single task. For large groups, a histogram locates the
few bins that contain the target ranks, and only the distinct values in those bins are sorted.
"""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegraph.functions.values import magnitude_bin
from hazegraph.workspace import materialize

SMALL_GROUP_ROWS = 100_000

_BINS_PER_DOUBLING = 1024


def compute_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: dict[str, float],
    weight: str | None = None,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Compute exact quantiles per non-null key, with one column for each entry in `fractions`.

    The quantile for fraction p is interpolated at position p * (n - 1). Values must be finite.
    `weight` names an optional frequency column. `df` is scanned more than once.
    """
    frequency = F.col(weight) if weight else F.lit(1)
    values = df.select(*keys, F.col(value_col).alias("_value"), frequency.alias("_n"))
    group_sizes = values.groupBy(*keys).agg(F.count("*").alias("_rows"))
    large_groups = materialize(group_sizes.filter(F.col("_rows") > small_group_rows))
    # Sizing partitions by bytes would give each sort task too many rows if they compress well.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, values.rdd.getNumPartitions()
    )
    if large_groups.isEmpty():
        return _interpolate(
            _rank_all_values(values.repartition(num_partitions, *keys), keys),
            keys,
            fractions,
        )

    small_group_values = values.join(large_groups, list(keys), "left_anti")
    ranked_small = _rank_all_values(
        small_group_values.repartition(num_partitions, *keys), keys
    )
    large_group_values = values.join(large_groups, list(keys), "left_semi")
    ranked_large = _rank_quantile_bins(large_group_values, keys, fractions.values())
    return _interpolate(ranked_small, keys, fractions).union(
        _interpolate(ranked_large, keys, fractions)
    )


def _rank_all_values(
    values: DataFrame, keys: Sequence[str], order: str = "_value"
) -> DataFrame:
    """Add the weighted count of preceding values (`_before`) and of the whole group (`_total`)."""
    window = Window.partitionBy(*keys).orderBy(order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_count = F.sum("_n").over(running_window) - F.col("_n")
    return values.withColumns(
        {"_before": preceding_count, "_total": F.sum("_n").over(full_window)}
    )


def _rank_quantile_bins(
    values: DataFrame, keys: Sequence[str], fractions: Iterable[float]
) -> DataFrame:
    """Rank values like `_rank_all_values`, but only in the bins that contain the target ranks."""
    value_counts = (
        values.groupBy(*keys, "_value")
        .agg(F.sum("_n").alias("_n"))
        .withColumn("_bin", magnitude_bin(F.col("_value"), _BINS_PER_DOUBLING))
    )
    histogram = value_counts.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_n"))
    rank_filters = [
        _contains_rank(round_fn(_quantile_position(p)))
        for p in fractions
        for round_fn in (F.floor, F.ceil)
    ]
    bins = (
        _rank_all_values(histogram, keys, "_bin")
        .filter(reduce(operator.or_, rank_filters))
        .drop("_n")
    )
    offset_in_bin = F.sum("_n").over(
        Window.partitionBy(*keys, "_bin").orderBy("_value")
    ) - F.col("_n")
    return value_counts.join(bins, [*keys, "_bin"]).withColumn(
        "_before", F.col("_before") + offset_in_bin
    )


def _interpolate(
    ranked: DataFrame, keys: Sequence[str], fractions: dict[str, float]
) -> DataFrame:
    def interpolate_at(position: Column) -> Column:
        low = F.max(F.when(_contains_rank(F.floor(position)), F.col("_value")))
        high = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_value")))
        return low + (high - low) * F.max(position - F.floor(position))

    quantile_cols = [
        interpolate_at(_quantile_position(p)).alias(name)
        for name, p in fractions.items()
    ]
    return ranked.groupBy(*keys).agg(*quantile_cols)


def _quantile_position(fraction: float) -> Column:
    return (F.col("_total") - 1) * fraction


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_n"))
