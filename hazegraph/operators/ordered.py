"""Order-dependent calculations over groups that may be too large for one task.

A standard window function sends all rows of a key to one task. These operators split each key into
ordered blocks, process the blocks in parallel, and combine only the per-block summaries.
A `block` expression must be non-null and monotonically non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegraph.functions.times import epoch_hour
from hazegraph.functions.values import magnitude_bin
from hazegraph.operators.keyed import all_not_null, join_lookup
from hazegraph.workspace import materialize, materialize_and_release

# An aggregate function (`F.sum`, `F.min` or `F.max`) and its input column.
Accumulator = tuple[Callable[[str], Column], Column]

_ARRIVAL_BLOCK_BITS = 20
_RANK_BLOCK_BITS = 12

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def arrival_block(arrival: Column | str) -> Column:
    """Bucket arrival sequence numbers into blocks of about a million consecutive values."""
    return F.shiftright(arrival, _ARRIVAL_BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **aggregates: Accumulator,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key; null for the first row.

    Each block starts with a seed row holding the aggregates of all preceding blocks. Scans `df`
    twice.
    """
    inputs = {name: value for name, (_, value) in aggregates.items()}
    with_blocks = df.withColumns({"_block": block, **inputs})

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregates.items()
        }

    seeds = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()])
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_block")))
        .withColumn("_is_row", F.lit(False))
    )
    return (
        with_blocks.withColumn("_is_row", F.lit(True))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_block").orderBy("_is_row", *order)
            )
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_running_aggregates_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Accumulator,
) -> DataFrame:
    """Apply `with_running_aggregates` when the order has no natural blocks, e.g. due to many ties.

    Rows are numbered by a distributed sort and split into blocks of a few thousand consecutive rows.
    """
    ranked = materialize_and_release(with_sequence(df, [*keys, *order]))
    block = F.shiftright("sequence", _RANK_BLOCK_BITS)
    return with_running_aggregates(
        ranked, keys, block, ["sequence"], **aggregates
    ).drop("sequence")


def with_previous_max(
    df: DataFrame,
    earlier: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
    value: str,
) -> DataFrame:
    """Add `record`, the maximum `value` seen for the key before each row arrived.

    `earlier` holds the per-key maximum of the data preceding `df`. The first of `arrival_cols`
    must be an arrival sequence number.
    """
    running_max = with_running_aggregates(
        df,
        keys,
        arrival_block(arrival_cols[0]),
        arrival_cols,
        record=(F.max, F.col(value)),
    )
    prior_max = earlier.select(*keys, F.col(value).alias("_carried"))
    joined = join_lookup(running_max, prior_max, keys)
    return joined.withColumn("record", F.greatest("record", "_carried")).drop(
        "_carried"
    )


def filter_new_maxima(
    df: DataFrame,
    earlier: DataFrame,
    keys: Sequence[str],
    arrival_cols: Sequence[str],
    value: str,
) -> DataFrame:
    """Keep rows whose non-null `value` is a new maximum for the key; see `with_previous_max`."""
    with_max = with_previous_max(df, earlier, keys, arrival_cols, value)
    return with_max.filter(
        F.col("record").isNull() | (F.col(value) > F.col("record"))
    ).drop("record")


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Column,
    value: Column,
    min_length: int = 1,
) -> DataFrame:
    """Find maximal runs of consecutive equal values (gaps and islands), using null-safe equality.

    `order` must be unique within a key. Returns the keys, `value`, `length`, and the `order` values
    of the run's `first` and `last` rows.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("_order")
    value_changed = ~F.col("value").eqNullSafe(F.lag("value").over(block_window))
    segments = (
        df.select(
            *keys, block.alias("_block"), order.alias("_order"), value.alias("value")
        )
        .withColumns(
            {
                "_changed": value_changed,
                "_opens": F.lag("_block").over(block_window).isNull(),
                "_closes": F.lead("_block").over(block_window).isNull(),
            }
        )
        .withColumn("_piece", F.count_if("_changed").over(block_window))
        .groupBy(*keys, "_block", "_piece")
        .agg(
            F.first("value").alias("value"),
            F.count("*").alias("length"),
            F.min("_order").alias("first"),
            F.max("_order").alias("last"),
            F.max("_opens").alias("_opens"),
            F.max(F.col("_opens") | F.col("_closes")).alias("_at_edge"),
        )
        .filter(F.col("_at_edge") | (F.col("length") >= min_length))
    )

    # Only segments at block boundaries need merging; interior segments are already complete runs.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    continues_run = (
        F.col("_opens")
        & F.lag("_block").over(merge_window).isNotNull()
        & F.col("value").eqNullSafe(F.lag("value").over(merge_window))
    )
    return (
        segments.withColumn("_lane", F.when(~F.col("_at_edge"), F.col("_block")))
        .withColumn("_starts", ~continues_run)
        .withColumn("_run", F.count_if("_starts").over(merge_window))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.first("value").alias("value"),
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        .filter(F.col("length") >= min_length)
        .drop("_lane", "_run")
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Left join each row to the latest version of its key at or before its `time_col`.

    `versions` must have at most one row per key and timestamp. Both sides are unioned into one
    timeline, so each row is compared with at most one version. Null keys never match.
    """
    value_cols = [name for name in versions.columns if name not in {*keys, time_col}]
    lookup_times = df.filter(all_not_null(*keys)).select(*keys, time_col).distinct()
    timeline = lookup_times.unionByName(
        versions.select(
            *keys, time_col, F.struct(time_col, *value_cols).alias("_version")
        ),
        allowMissingColumns=True,
    )
    is_lookup = F.col("_version").isNull()
    with_version = with_running_aggregates(
        timeline,
        keys,
        epoch_hour(time_col),
        [time_col, is_lookup],
        _match=(F.max, F.col("_version")),
    )
    matches = with_version.filter(is_lookup).select(
        *keys, time_col, *[f"_match.{name}" for name in value_cols]
    )
    return join_lookup(df, matches, [*keys, time_col])


def with_rank(df: DataFrame, keys: Sequence[str], score: str, name: str) -> DataFrame:
    """Add the rank by descending `score` within non-null keys; ties leave gaps, as in SQL RANK."""
    score_counts = df.groupBy(*keys, score).count()
    block = magnitude_bin(-F.col(score), bins_per_doubling=256)
    ranks = with_running_aggregates(
        score_counts, keys, block, [F.desc(score)], _higher=(F.sum, F.col("count"))
    )
    rank = (F.coalesce("_higher", F.lit(0)) + 1).alias(name)
    return join_lookup(df, ranks.select(*keys, score, rank), [*keys, score], "inner")


def with_sequence(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add `sequence`, a non-consecutive ID that increases monotonically with a total `order`."""
    sorted_df = df.orderBy(*order) if order else df
    return sorted_df.withColumn("sequence", F.monotonically_increasing_id())


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global row number starting at 1, sorted by `order` if given.

    Collects one row count per partition to the driver.
    """
    partition_id = F.shiftright("sequence", _ROW_BITS)
    sequenced = materialize(with_sequence(df, order))
    counts = dict(sequenced.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=1
    )
    offset = F.lit(list(offsets)).cast("array<bigint>")[partition_id.cast("int")]
    row_number = offset + F.col("sequence") - F.shiftleft(partition_id, _ROW_BITS)
    return sequenced.withColumn(name, row_number).drop("sequence")
