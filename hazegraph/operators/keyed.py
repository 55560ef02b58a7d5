"""Per-key deduplication and skew-resistant joins."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazegraph.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

_BITMAP_WORDS = 2**19


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it. Wrapping
    the expression in a generator prevents this.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cluster_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest `order` for each key, breaking ties on the other columns.

    Map-side partial aggregation means a hot key shuffles only one row per task. `aggregates` are
    computed over all rows of the key.

    `cluster_by` is a subset of `keys`; rows that share it are kept adjacent for better compression.
    """
    return _one_per_key(F.max, rows, keys, order, aggregates, cluster_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the smallest `order` for each key; see `last_per_key`."""
    return _one_per_key(F.min, rows, keys, order, aggregates)


def _one_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Column],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in {*keys, *order, *aggregates}
    ]
    # Min/max of a struct uses sort-based aggregation, which is fastest when the first column's
    # eight-byte sort prefix decides the order. That holds for timestamps but rarely for strings,
    # so prepend a hash if there is no timestamp key.
    time_keys = [
        name for name, dtype in rows.dtypes if name in keys and dtype == "timestamp"
    ]
    sort_prefix = time_keys or [F.hash(*(cluster_by or keys)).alias("_prefix")]
    grouped = rows.groupBy(
        *sort_prefix, *[name for name in keys if name not in time_keys]
    ).agg(
        agg_fn(F.struct(*order, *other_cols)).alias("_row"),
        *[value.alias(name) for name, value in aggregates.items()],
    )
    return grouped.select(*keys, "_row.*", *aggregates)


def drop_sparse_duplicates(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide rows by `key` when duplicates are rare. Scans `rows` three times.

    Duplicated keys are hashed into a bounded-size bitmap, similar to a Bloom filter, and only rows
    that match it are shuffled. Hash collisions only cause extra rows to be shuffled.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_BITMAP_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.hash(key).bitwiseAND(63)
    )
    # The key column alone compresses so well that partitions sized by bytes would get too many rows.
    keys = rows.select(key)
    keys = keys.repartition(max(1, keys.rdd.getNumPartitions()), key)
    duplicate_keys = (
        keys.groupBy(key).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    )
    bitmap = materialize(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_candidate = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) != 0
    candidates = joined.filter(is_candidate).select(*rows.columns)
    return (
        joined.filter(~is_candidate)
        .select(*rows.columns)
        .union(candidates.dropDuplicates([key]))
    )


def top_k_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key with their `rank`; a task shuffles only its local top `k`."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def prepare_join_side(table: DataFrame) -> DataFrame:
    """Materialize a table, estimate its size, and add a broadcast hint only if it is small.

    Otherwise Spark would learn the size only after it had started shuffling the other side.
    Large tables use a sort-merge join, whose skewed partitions adaptive query execution (AQE) can
    split. AQE cannot do this for a side that comes directly from an aggregation.
    """
    table = materialize(table)
    return _apply_join_hint(table, table.agg(_estimate_total_bytes(table)).first()[0])


def prepare_join_sides(
    table: DataFrame, split_by: Column, values: Sequence[int]
) -> list[DataFrame]:
    """Split `table` into one join side for each of the few `values` of `split_by`.

    Each side is hinted as in `prepare_join_side`, so the small ones are broadcast.
    """
    table = materialize(table)
    sizes = dict(table.groupBy(split_by).agg(_estimate_total_bytes(table)).collect())
    return [
        _apply_join_hint(table.filter(split_by == value), sizes.get(value))
        for value in values
    ]


def _estimate_total_bytes(table: DataFrame) -> Column:
    return F.sum(F.octet_length(F.struct("*").cast("string")) + 16 * len(table.columns))


def _apply_join_hint(table: DataFrame, size: int | None) -> DataFrame:
    if size is None:
        return table.limit(0)
    return F.broadcast(table) if size <= MAX_BROADCAST_BYTES else table.hint("merge")


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup `table` with unique keys to `rows`, whose join keys may be skewed or null."""
    table = prepare_join_side(table.filter(all_not_null(*keys)))
    if how != "left":
        return rows.join(table, list(keys), how)
    # Rows with a null key never match, so salt them to spread them across partitions.
    # The lookup side's salt is not a literal, which the optimizer would turn from a join key
    # into a filter.
    zero_salt = F.when(all_not_null(*keys), 0)
    salted = rows.withColumn("_salt", zero_salt.otherwise(F.hash(*rows.columns)))
    return salted.join(
        table.withColumn("_salt", zero_salt), [*keys, "_salt"], how
    ).drop("_salt")
