"""Upserts into keyed Parquet tables, for clusters without a table format that supports MERGE.

A batch writes only its changed rows, as a new *part* of each table. Parts are merged by key on
read, and tiered compaction keeps the number of rewrites per row logarithmic. A single commit log
entry atomically publishes all parts of a batch and marks the batch as committed, so an interrupted
batch is never visible and a replayed batch is skipped.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.filesystem import Location
from hazegraph.operators.keyed import last_per_key
from hazegraph.sinks.files import BatchId, empty_dataframe, read_in_splits
from hazegraph.sinks.ledger import VersionLog
from hazegraph.workspace import materialize

PARTS_PER_MERGE = 8

# A row can take as little as 3 bytes on disk and 40x that during a sort. Without a cap, small files
# from outlier day partitions inflate the split size until one split holds all the large files.
PARTITIONED_BYTES_PER_TASK = 4 * 2**20

# Use epoch days, since a faulty clock can produce dates outside the range of Python's `date`.
_EPOCH = date(1970, 1, 1)
_NULL_DAY_SENTINEL = 2**31 - 1

# Filters a table to the rows a batch needs. Predicates must match either all versions of a key or
# none. It runs before versions are merged, so its filters are pushed down to the scan.
Scope = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table with one row per non-null key.

    The last write wins unless `combine` defines how to merge versions of a row. Parts are sorted
    by `cluster_by`, so filters on those columns skip most Parquet pages. `day` derives a partition
    date from the keys, so reads can prune unneeded days and merge only the days that occur in
    multiple parts.
    """

    name: str
    keys: Sequence[str]
    schema: str
    combine: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    cluster_by: Sequence[str] = ()
    day: Callable[[], Column] | None = None


class _Part(NamedTuple):
    """A folder of data files. `tier` is its compaction level."""

    name: str
    version: int
    tier: int
    days: Sequence[int] = ()


class Store:
    """A set of tables under one folder, supporting concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Location(spark, folder)

    def view(self) -> "View":
        """Return a view of all tables as of the latest commit."""
        return View(self._folder, self._ledger().content["parts"])

    def read(self, table: Table, scope: Scope | None = None) -> DataFrame:
        return self.view().read(table, scope)

    def apply_once(
        self, batch_id: BatchId, update_fn: Callable[["Transaction"], object]
    ) -> bool:
        """Run `update_fn`, commit and return True. Return False for an already committed batch."""
        commit_log = self._ledger()
        committed = commit_log.content["batches"]
        if committed.get(batch_id.writer, -1) >= batch_id.number:
            return False
        transaction = Transaction(self._folder, commit_log.content["parts"])
        update_fn(transaction)
        commit_log.commit(
            {
                "parts": transaction.parts,
                "batches": {**committed, batch_id.writer: batch_id.number},
            }
        )
        return True

    def apply(self, update_fn: Callable[["Transaction"], object]) -> None:
        """Run `update_fn`, which must be idempotent, and commit its writes."""
        self.apply_once(BatchId("", self._ledger().version), update_fn)

    def _ledger(self) -> VersionLog:
        return VersionLog(self._folder / "_ledger", {"parts": {}, "batches": {}})


class View:
    """A point-in-time view of a store's tables."""

    def __init__(self, folder: Location, parts: dict[str, list]) -> None:
        self._folder = folder
        self.parts = {
            name: [_Part(*part) for part in entries] for name, entries in parts.items()
        }

    def read(self, table: Table, scope: Scope | None = None) -> DataFrame:
        return _drop_tombstones(
            self._combined(table, self.parts.get(table.name, []), scope)
        )

    def versions(self, table: Table) -> DataFrame:
        """Read all row versions, including superseded ones. Unlike `read`, this never shuffles."""
        return _drop_tombstones(self._scan(table, self.parts.get(table.name, [])))

    def on_days(self, start: date | None, before: date) -> "View":
        """Return a view with day-partitioned tables pruned to the range [`start`, `before`)."""
        days = range(
            (start - _EPOCH).days if start else -_NULL_DAY_SENTINEL,
            (before - _EPOCH).days,
        )
        parts = {
            name: _prune_parts(table_parts, lambda day: day in days)
            for name, table_parts in self.parts.items()
        }
        return View(self._folder, parts)

    def folders(self) -> list[str]:
        """List the folders in use. Any others can be vacuumed once their readers have finished."""
        return [
            uri for name, parts in self.parts.items() for uri in self._uris(name, parts)
        ]

    def _combined(
        self, table: Table, parts: list[_Part], scope: Scope | None = None
    ) -> DataFrame:
        """Merge the given parts into one row per key, including tombstones."""
        if len(parts) <= 1:
            return self._scan(table, parts, scope).drop("_version")
        disjoint_parts, overlapping_parts = [], parts
        if all(part.days for part in parts):
            part_count_by_day = Counter(day for part in parts for day in part.days)
            disjoint_parts = _prune_parts(
                parts, lambda day: part_count_by_day[day] == 1
            )
            overlapping_parts = _prune_parts(
                parts, lambda day: part_count_by_day[day] > 1
            )
        df = self._scan(table, overlapping_parts, scope)
        if table.combine:
            df = table.combine(_drop_tombstones(df), table.keys).withColumn(
                "_deleted", F.lit(False)
            )
        else:
            df = last_per_key(df, table.keys, ["_version"]).drop("_version")
        return self._scan(table, disjoint_parts, scope).drop("_version").unionByName(df)

    def _scan(
        self, table: Table, parts: list[_Part], scope: Scope | None = None
    ) -> DataFrame:
        spark = self._folder.spark
        schema = f"{table.schema}, _version bigint, _deleted boolean"
        if not parts:
            return empty_dataframe(spark, schema)
        uris = self._uris(table.name, parts)
        if table.day:
            df = read_in_splits(spark, uris, schema, PARTITIONED_BYTES_PER_TASK)
        else:
            df = spark.read.schema(schema).parquet(*uris)
        return scope(df).select(*df.columns) if scope else df

    def _uris(self, table_name: str, parts: list[_Part]) -> list[str]:
        part_paths = [
            [f"{part.name}/day={day}" for day in part.days] or [part.name]
            for part in parts
        ]
        return [
            (self._folder / table_name / path).uri
            for paths in part_paths
            for path in paths
        ]


class Transaction(View):
    """A writable view that reads its own writes, which stay hidden from others until commit."""

    def upsert(self, table: Table, df: DataFrame, filed: bool = False) -> DataFrame:
        """Upsert rows, which must have unique keys, and return them as stored.

        Set `filed` to skip the shuffle when `df` was read from a part with the same day partitions.
        """
        return _drop_tombstones(
            self._add(table, df.withColumn("_deleted", F.lit(False)), filed)
        )

    def replace(self, table: Table, df: DataFrame, scope: Scope | None = None) -> None:
        """Upsert `df` and delete all other rows within `scope`, writing only the changes."""
        if table.combine:
            raise ValueError(
                f"rows of {table.name} are combined, so they cannot be replaced"
            )
        if not self.parts.get(table.name):
            self.upsert(table, df)
            return
        value_cols = [name for name in df.columns if name not in table.keys]
        value_struct = F.struct(*value_cols, F.lit(True).alias("_present"))
        source_df = df.select(*table.keys, value_struct.alias("_new"))
        target_df = self.read(table, scope).select(
            *table.keys, value_struct.alias("_old")
        )
        changes_df = (
            source_df.join(target_df, list(table.keys), "full")
            .filter(~F.col("_new").eqNullSafe(F.col("_old")))
            .select(*table.keys, "_new.*", F.col("_new").isNull().alias("_deleted"))
        )
        changes_df = materialize(changes_df.drop("_present"))
        if not changes_df.isEmpty():
            self._add(table, changes_df)

    def expire(self, table: Table, before: date) -> None:
        """Drop day partitions earlier than `before`. This is a metadata-only operation."""
        cutoff_day = (before - _EPOCH).days
        self.parts[table.name] = _prune_parts(
            self.parts.get(table.name, []), lambda day: day >= cutoff_day
        )

    def _add(self, table: Table, df: DataFrame, filed: bool = False) -> DataFrame:
        """Append a part, and compact the newest parts whenever a tier reaches `PARTS_PER_MERGE`."""
        parts = self.parts.get(table.name, [])
        version = parts[-1].version + 1 if parts else 1
        added_parts = self._write(table, df, version, tier=0, filed=filed)
        parts = parts + added_parts
        while sum(part.tier == parts[-1].tier for part in parts) >= PARTS_PER_MERGE:
            older_parts = parts[:-PARTS_PER_MERGE]
            parts_to_compact = parts[-PARTS_PER_MERGE:]
            merged_df = self._combined(table, parts_to_compact)
            if not older_parts:
                merged_df = merged_df.filter(~F.col("_deleted"))
            parts = older_parts + self._write(
                table, merged_df, version, parts_to_compact[0].tier + 1
            )
        self.parts[table.name] = parts
        return self._combined(table, added_parts)

    def _write(
        self, table: Table, df: DataFrame, version: int, tier: int, filed: bool = False
    ) -> list[_Part]:
        """Write a new part and return it in a list, omitting it if day-partitioned and empty."""
        part = _Part(f"{version:09d}-{uuid.uuid4().hex}", version, tier)
        target = self._folder / table.name / part.name
        partition_cols = (
            {"day": F.coalesce(F.unix_date(table.day()), F.lit(_NULL_DAY_SENTINEL))}
            if table.day
            else {}
        )
        df = df.withColumns(
            {**partition_cols, "_version": F.lit(version).cast("bigint")}
        )
        if partition_cols and not filed:
            df = df.hint("rebalance", *partition_cols)
        if table.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *table.cluster_by)
        df.write.parquet(target.uri, partitionBy=list(partition_cols))
        if not partition_cols:
            return [part]
        partition_values = (name.partition("day=")[2] for name in target.entry_names())
        days = sorted(int(value) for value in partition_values if value)
        return [part._replace(days=days)] if days else []


def _prune_parts(parts: list[_Part], predicate: Callable[[int], bool]) -> list[_Part]:
    """Keep only the day partitions matching `predicate`. Unpartitioned parts are left unchanged."""
    pruned_parts = [
        part._replace(days=list(filter(predicate, part.days))) for part in parts
    ]
    return [new for new, old in zip(pruned_parts, parts) if new.days or not old.days]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("_deleted")).drop("_version", "_deleted")
