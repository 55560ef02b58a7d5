"""Tests for the table store, append-only sinks, CSV output and the shared working directory."""

import math
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hazegraph.filesystem import Location
from hazegraph.sinks import store as store_module
from hazegraph.sinks.files import (
    BatchId,
    append_once,
    read_appended,
    replace_csv,
    write_table,
)
from hazegraph.sinks.ledger import VersionLog
from hazegraph.sinks.store import Store, Table, Transaction
from hazegraph.workspace import materialize, new_folder, shared_folder
from tests.support.awkward import NAMES
from tests.support.compare import assert_rows

SCHEMA = "key int, value string"
TABLE = Table("things", ("key",), SCHEMA)
OTHER = Table("others", ("key",), SCHEMA)


def test_store_matches_reference_dict_across_compactions(
    spark, frame, folder, monkeypatch
):
    monkeypatch.setattr(store_module, "PARTS_PER_MERGE", 3)
    rng, store, expected = random.Random(1), Store(spark, folder), {}
    for batch_number in range(13):
        updates = {
            key: rng.choice([None, "a", "b"]) for key in rng.sample(range(12), 5)
        }
        if batch_number % 2:
            updates = {key: value for key, value in updates.items() if key < 8}
            expected = {key: value for key, value in expected.items() if key >= 8}
        expected |= updates

        def apply_changes(txn: Transaction) -> None:
            batch_df = frame(list(updates.items()), SCHEMA)
            if batch_number % 2:
                txn.replace(
                    TABLE, batch_df, lambda stored_df: stored_df.filter("key < 8")
                )
            else:
                txn.upsert(TABLE, batch_df)

        store.apply_once(BatchId("writer", batch_number), apply_changes)
        assert_rows(Store(spark, folder).read(TABLE), expected.items())
    assert len(store.view().folders()) == 3


def test_batch_commit_is_idempotent_and_atomic(spark, frame, folder):
    store = Store(spark, folder)

    def write_batch(value: str, fail: bool = False):
        def apply_changes(txn: Transaction) -> None:
            txn.upsert(TABLE, frame([(1, value)], SCHEMA))
            assert store.read(TABLE).isEmpty()
            if fail:
                raise OSError("cut off")
            txn.upsert(OTHER, txn.read(TABLE))

        store.apply_once(BatchId("writer", 0), apply_changes)

    with pytest.raises(OSError):
        write_batch("lost", fail=True)
    assert store.read(TABLE).isEmpty()
    write_batch("first")
    write_batch("again")
    for table in (TABLE, OTHER):
        assert_rows(Store(spark, folder).read(table), [(1, "first")])


def test_version_log_loads_latest_version_and_rejects_stale_writer(spark, folder):
    location = Location(spark, folder)
    writer = VersionLog(location, {})
    stale_writer = VersionLog(location, {})
    for version in range(1, 20):
        writer.commit({"version": version})
        assert VersionLog(location, {}).content == {"version": version}
    with pytest.raises(FileExistsError):
        stale_writer.commit({})
    stale_writer.refresh()
    assert stale_writer.version == 19


def test_append_once_is_idempotent_and_atomic(spark, frame, folder):
    df = frame([(1, "a"), (2, "")], SCHEMA)
    failing_df = df.filter(F.assert_true(df.key == 1, "cut off").isNull())
    with pytest.raises(Exception, match="cut off"):
        append_once(failing_df.repartition(2), folder, BatchId("writer", 0), "json")
    assert read_appended(spark, folder, SCHEMA, "json").isEmpty()
    for batch_number in (0, 0, 1):
        append_once(df, folder, BatchId("writer", batch_number), "json")
    assert_rows(read_appended(spark, folder, SCHEMA, "json"), [(1, "a"), (2, "")] * 2)


def test_csv_round_trips_edge_case_strings_and_numbers(frame, folder):
    texts = [
        *NAMES,
        None,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "x" * 100_000,
        "﻿mark",
        "nul\0l",
    ]
    rows = [
        (text, value)
        for text in texts
        for value in (None, 0.1 + 0.2, math.nan, -math.inf)
    ]
    replace_csv(frame([("old", 1.0)], "text string, value double"), folder)
    assert_rows(replace_csv(frame(rows, "text string, value double"), folder), rows)


def test_table_is_fully_overwritten_only_when_replace_is_set(frame, folder):
    path = f"{folder}/table"
    new_df = frame([(1, "new")], SCHEMA)
    write_table(frame([(1, "old"), (2, "old")], SCHEMA), path, ["key"])
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(new_df, path, ["key"])
    assert_rows(write_table(new_df, path, ["key"], replace=True), [(1, "new")])


def test_replace_csv_does_not_overwrite_unrelated_files(frame, tmp_path):
    notes_path = tmp_path / "notes.csv"
    notes_path.write_text("kept")
    for path in (tmp_path, notes_path):
        with pytest.raises(FileExistsError):
            replace_csv(frame([(1, "a")], SCHEMA), str(path))
    assert notes_path.read_text() == "kept"


def test_table_with_different_partitioning_or_format_is_not_overwritten(frame, folder):
    df = frame([(1, "a")], SCHEMA)
    path = f"{folder}/table"
    existing_df = write_table(df, path, ["key"])
    with pytest.raises(FileExistsError):
        replace_csv(df, path)
    for partition_cols in ([], ["value"]):
        with pytest.raises(FileExistsError):
            write_table(df, path, partition_cols, replace=True)
    assert_rows(existing_df, [(1, "a")])


def test_intermediate_results_use_configured_checkpoint_dir(spark, frame):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_folder(spark, "job").startswith(checkpoint_dir)
    assert_rows(materialize(frame([(1, "a")], SCHEMA)), [(1, "a")])
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
