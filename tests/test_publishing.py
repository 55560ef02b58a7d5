"""Tests for topics and the jobs that publish to them. Malformed lines are synthetic test data."""

import json
import math
from pathlib import Path

import pytest

from hazegraph.plans.feed.dumps import replay_json_files
from hazegraph.plans.feed.messages import snapshot_encode
from hazegraph.sources.files import read_numbered_lines
from tests.support.compare import assert_rows, to_records
from tests.support.inputs import utc_at, load, message, snapshot


def test_snapshot_encoding_round_trips(spark, awkward_dir):
    def nullify_non_finite(value):
        if isinstance(value, dict):
            return {key: nullify_non_finite(item) for key, item in value.items()}
        if isinstance(value, list):
            return list(map(nullify_non_finite, value))
        return None if isinstance(value, float) and not math.isfinite(value) else value

    history = (
        load(awkward_dir, "station_snapshots").drop_columns("received_at").to_pylist()
    )
    expected = {row.pop("snapshot_id"): nullify_non_finite(row) for row in history}
    rows = to_records(snapshot_encode(spark, awkward_dir))
    assert len(rows) == len(expected)
    assert {row["snapshot_id"]: json.loads(row["message"]) for row in rows} == expected
    assert not any("\n" in row["message"] for row in rows)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {n % 7}" * (n % 5) for n in range(2_000)] + ["last"]
    (tmp_path / "file.txt").write_text("\n".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        numbered_df = read_numbered_lines(spark, str(tmp_path / "file.txt"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(numbered_df, enumerate(lines, start=1))
