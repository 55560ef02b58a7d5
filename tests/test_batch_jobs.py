"""Tests for the side outputs and edge cases of the batch jobs."""

import random
from datetime import date
from pathlib import Path

import pytest

from hazegraph import crosscheck
from hazegraph.operators.decoding import decode_cities, flatten_coordinates
from hazegraph.plans.feed.archive import archive_history, compact_archive
from hazegraph.plans.feed.dumps import profile_schema
from hazegraph.plans.gazetteer.matching import match_city_names
from hazegraph.plans.gazetteer.refresh import (
    CITIES,
    refresh_cities,
    store_published_cities,
)
from hazegraph.plans.geography.maps import detect_smog_events
from hazegraph.plans.quality.cleaning import normalise_readings
from hazegraph.plans.quality.spikes import find_spikes, reading_spikes
from hazegraph.plans.quality.stations import peer_bias
from hazegraph.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from hazegraph.session import forced_settings
from hazegraph.sinks.store import Store
from hazegraph.sources.tables import read_history
from tests.support.compare import assert_rows, assert_frames_equal, run_sql
from tests.support.inputs import (
    city,
    make_history_rows,
    measurement,
    message,
    snapshot,
    write_tables,
)


@pytest.fixture
def history(frame):
    return lambda *rows: flatten_coordinates(
        frame(make_history_rows(rows), TABLE_SCHEMAS["station_snapshots"])
    )


@pytest.fixture
def cities(frame):
    return lambda *rows: decode_cities(
        frame([message(*row) for row in enumerate(rows)], MESSAGE_SCHEMA)
    )


def test_normalisation_partitions_by_day_records_reject_reasons_and_is_idempotent(
    spark, history, folder
):
    snapshots = history(
        snapshot(
            measurement(0, 2.0, "PM2.5", "µg/m³"),
            measurement(24, 0.5, "no2", "ppm"),
            measurement(1, 1.0, "pm25", "ppb"),
            measurement(2, -999.0),
            {**measurement(3, 1.0), "lastUpdated": "n/a"},
            None,
        ),
        snapshot(measurement(0, 1.0), location=None),
    )
    for input_df in (snapshots, snapshots.union(snapshots)):
        normalised_df = normalise_readings(input_df, folder)
        assert_rows(
            normalised_df.select("parameter", "value_ugm3"),
            [("pm25", 2.0), ("no2", 940.0)],
        )
        reasons = [
            "no_conversion",
            "bad_value",
            "bad_time",
            "no_parameter",
            "no_station",
        ]
        rejects_df = spark.read.parquet(f"{folder}/table=rejects")
        assert_rows(rejects_df.select("reason"), zip(reasons))
    partitions = sorted(
        path.name for path in Path(folder, "table=readings").glob("day=*")
    )
    assert partitions == ["day=2024-03-01", "day=2024-03-02"]


def test_compaction_fails_on_malformed_line(spark, history, folder):
    archive_history(history(snapshot(), snapshot()), f"{folder}/archive")
    partition_dir = next(Path(folder, "archive").glob("day=*"))
    (partition_dir / "damaged.json").write_text("\n")
    with pytest.raises(RuntimeError, match="has 3 records"):
        compact_archive(spark, f"{folder}/archive", f"{folder}/table")


def test_refresh_applies_changes_and_is_idempotent(spark, frame, cities, folder):
    store = Store(spark, folder)
    store_published_cities(
        store, cities(city(id="kept"), city(id="grown"), city(id="gone"))
    )
    entries = [
        ("1000", "kept"),
        ("5", "grown"),
        ("2000", "grown"),
        ("", "new"),
        ("1", ""),
    ]
    csv_lines = [
        "header",
        *[
            f"Alba;;1;2;;AA;;;;{population};{city_id}"
            for population, city_id in entries
        ],
    ]
    lines_df = frame(list(enumerate(csv_lines)), TABLE_SCHEMAS["gazetteer_lines"])

    first_refresh = refresh_cities(store, lines_df, f"{folder}/rejects").select(
        "id", "action"
    )
    expected_actions = {
        "kept": "keep",
        "grown": "update",
        "gone": "delete",
        "new": "insert",
    }
    assert_rows(first_refresh, expected_actions.items())
    assert_rows(
        refresh_cities(store, lines_df, f"{folder}/rejects").select("action"),
        [("keep",)] * 3,
    )
    stored_df = Store(spark, folder).read(CITIES).select("id", "population")
    assert_rows(stored_df, [("kept", 1000.0), ("grown", 2000.0), ("new", None)])


def test_exact_name_match_outranks_fuzzy_match_to_larger_city(history, cities):
    gazetteer = cities(city("Álba", id="small", population=1), city("Albi", id="large"))
    snapshots = history(
        *[snapshot(city=name) for name in (" ALBA", "Albo", "Ablo", " ")]
    )
    assert_rows(
        match_city_names(snapshots, gazetteer).select("city", "city_id", "edits"),
        [
            (" ALBA", "small", 0),
            ("Albo", "large", 1),
            ("Ablo", None, None),
            (" ", None, None),
        ],
    )


def test_smog_events_span_antimeridian_and_midnight(history):
    observations = [(0, 179.9), (24, -179.9), (72, 180.0)]
    rows = [
        snapshot(measurement(hour, 40.0), spot=(0.0, longitude))
        for hour, longitude in observations
    ]
    assert_rows(
        detect_smog_events(history(*rows)).select(
            "first_day", "cell_col", "n_cell_days"
        ),
        [(date(2024, 3, 1), 359, 2), (date(2024, 3, 4), -360, 1)],
    )


def test_peer_mean_retains_precision_for_extreme_outlier(history):
    levels = {"broken": 3.4e38, "low": 10.0, "high": 20.0}
    rows = [
        snapshot(*[measurement(hour, level) for hour in range(24)], location=name)
        for name, level in levels.items()
    ]
    outlier_df = peer_bias(history(*rows)).filter("location = 'broken'")
    assert_rows(outlier_df.select("n_hours", "peer_mean"), [(24, 15.0)])


def test_spike_detection_is_independent_of_arrow_batch_boundaries(spark, awkward_dir):
    expected = run_sql(crosscheck.get_statement("reading_spikes"), awkward_dir)
    with forced_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_frames_equal(find_spikes(read_history(spark, awkward_dir)), expected)


def test_spike_detection_handles_per_minute_readings(spark, tmp_path):
    rng = random.Random(1)
    # DST ends in the session time zone during this range, which must not affect the result.
    minutes = range(35 * 24 * 60, 38 * 24 * 60)
    rows = [
        snapshot(measurement(minute / 60, rng.lognormvariate(0, 1)))
        for minute in minutes
    ]
    data_dir = write_tables(tmp_path, station_snapshots=make_history_rows(rows))
    expected = run_sql(crosscheck.get_statement("reading_spikes"), data_dir)
    assert_frames_equal(reading_spikes(spark, data_dir), expected)


def test_schema_profile_counts_only_valid_json_objects(frame):
    # The malformed lines are synthetic.
    malformed_lines = [
        None,
        "",
        "[1]",
        '{"a":NaN}',
        '{"a":1} x',
        "{'a':1}",
        '{"a":01}',
        '{"a":' * 100_000,
    ]
    valid_lines = [' {"a":[1,1e999]} ', '{"\\ud800":null}']
    lines_df = frame(
        [("f", line) for line in malformed_lines + valid_lines],
        "file_name string, line_text string",
    )
    expected = [
        ("a", "array", 1, 1, 1),
        ("a[]", "number", 2, 1, 1),
        ("?", "null", 1, 1, 1),
    ]
    assert_rows(profile_schema(lines_df), expected)
