"""Tests for the state and output that stateful streaming jobs persist between micro-batches."""

from collections import Counter
from pathlib import Path

import pytest

from hazegraph.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from hazegraph.sources.tables import stream_parquet
from hazegraph.streaming import (
    alerts,
    busiest_cities,
    city_hourly,
    lateness,
    quarantine,
    silences,
)
from hazegraph.streaming.new_readings import read_new_readings, start_new_readings
from tests.support.compare import assert_rows, to_sorted_tuples
from tests.support.inputs import (
    arrow_table,
    utc_at,
    land_stream_file,
    load,
    measurement,
    message,
    naive_at,
    snapshot,
)

STATION = ("AA", "Park")


@pytest.fixture
def feed(spark, folder):
    """Return a helper that writes input rows and runs a streaming job until it has caught up.

    The helper returns the Spark session and the job's output path.
    """

    def run_job(start_query, rows, schema=MESSAGE_SCHEMA, **options) -> tuple:
        stream_df = stream_parquet(
            spark, land_stream_file(f"{folder}/in", arrow_table(rows, schema)), schema
        )
        start_query(stream_df, f"{folder}/out", **options).awaitTermination()
        return spark, f"{folder}/out"

    return run_job


def test_alert_is_inserted_on_open_and_updated_on_close(feed):
    def run_batch(offset: int, *readings: tuple):
        rows = [
            message(offset, snapshot(*[measurement(*reading) for reading in readings]))
        ]
        return alerts.read_alerts(*feed(alerts.start_alerts, rows))

    assert_rows(
        run_batch(1, (0, 35.0), (1, 40.0)), [(*STATION, naive_at(1), None, 1, 40.0)]
    )
    assert_rows(
        run_batch(2, (1, 1.0), (3, 25.0), (2, 1.0)),
        [(*STATION, naive_at(1), None, 2, 40.0)],
    )
    assert_rows(
        run_batch(3, (4, 24.0), (5, 30.0), (6, 36.0)),
        [
            (*STATION, naive_at(1), naive_at(4), 2, 40.0),
            (*STATION, naive_at(6), None, 1, 36.0),
        ],
    )


def test_silence_is_recorded_while_open_and_retracted_by_late_data(feed):
    def run_batch(snapshot_id: int, received: int, measured: int):
        payload = snapshot(measurement(measured, 1.0))
        row = {"snapshot_id": snapshot_id, "received_at": utc_at(received), **payload}
        output = feed(
            silences.start_silences, [row], TABLE_SCHEMAS["station_snapshots"]
        )
        return silences.read_silences(*output)

    assert_rows(run_batch(1, received=0, measured=0), [])
    assert_rows(run_batch(2, received=7, measured=0), [(*STATION, naive_at(0), None)])
    assert_rows(
        run_batch(3, received=9, measured=1), [(*STATION, naive_at(0), naive_at(9))]
    )
    assert_rows(run_batch(4, received=4, measured=2), [])


def test_hourly_aggregate_is_updated_or_deleted_when_reading_is_revised(feed):
    def run_batch(offset: int, value, city: str):
        rows = [message(offset, snapshot(measurement(0, value), city=city))]
        hourly_df = city_hourly.read_city_hourly(
            *feed(city_hourly.start_city_hourly, rows)
        )
        return hourly_df.select("city", "max_value")

    assert_rows(run_batch(1, 9.0, "Alba"), [("Alba", 9.0)])
    assert_rows(run_batch(2, 4.0, "Bruma"), [("Bruma", 4.0)])
    assert_rows(run_batch(3, -1.0, "Bruma"), [])


def test_out_of_range_timestamps_do_not_fail_job(feed):
    for offset, timestamp in enumerate(
        ["9999-12-31T23:00:00-05:00", "0001-01-01T00:00:00+01:00"]
    ):
        rows = [
            message(offset, snapshot({**measurement(0, 1.0), "lastUpdated": timestamp}))
        ]
        output = feed(city_hourly.start_city_hourly, rows)
    assert city_hourly.read_city_hourly(*output).count() == 2


def test_clock_skew_marks_readings_late_only_for_affected_sensor(feed):
    skewed_snapshot = snapshot(measurement(500, 1.0), measurement(0, 1.0))
    feed(lateness.start_lateness, [message(1, skewed_snapshot)])
    measurements = [measurement(hour, 1.0) for hour in (0, 1, 498)] + [
        measurement(0, 1.0, "o3")
    ]
    output = feed(lateness.start_lateness, [message(2, snapshot(*measurements))])
    late_df = lateness.read_late(*output).select(
        "position", "behind_seconds", "seen_before"
    )
    assert_rows(late_df, [(0, 500 * 3600, True), (1, 499 * 3600, False)])
    on_time_df = lateness.read_timely(*output).select("msg_offset", "position")
    assert_rows(on_time_df, [(1, 0), (1, 1), (2, 2), (2, 3)])


def test_far_future_timestamp_does_not_drop_new_readings_as_late(feed):
    for offset, hours in enumerate([[100], [9000], [1, 99, 100]]):
        rows = [message(offset, snapshot(*[measurement(hour, 1.0) for hour in hours]))]
        output = feed(start_new_readings, rows)
    event_times_df = read_new_readings(*output).select("measured_at")
    assert_rows(event_times_df, [(naive_at(hour),) for hour in (1, 99, 100, 9000)])
    assert any(
        Path(output[1], "_progress", "state").rglob("*.changelog")
    ), "state is on disk"


def test_every_message_is_routed_unchanged_to_exactly_one_output(feed, awkward_dir):
    messages = load(awkward_dir, "snapshot_messages")
    output = feed(quarantine.start_quarantine, messages.to_pylist())
    accepted_df = quarantine.read_accepted(*output)
    quarantined_df = quarantine.read_quarantine(*output).select(*accepted_df.columns)
    assert_rows(accepted_df.union(quarantined_df), to_sorted_tuples(messages))


def test_busiest_cities_sketch_stays_within_size_and_error_bounds(feed):
    max_counters, exact_counts = 9, Counter()
    for batch in range(3):
        cities = (
            [""] * 200 + [f"burst {batch}"] * 150 + [f"rare {n}" for n in range(300)]
        )
        exact_counts.update(cities)
        rows = [(city,) for city in [*cities, None]]
        output = feed(
            busiest_cities.start_busiest_cities,
            rows,
            "city string",
            counters=max_counters,
        )

    summary = to_sorted_tuples(busiest_cities.read_busiest_cities(*output, share=0))
    estimates = {city: estimate for city, estimate, _ in summary}
    assert len(summary) <= max_counters
    assert {total for _, _, total in summary} == {exact_counts.total()}
    for city, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(city, 0)
            <= exact_counts.total() / (max_counters + 1)
        )
