"""Test that tasks and shuffles stay small as the tables grow. All rows are synthetic."""

import pytest

from hazegraph.operators import keyed
from hazegraph.plans.feed.health import delivery_delay
from hazegraph.plans.feed.messages import snapshot_encode
from hazegraph.plans.models.faults import compute_daily_symptoms
from hazegraph.plans.models.source_factors import estimate_source_shares
from hazegraph.plans.quality.cleaning import validate_measurements
from hazegraph.plans.quality.sensors import find_revised_measurements
from hazegraph.plans.reports.city_tables import daily_statistics, pivot_hourly_means
from hazegraph.plans.reports.guidelines import exceedance_days
from hazegraph.plans.reports.patterns import correlations, daily_cycle
from hazegraph.sources import tables
from hazegraph.streaming import backlog, silences
from tests.support.compare import assert_rows
from tests.support.inputs import make_history_rows, measurement, snapshot, write_tables


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write two days of history for ten stations that send each hour's two measurements twice."""
    snapshots = [
        snapshot(
            measurement(hour, hour), measurement(hour, 2 * hour, "no2"), location=str(n)
        )
        for hour in range(48)
        for n in [*range(10)] * 2
    ]
    return write_tables(
        tmp_path_factory.mktemp("growth"),
        station_snapshots=make_history_rows(snapshots),
    )


def test_backlog_sort_tasks_have_bounded_size(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(backlog, "ROWS_PER_SORT_TASK", 100)
    stream = backlog.stream_table_in_order(spark, data_dir, "station_snapshots", folder)
    rows_per_file = (
        spark.read.parquet(f"{folder}/_sorted/files")
        .groupBy("_metadata.file_name")
        .count()
    )
    row_counts = [count for _, count in rows_per_file.collect()]
    assert sum(row_counts) == 960 and max(row_counts) < 150
    assert stream.sparkSession is spark


def test_silent_stations_prunes_columns_before_sort(
    spark, data_dir, folder, monkeypatch
):
    monkeypatch.setattr(silences, "new_folder", lambda *_: folder)
    assert silences.stream_silent_stations(spark, data_dir).count() == 0
    schema = spark.read.parquet(f"{folder}/_sorted/files").schema.simpleString()
    assert not any(
        name in schema for name in ("coordinates", "city", "parameter", "value")
    )


@pytest.fixture
def history(spark, data_dir):
    return tables.read_history(spark, data_dir)


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Return a helper listing hash shuffles in a DataFrame and in prior checkpoints and writes."""
    plan_lines = []
    dataframe_cls = type(spark.range(0))

    def collect_shuffles(df) -> list[str]:
        plan_lines.extend(
            df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        return [line for line in plan_lines if "Exchange hashpartitioning" in line]

    def with_plan_capture(action):
        def wrapper(df):
            collect_shuffles(df)
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return collect_shuffles


def is_by_station_day(shuffle: str) -> bool:
    return "location#" in shuffle and "day#" in shuffle and "parameter#" not in shuffle


def test_small_split_size_applies_only_to_snapshot_scan(spark, data_dir, monkeypatch):
    original_conf = spark.conf.getAll
    monkeypatch.setattr(tables, "SCAN_BYTES_PER_TASK", 1_024)
    df = tables.read_table(spark, data_dir, "station_snapshots")
    assert df.rdd.getNumPartitions() > 5 and df.count() == 960
    assert df.sparkSession is spark and spark.conf.getAll == original_conf


def test_daily_statistics_partitions_by_station_day(history, shuffles):
    daily_stats = daily_statistics(history)
    assert is_by_station_day(shuffles(daily_stats)[0])
    expected = [(240, 10, median) for median in (11.5, 35.5, 23.0, 71.0)]
    assert_rows(
        daily_stats.select("n_readings", "n_stations", "median_value"), expected
    )


def test_find_revised_measurements_shuffles_once(spark, tmp_path, shuffles):
    snapshots = [
        snapshot(measurement(0, value), measurement(1, 5)) for value in (1, 1, 2)
    ]
    data_dir = write_tables(tmp_path, station_snapshots=make_history_rows(snapshots))
    revised = find_revised_measurements(tables.read_history(spark, data_dir))
    assert list(map(is_by_station_day, shuffles(revised))) == [True]
    assert_rows(revised.select("n_copies", "n_changes", "last_value"), [(3, 1, 2.0)])


@pytest.mark.parametrize("words", [1, 2**19])
def test_deduplication_handles_hash_collisions(frame, monkeypatch, words):
    monkeypatch.setattr(keyed, "_BITMAP_WORDS", words)
    distinct_rows = [(None, "none"), *[(n, str(n)) for n in range(-100, 100)]]
    df = frame(distinct_rows + distinct_rows[::9] * 2, "id bigint, text string")
    assert_rows(keyed.drop_sparse_duplicates(df, "id"), distinct_rows)


def test_unique_snapshots_skip_deduplication_shuffle(spark, data_dir, monkeypatch):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_drop_duplicates = dataframe_cls.dropDuplicates

    def drop_duplicates_spy(df, subset):
        row_counts.append(df.count())
        return original_drop_duplicates(df, subset)

    monkeypatch.setattr(dataframe_cls, "dropDuplicates", drop_duplicates_spy)
    assert snapshot_encode(spark, data_dir).count() == 960
    assert row_counts == [0]


def test_last_per_key_clusters_rows_by_partial_key(spark):
    df = spark.range(0, 200, 1, 1).selectExpr("id", "id % 4 AS part", "0 AS arrival")
    latest = keyed.last_per_key(df, ["id", "part"], ["arrival"], ["part"])
    parts = [row.part for row in latest.collect()]
    assert len(parts) == 200 and sum(a != b for a, b in zip(parts, parts[1:])) < 12


def test_validate_measurements_partitions_by_station_day(history, shuffles):
    validated = validate_measurements(history)
    assert list(map(is_by_station_day, shuffles(validated))) == [True]
    assert validated.count() == 960


def test_delivery_delay_does_not_shuffle_by_measurement_time(history, shuffles):
    delays = delivery_delay(history.union(history.filter("snapshot_id < 50")))
    assert not any("measured_at#" in shuffle for shuffle in shuffles(delays))
    assert_rows(delays.select("n_measurements", "n_copies"), [(960, 1920)])


def test_daily_symptoms_does_not_shuffle_by_measurement_time(history, shuffles):
    symptoms = compute_daily_symptoms(history)
    assert not any("measured_at#" in shuffle for shuffle in shuffles(symptoms))
    assert symptoms.filter("n_hours = 24").count() == 40


def test_correlations_pairs_readings_without_extra_shuffle(history, shuffles):
    pairs = correlations(history)
    assert len(shuffles(pairs)) == 2
    assert_rows(pairs, [("AA", "Alba", "no2", "pm25", 480, 1.0)])


def test_estimate_source_shares_shuffles_by_station_once(history, folder, shuffles):
    shares = estimate_source_shares(history, f"{folder}/profiles")
    assert sum("location#" in shuffle for shuffle in shuffles(shares)) == 1
    assert_rows(shares.select("n_samples"), [(480,)] * 3)


def test_exceedance_days_shuffles_by_station_once(history, shuffles):
    exceedances = exceedance_days(history)
    assert sum("location#" in shuffle for shuffle in shuffles(exceedances)) == 1
    assert_rows(
        exceedances,
        [("AA", "Alba", "pm25", 2, 1, 35.5), ("AA", "Alba", "no2", 2, 1, 71.0)],
    )


def test_daily_cycle_prunes_latitude_from_aggregations(history):
    cycle = daily_cycle(history)
    plan = cycle._jdf.queryExecution().executedPlan().toString()
    assert not any(
        "latitude" in line for line in plan.splitlines() if "Aggregate" in line
    )
    assert_rows(cycle.groupBy().sum("n_readings"), [(960,)])


def test_hourly_pivot_counts_distinct_stations_without_extra_shuffle(history, shuffles):
    hourly_means = pivot_hourly_means(history)
    assert len(shuffles(hourly_means)) == 2
    assert_rows(
        hourly_means.select("pm25", "n_stations"),
        [(float(hour), 10) for hour in range(48)],
    )
