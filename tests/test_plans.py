"""Tests for physical plan properties that determine how the jobs scale to large inputs."""

import re

import pytest

from hazegraph.operators import keyed
from hazegraph.operators.readings import mass_readings
from hazegraph.plans.reports.guidelines import air_quality_index
from hazegraph.sinks.files import BatchId
from hazegraph.sinks.store import Store, Table
from hazegraph.sources.tables import read_history, read_snapshots, read_table, spread
from hazegraph.streaming.runtime import changed_keys_scope
from tests.support.compare import to_sorted_tuples


def get_formatted_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def test_readings_prune_columns_and_partially_aggregate_before_shuffle(
    spark, sample_dir
):
    plan = get_formatted_plan(mass_readings(read_history(spark, sample_dir), ["pm25"]))
    read_schema = re.search(r"ReadSchema: (.*)", plan)[1]
    assert not re.search("coordinates|received_at|city", read_schema)
    assert "IsNotNull(country)" in re.search(r"PushedFilters: (.*)", plan)[1]
    assert plan.count("hashpartitioning") == 1
    assert plan.index("partial_max") < plan.index("hashpartitioning")


def test_report_adds_one_shuffle_to_readings_plan(spark, sample_dir):
    assert (
        get_formatted_plan(air_quality_index(read_history(spark, sample_dir))).count(
            "hashpartitioning"
        )
        == 2
    )


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    stations_df = read_snapshots(spark, sample_dir).select(
        "city", "country", "latitude"
    )
    filtered_df = stations_df.filter(
        "city IS NOT NULL AND country = 'AA' AND latitude > 0"
    )
    assert get_formatted_plan(filtered_df).count("from_json") == get_formatted_plan(
        stations_df
    ).count("from_json")


def test_join_lookup_broadcasts_only_below_size_threshold(
    spark, sample_dir, monkeypatch
):
    points_df = read_table(spark, sample_dir, "coordinate_points")
    counts_df = (
        read_table(spark, sample_dir, "geocoder_responses").groupBy("latitude").count()
    )
    broadcast_df = keyed.join_lookup(points_df, counts_df, ["latitude"])
    assert "BroadcastHashJoin" in get_formatted_plan(
        broadcast_df
    ) and "hashpartitioning" not in get_formatted_plan(broadcast_df)

    monkeypatch.setattr(keyed, "MAX_BROADCAST_BYTES", 1_000)
    salted_df = keyed.join_lookup(points_df, counts_df, ["latitude"])
    shuffles = re.findall(r"hashpartitioning\(.*", get_formatted_plan(salted_df))
    assert len(shuffles) == 2 and all("_salt" in shuffle for shuffle in shuffles)
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(broadcast_df)


def test_batch_scans_only_affected_days(spark, folder):
    table = Table("rows", ("id", "day"), "id bigint, day date")
    store = Store(spark, folder)
    df = spark.range(100).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    for batch_number in range(2):
        store.apply_once(
            BatchId("writer", batch_number), lambda txn: txn.upsert(table, df)
        )
    affected_df = store.read(table, changed_keys_scope(df.filter("id = 1"), table.keys))
    assert "EqualTo(day,1970-01-02)" in get_formatted_plan(affected_df)
    assert affected_df.count() == 1


@pytest.mark.parametrize("n_files, is_spread", [(1, True), (6, False)])
def test_only_low_parallelism_scans_are_repartitioned(
    spark, folder, n_files, is_spread
):
    path = f"{folder}/100% noise"
    spark.range(400_000, numPartitions=n_files).selectExpr(
        "xxhash64(id) AS x"
    ).write.parquet(path)
    assert (
        "RoundRobin" in get_formatted_plan(spread(spark.read.parquet(path)))
    ) == is_spread
