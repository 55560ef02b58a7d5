"""End-to-end tests for the CLI commands, from input files to output files."""

import json
import os
from pathlib import Path

import pandas as pd
import pytest

from hazegraph.cli import batch, build_parser, main, streams
from hazegraph.cli.options import position
from hazegraph.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from hazegraph.streaming.alerts import read_alerts
from tests.support.compare import assert_rows
from tests.support.inputs import (
    arrow_table,
    utc_at,
    city,
    land_stream_file,
    make_history_rows,
    measurement,
    message,
    snapshot,
    write_tables,
)

STREET = "Main St\nNorth"
GAZETTEER = "header\nAlba;Alba;1;2;Aaland;AA;AAL;North;;1000;1\nbroken\n"


@pytest.fixture
def run(spark, folder):
    """Return a helper that runs a command line, expanding `@` to the test directory."""
    return lambda line: main(line.replace("@", f"{folder}/").split(), spark)


@pytest.fixture
def sources(folder) -> None:
    Path(folder, "cities.csv").write_text(GAZETTEER)
    body = json.dumps(
        {"results": [snapshot(measurement(0, 1.0)), snapshot(measurement(0, 50.0))]}
    )
    land_stream_file(
        f"{folder}/responses",
        arrow_table([(1, utc_at(0), 200, body)], TABLE_SCHEMAS["api_responses"]),
    )


def read_csv_folder(path: str) -> pd.DataFrame:
    return pd.concat(pd.read_csv(file, dtype=str) for file in Path(path).glob("*.csv"))


def test_republished_history_raises_alerts(spark, folder, run):
    rows = make_history_rows(
        [snapshot(measurement(0, 50.0)), snapshot(measurement(1, 60.0))]
    )
    land_stream_file(
        f"{folder}/history", arrow_table(rows * 2, TABLE_SCHEMAS["station_snapshots"])
    )
    run("publish-history --history @history --topic @snapshots")
    run("alerts --topic @snapshots --output @alerts --batch-size 1 --once")
    alerts = read_alerts(spark, f"{folder}/alerts")
    assert_rows(alerts.select("n_readings", "peak_pm25"), [(2, 60.0)])


def test_nearest_city_respects_radius_option(folder, run):
    land_stream_file(
        f"{folder}/cities", arrow_table([message(1, city())], MESSAGE_SCHEMA)
    )
    Path(folder, "points.csv").write_text(f'id,lat,lon\n"{STREET}",1.3,2\n')
    for radius, name in [(25, "---"), (40, "Alba")]:
        run(
            f"nearest-city --input @points.csv --output @out --cities @cities --radius-km {radius}"
        )
        assert read_csv_folder(f"{folder}/out")[["id", "city"]].values.tolist() == [
            [STREET, name]
        ]


def test_geocode_csv_uses_recorded_responses(folder, run):
    response = (
        1,
        utc_at(0),
        1.3,
        2.0,
        200,
        "application/json",
        '{"address": {"town": "Bruma"}}',
    )
    land_stream_file(
        f"{folder}/answers",
        arrow_table([response], TABLE_SCHEMAS["geocoder_responses"]),
    )
    Path(folder, "points.csv").write_text(f'id,lat,lon\n"{STREET}",1.30,2\n')
    run("geocode-csv --input @points.csv --output @out --geocoder @answers")
    assert read_csv_folder(f"{folder}/out").values.tolist() == [
        [STREET, "1.30", "2", "Bruma"]
    ]


def test_fill_answers_stores_results_for_loaded_points(folder, run):
    land_stream_file(
        f"{folder}/answers", arrow_table([], TABLE_SCHEMAS["geocoder_responses"])
    )
    land_stream_file(
        f"{folder}/history",
        arrow_table(
            make_history_rows([snapshot()]), TABLE_SCHEMAS["station_snapshots"]
        ),
    )
    Path(folder, "points.csv").write_text("id,latitude,longitude\n1,1,2\n2,3,4\n")
    run("load-csv --input @points.csv --output @loaded")
    input_args = "--points @loaded/points --history @history --geocoder @answers"
    run(f"fill-answers {input_args} --sweeps 1 --output @store")
    assert sorted(pd.read_parquet(f"{folder}/store/answers").latitude) == [1, 3]


def test_query_command_prints_or_writes_results(tmp_path, run, capsys):
    write_tables(tmp_path, snapshot_messages=[message(1, snapshot())])
    run("query snapshot_decode --data @")
    assert "Alba" in capsys.readouterr().out
    run("query snapshot_decode --data @ --output @out")
    assert pd.read_parquet(tmp_path / "out").city.tolist() == ["Alba"]


@pytest.mark.parametrize(
    "line, result",
    [
        ("backfill --history @history --keys station", "Measurement"),
        ("normalise --history @history", "table=readings"),
        ("refresh-gazetteer --file @cities.csv --rejects @rejects", "cities"),
        ("busiest-cities --history @history --batch-size 1 --once", "summary"),
        ("tail --topic @snapshots --start 1 --once", "rows"),
        ("geocode-stream --topic @snapshots --geocoder @answers --once", "rows"),
        ("city-as-of --snapshots @snapshots --cities @cities --once", "enriched"),
    ],
)
def test_command_writes_one_row(folder, run, sources, line, result):
    payload = snapshot(measurement(0, 1.0))
    land_stream_file(
        f"{folder}/history",
        arrow_table(make_history_rows([payload]), TABLE_SCHEMAS["station_snapshots"]),
    )
    land_stream_file(
        f"{folder}/snapshots", arrow_table([message(1, payload)], MESSAGE_SCHEMA)
    )
    land_stream_file(
        f"{folder}/answers", arrow_table([], TABLE_SCHEMAS["geocoder_responses"])
    )
    run(f"{line} --output @out")
    assert len(pd.read_parquet(f"{folder}/out/{result}")) == 1


def test_compacts_streamed_archive(folder, run):
    land_stream_file(
        f"{folder}/snapshots",
        arrow_table([message(n, snapshot()) for n in (1, 2)], MESSAGE_SCHEMA),
    )
    run("archive --topic @snapshots --output @out --once")
    run("compact-archive --archive @out/archive --output @compacted")
    assert pd.read_parquet(f"{folder}/compacted").n_records.tolist() == [2]


def test_default_intervals_and_start_positions():
    parse = build_parser().parse_args
    assert (
        parse("publish-feed --responses r --topic t --output o".split()).interval
        == "30 minutes"
    )
    assert parse("archive --topic t --output o".split()).interval == "10 seconds"
    assert parse("tail --topic t --output o".split()).start == "latest"
    assert [position("17"), position("2024-03-01T02:00")] == [17, utc_at(2)]


@pytest.mark.parametrize(
    "name", [command.name for command in (*streams.COMMANDS, *batch.COMMANDS)]
)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert name in capsys.readouterr().out
