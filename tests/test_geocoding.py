"""Tests for geocoders and geocoding jobs, using a fake service and synthetic responses."""

import io
import json
import time
from email.message import Message
from functools import partial
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hazegraph.plans.geocoding.csv_files import load_coordinates
from hazegraph.plans.geocoding.service import (
    geocode_csv,
    geocode_with_cache,
    with_geocoded_city,
)
from hazegraph.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from hazegraph.sources import answers, geocoders
from hazegraph.sources.answers import AnswerStore
from hazegraph.sources.geocoders import Reply, ServiceGeocoder
from hazegraph.sources.tables import stream_parquet
from hazegraph.streaming.geocoding import read_geocoded, start_geocoding
from tests.support.compare import assert_rows
from tests.support.inputs import (
    arrow_table,
    utc_at,
    land_stream_file,
    message,
    snapshot,
)

POINTS_SCHEMA = TABLE_SCHEMAS["coordinate_points"]


@pytest.fixture
def service(tmp_path):
    """Return an offline geocoder factory: latitude 2 raises, 3 gets a 429, others get a town."""
    log_path = str(tmp_path / "requests.log")

    def fake_fetch(url: str, timeout_seconds: float) -> Reply:
        latitude = float(parse_qs(urlsplit(url).query)["lat"][0])
        with open(log_path, "a") as file:
            file.write(f"{latitude} {time.monotonic()} {timeout_seconds}\n")
        if latitude == 2:
            raise ValueError("no such place")
        body = json.dumps({"address": {"town": f"Town {latitude:g}"}})
        return Reply(429 if latitude == 3 else 200, "application/json", body)

    return partial(
        ServiceGeocoder,
        "https://geocoder.invalid/reverse",
        fetch=fake_fetch,
        backoff_seconds=0.2,
    )


def read_request_log(tmp_path: Path) -> np.ndarray:
    return np.loadtxt(tmp_path / "requests.log", ndmin=2)


def test_requests_are_deduplicated_by_coordinates(frame, service, tmp_path):
    points = frame(
        [(n, float(n % 4), 0.0) for n in range(40)] + [(40, None, 0.0)], POINTS_SCHEMA
    )
    geocoded = with_geocoded_city(points, service(in_flight=10, per_second=None))
    city_names = ["Town 0", "Town 1", "---", "---"]
    for _ in range(2):
        assert_rows(
            geocoded.select("point_id", "city"),
            [*enumerate(city_names * 10), (40, "---")],
        )
    latitudes, _, timeouts = read_request_log(tmp_path).T
    assert sorted(latitudes) == [0, 1, 2, 3] and set(timeouts) == {300}


def test_requests_respect_rate_limit(frame, service, tmp_path):
    service(per_second=10)(frame([(n, float(n), 0.0) for n in range(6)], POINTS_SCHEMA))
    request_times = read_request_log(tmp_path)[:, 1]
    assert len(request_times) == 6 and request_times.max() - request_times.min() >= 0.45


def test_service_is_called_only_for_cache_misses(frame, service, tmp_path):
    points = frame(
        [(n, latitude, 0.0) for n, latitude in enumerate([0.0, 1.0, 2.0, 99.0])],
        POINTS_SCHEMA,
    )
    responses = [
        (
            1,
            utc_at(0),
            0.0,
            0.0,
            200,
            "application/json",
            '{"address": {"city": "Known"}}',
        ),
        (2, utc_at(0), 1.0, 0.0, 200, "text/html", "<html>"),
    ]
    cached_responses = frame(responses, TABLE_SCHEMAS["geocoder_responses"])

    live_result = geocode_with_cache(points, cached_responses, service(per_second=None))
    assert_rows(
        live_result.select("point_id", "city", "outcome"),
        [
            (0, "Known", "recorded"),
            (1, "Town 1", "live"),
            (2, "---", "failed"),
            (3, "---", "invalid"),
        ],
    )
    assert sorted(read_request_log(tmp_path)[:, 0]) == [1, 2]
    offline_result = geocode_with_cache(points, cached_responses, None).select(
        "point_id", "outcome"
    )
    assert_rows(
        offline_result, enumerate(["recorded", "pending", "pending", "invalid"])
    )


def test_http_get_returns_reply_on_error_status(monkeypatch):
    def raise_http_429(request, data, timeout):
        headers = Message()
        headers["Content-Type"] = "text/html"
        raise HTTPError(
            request.full_url, 429, "slow down", headers, io.BytesIO(b"<html>")
        )

    monkeypatch.setattr(geocoders, "urlopen", raise_http_429)
    assert geocoders.http_get("https://geocoder.invalid", 1) == (
        429,
        "text/html",
        "<html>",
    )


def test_geocode_csv_preserves_input_columns_and_overwrites_output(
    spark, tmp_path, service
):
    source = tmp_path / "in.csv"
    output = str(tmp_path / "out")
    source.write_text("id,y,x\nold,0,0\n")
    geocode_csv(spark, str(source), output, service(per_second=None))
    source.write_text(
        'id,y.deg,latitude,city,note\n007,1.50,2,stale," a, ""b"" "\n8,n/a,2,,\n'
    )
    result = geocode_csv(spark, str(source), output, service(per_second=None))
    assert result.columns == ["id", "y.deg", "latitude", "note", "city"]
    expected = [
        ("007", "1.50", "2", ' a, "b" ', "Town 1.5"),
        ("8", "n/a", "2", None, "---"),
    ]
    assert_rows(result, expected)


def test_geocode_csv_refuses_to_overwrite_input(spark, tmp_path, service):
    source = tmp_path / "in.csv"
    source.write_text("id,y,x\n1,0,0\n")
    with pytest.raises(ValueError, match="input"):
        geocode_csv(spark, str(source), str(tmp_path), service())
    assert source.exists()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_preserves_multiline_records_and_rejects_malformed(
    spark, tmp_path, line_end
):
    lines = [
        "id,y.deg,x,note",
        '1,1.5,2,"a,\n\n ""b""\\"',
        "2,n/a,2,c",
        "3,1",
        "4,,, d ",
        "5,1,2,e,f",
    ]
    (tmp_path / "in.csv").write_bytes(line_end.join([*lines, ""]).encode())
    points = load_coordinates(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", {"id": "int"}
    )
    assert points.columns == ["id", "y.deg", "x", "note"]
    assert_rows(points, [(1, 1.5, 2.0, 'a,\n\n "b"\\'), (4, None, None, " d ")])
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
    assert sorted(row.record.strip() for row in rejects) == [
        "2,n/a,2,c",
        "3,1",
        "5,1,2,e,f",
    ]


@pytest.mark.parametrize("broken", ['2,0,"0\n3,0,0', '2,0,"0\n3,0,"0', "2,0"])
def test_malformed_record_fails_geocoding_and_preserves_output(
    spark, tmp_path, service, broken
):
    source = tmp_path / "in.csv"
    output = str(tmp_path / "out")
    source.write_text("id,y,x\n1,0,0\n")
    result = geocode_csv(spark, str(source), output, service(per_second=None))
    source.write_text(f"id,y,x\n1,0,0\n{broken}\n")
    with pytest.raises(Exception, match="never closed|FAILED_READ_FILE"):
        geocode_csv(spark, str(source), output, service(per_second=None))
    assert_rows(result, [("1", "0", "0", "Town 0")])


def test_backs_off_after_http_429(frame, service, tmp_path):
    service(per_second=None)(
        frame([(n, 3.0, float(n)) for n in range(3)], POINTS_SCHEMA)
    )
    assert (np.diff(read_request_log(tmp_path)[:, 1]) >= [0.2, 0.4]).all()


def test_interrupted_fill_resumes_from_saved_results(
    spark, frame, service, tmp_path, monkeypatch
):
    def interrupting_geocoder(positions):
        if not positions.filter("latitude = 4").isEmpty():
            raise KeyboardInterrupt
        return service(per_second=None)(positions)

    monkeypatch.setattr(answers, "POSITIONS_PER_SAVE", 2)
    positions = frame([(n, float(n), 0.0) for n in range(5)], POINTS_SCHEMA)
    with pytest.raises(KeyboardInterrupt):
        AnswerStore(spark, f"{tmp_path}/store", interrupting_geocoder).fill(
            positions, sweeps=2
        )
    store = AnswerStore(spark, f"{tmp_path}/store", service(per_second=None))
    assert store.read().count() == 4
    for _ in range(2):
        store.fill(positions, sweeps=2)
    assert sorted(read_request_log(tmp_path)[:, 0]) == [0, 1, 2, 2, 3, 3, 4]


@pytest.fixture
def stream_through(spark, folder):
    """Return a helper that writes one snapshot per latitude and geocodes the stream to the end."""

    def run_stream(geocoder, first_offset: int = 0, latitudes: tuple = ()):
        rows = [message(first_offset + n, snapshot(spot=(n, 0.0))) for n in latitudes]
        stream = stream_parquet(
            spark,
            land_stream_file(f"{folder}/in", arrow_table(rows, MESSAGE_SCHEMA)),
            MESSAGE_SCHEMA,
        )
        start_geocoding(stream, geocoder, f"{folder}/out").awaitTermination()
        return read_geocoded(spark, f"{folder}/out").select("msg_offset", "city")

    return run_stream


def test_stream_tolerates_failed_lookups_and_caches_resolved_ones(
    stream_through, service, tmp_path
):
    def unavailable_geocoder(positions):
        raise ConnectionError("no geocoder")

    stream_through(unavailable_geocoder, 0, (1, 2))
    for first_offset in (10, 20):
        cities = stream_through(service(per_second=None), first_offset, (1, 2))
    assert_rows(
        cities,
        [(n, "Town 1" if n in (11, 21) else None) for n in (1, 2, 11, 12, 21, 22)],
    )
    assert sorted(read_request_log(tmp_path)[:, 0]) == [1, 2, 2]


def test_geocoder_error_for_one_position_does_not_affect_others(
    stream_through, service
):
    def partially_failing_geocoder(positions):
        fails_at_five = F.udf(lambda latitude: bool(1 / (latitude - 5)), "boolean")
        return service(per_second=None)(positions.filter(fails_at_five("latitude")))

    cities = stream_through(partially_failing_geocoder, 0, (1, 4, 5, 6))
    assert_rows(cities, [(1, "Town 1"), (4, "Town 4"), (5, None), (6, "Town 6")])


def test_spark_failure_does_not_commit_batch(spark, folder, stream_through, service):
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        stream_through(lambda positions: spark.read.parquet(f"{folder}/lost"), 0, (1,))
    assert read_geocoded(spark, f"{folder}/out").isEmpty()
    assert_rows(stream_through(service(per_second=None)), [(1, "Town 1")])
