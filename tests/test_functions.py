"""Tests for column expressions. The malformed strings are synthetic."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazegraph.functions import geo, json_text, robust, times, values
from tests.support.compare import to_records


@pytest.fixture
def check(frame):
    """Return a helper asserting that a one-column expression maps each `cases` key to its value."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        df = frame([(case,) for case in cases], f"x {input_type}")
        results = to_records(df.select("x", expression(F.col("x")).alias("result")))
        assert {row["x"]: row["result"] for row in results} == cases

    return assert_cases


def test_is_json_object_requires_single_complete_object(check):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"a": "}]"}']
    invalid = [
        None,
        "",
        "null",
        "7",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{}}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": {"b": "\\q"}}',
        '{"a": "\t"}',
    ]
    check(
        json_text.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_extract_array_elements_preserves_json_types(check):
    cases = {
        '{"r": [1, "1", "{}"]}': ["1", '"1"', '"{}"'],
        '{"r": [null, {"a": null}, []]}': ["null", '{"a":null}', "[]"],
        '{"r": [{"a": 1, "a": 2}, "x", null]}': ['{"a":1,"a":2}', '"x"', "null"],
        '{"r": [{"a": [1.5, null]}, null]}': ['{"a":[1.5,null]}', "null"],
        '{"r": [{}, "{}", ""]}': ["{}", '"{}"', '""'],
        '{"r": [{}, ""]}': ["{}", '""'],
        '{"r": []}': [],
        '{"r": {"a": 1}}': None,
        '{"r": null}': None,
        '{"R": [1]}': None,
        '{"r": [1]} x': None,
    }
    check(lambda body: json_text.extract_array_elements(body, "r"), cases)


def test_valid_time_parses_only_valid_timestamps(check):
    noon = datetime(2024, 2, 29, 12)
    valid = {
        "2024-02-29T12:00:00Z": noon,
        "2024-02-29T17:30:00.000+05:30": noon,
        "2024-02-28T18:00:00-18:00": noon,
        "2024-02-29T12:00:00.000001Z": noon.replace(microsecond=1),
    }
    invalid = [
        None,
        "",
        "2024-02-29",
        "2024-02-29T12:00:00",
        "2023-02-29T12:00:00Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T12:00:60Z",
        "2024-02-29T12:00:00+18:01",
        "2024-02-29T12:00:00+05:60",
        "2024-02-29T12:00:00.Z",
        "2024-02-29T12:00:00.1234567Z",
        "2024-02-29T12:00:00z",
        " 2024-02-29T12:00:00Z",
        "2024-02-29T12:00:00Z\n",
        "2024-02-29 12:00:00+00:00",
        "2024-2-029T12:00:00+00:00",
        "2024-02-29T12:00:0.+00:00",
        "2024-02-29T12:00:0 +00:00",
        "+024-02-29T12:00:00+00:00",
        "0000-01-01T00:00:00+00:00",
    ]
    check(times.valid_time, valid | dict.fromkeys(invalid))


def test_day_and_hour_use_utc(check):
    def extract_day_and_hour(column):
        timestamp = times.valid_time(column)
        hour = times.hour_of_day(times.epoch_hour(timestamp))
        return F.struct(times.utc_day(timestamp).alias("day"), hour.alias("hour"))

    cases = {
        "1969-12-31T23:59:59.9Z": {"day": date(1969, 12, 31), "hour": 23},
        "2024-03-01T01:00:00+02:00": {"day": date(2024, 2, 29), "hour": 23},
    }
    check(extract_day_and_hour, cases)


def test_distance_handles_antimeridian_and_poles(frame):
    km_per_degree = geo.EARTH_RADIUS_KM * math.pi / 180
    cases = [
        (0.0, 179.5, 0.0, -179.5),
        (89.5, 0.0, 89.5, 180.0),
        (10.0, 20.0, -10.0, -160.0),
    ]
    df = frame(
        [*cases, (None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double"
    )
    distances = [
        row[0] for row in df.select(geo.distance_km(*map(F.col, "abcd"))).collect()
    ]
    assert distances == pytest.approx(
        [km_per_degree, km_per_degree, 180 * km_per_degree, None]
    )


def test_is_finite_non_negative(frame):
    df = frame([(v,) for v in (0.0, 3.5, -1.0, None, math.nan, math.inf)], "v double")
    results = [
        row[0] for row in df.select(values.is_finite_non_negative(df.v)).collect()
    ]
    assert results == [True, True, False, False, False, False]


def test_floor_division_is_exact(check):
    cases = {
        n: n // 1_000_000 for n in (-1, 0, 999_999, 2**62 - 1, 250_000_000_000_999_999)
    }
    check(lambda n: values.floor_divide(n, 1_000_000), cases, "bigint")


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(-999, 999), st.floats(0, 1e6), min_size=2, max_size=12)
)
def test_median_slope_matches_brute_force_pairwise_median(series):
    x = np.array(list(series))
    y = np.array(list(series.values()))
    i, j = np.triu_indices(len(x), 1)
    expected = np.median((y[j] - y[i]) / (x[j] - x[i]))
    assert robust.median_slope(x, y) == robust.median_slope(x, y, at_once=2) == expected
