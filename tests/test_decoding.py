"""Tests for message decoding and reading deduplication. The malformed payloads are synthetic."""

import json
import random

from hazegraph.operators.decoding import (
    decode_cities,
    decode_snapshots,
    flatten_coordinates,
    measurement_count,
    explode_measurements,
)
from hazegraph.operators.readings import readings
from hazegraph.schemas import MESSAGE_SCHEMA, COORDINATE_KEY, TABLE_SCHEMAS
from tests.support.compare import assert_rows
from tests.support.inputs import (
    make_history_rows,
    measurement,
    message,
    naive_at,
    snapshot,
)


def test_malformed_payload_decodes_to_null_fields(frame):
    valid = b'{"city": "A"}'
    payloads = [
        None,
        b"",
        valid[:-1],
        b"[%b]" % valid,
        valid + b"}",
        valid.replace(b"A", b"\xff"),
    ]
    decoded = decode_snapshots(
        frame([message(n, p) for n, p in enumerate(payloads)], MESSAGE_SCHEMA)
    )
    fields = decoded.select("well_formed", "city", "latitude", "measurements")
    assert_rows(fields, [(False, None, None, None)] * len(payloads))


def test_type_mismatch_does_not_affect_other_fields(frame):
    payload = {
        "coordinates": {"latitude": "12.5", "longitude": 3},
        "measurements": {"value": 1},
        "City": "Alba",
        "country": True,
        "location": 42,
    }
    decoded = decode_snapshots(frame([message(1, payload)], MESSAGE_SCHEMA))
    fields = decoded.select(
        "city", "country", "location", *COORDINATE_KEY, measurement_count()
    )
    assert_rows(fields, [(None, "true", "42", None, 3.0, None)])


def test_invalid_array_elements_keep_their_position(frame):
    payload = snapshot(
        7, None, '{"unit": "text"}', [{"unit": "nested"}], measurement(0, "n/a")
    )
    rows = [
        message(1, payload),
        message(2, snapshot()),
        message(3, {"measurements": None}),
    ]
    exploded = explode_measurements(decode_snapshots(frame(rows, MESSAGE_SCHEMA)))
    expected = [(1, position, None, None) for position in range(4)] + [
        (1, 4, "ug/m3", None)
    ]
    assert_rows(exploded.select("msg_offset", "position", "unit", "value"), expected)


def decode_with_python(text: str) -> tuple:
    """Parse `text` as strict JSON and return (is_object, latitude, measurement values)."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def get_number(obj, key: str) -> float | None:
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if isinstance(value, float) else None

    try:
        record = json.loads(text, parse_int=float, parse_constant=reject_constant)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return False, None, None
    elements = record.get("measurements")
    values = (
        [get_number(x, "value") for x in elements]
        if isinstance(elements, list)
        else None
    )
    return True, get_number(record.get("coordinates"), "latitude"), values


def test_decoding_fuzzed_messages_matches_strict_parser(frame):
    rng = random.Random(1)
    valid_json = json.dumps(
        snapshot({"value": 1.5}, {"value": "n/a"}, {"value": [{"value": 2}]})
    )
    tokens = [
        "",
        "",
        *'{}[],:"\\ -.e0',
        "null",
        "NaN",
        "{}",
        '"value":',
        '"measurements":',
        "},{",
    ]
    fuzzed_texts = []
    for _ in range(20_000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(tokens)
                + text[index + rng.choice([0, 1, 3]) :]
            )
        fuzzed_texts.append(text)

    rows = [message(offset, text.encode()) for offset, text in enumerate(fuzzed_texts)]
    decoded = decode_snapshots(frame(rows, MESSAGE_SCHEMA))
    assert_rows(
        decoded.select("msg_offset", "well_formed", "latitude", "measurements.value"),
        [
            (offset, *decode_with_python(text))
            for offset, text in enumerate(fuzzed_texts)
        ],
    )


def test_decode_cities_accepts_field_name_aliases(frame):
    rows = [
        message(
            1,
            {
                "asciiName": "",
                "city_ascii": "second",
                "adminName": None,
                "admin_name": "R",
            },
        ),
        message(
            2,
            {
                "city_ascii": "second",
                "population": "unknown",
                "id": 5,
                "latitude": 35.6897,
            },
        ),
    ]
    cities = decode_cities(frame(rows, MESSAGE_SCHEMA))
    assert_rows(
        cities.select("ascii_name", "admin_name", "population", "id", "latitude"),
        [("", "R", None, None, None), ("second", None, None, "5", 35.689701080322266)],
    )


def test_latest_record_updates_or_retracts_reading(frame):
    correction_with_tz_offset = {
        **measurement(0, 2.0),
        "lastUpdated": "2024-03-01T01:00:00+01:00",
    }
    history = make_history_rows(
        [
            snapshot(measurement(0, 1.0), measurement(1, 5.0), measurement(2, 6.0)),
            snapshot(
                correction_with_tz_offset,
                measurement(1, None),
                measurement(2, 8.0),
                measurement(2, 7.0),
            ),
        ]
    )
    deduplicated = readings(
        flatten_coordinates(frame(history, TABLE_SCHEMAS["station_snapshots"]))
    )
    assert_rows(
        deduplicated.select("measured_at", "value"),
        [(naive_at(0), 2.0), (naive_at(2), 7.0)],
    )
