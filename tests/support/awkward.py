"""Generate a small dataset with a high proportion of edge cases.

All data is synthetic, including the malformed payloads.
"""

import json
import math
import random
from datetime import timedelta, timezone

from tests.support.inputs import utc_at

NAMES = [
    "Alba",
    "alba ",
    "ALBA",
    "Alb",
    "Albo",
    "Álba",
    "Álba",
    "Bruma",
    "N/A",
    "",
    " ",
    "NULL",
    'Quo"te, semi;colon\\',
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "a:b",
    "Ωμέγα",
    "😀ba",
    "￮ba",
]
COUNTRIES = ["AA", "AA", "AA", "NA", "aa", ""]
CENTRES = [(45.0, 9.0), (10.0, 180.0), (89.95, 30.0), (0.0, 0.0), (-33.5, -70.25)]
EDGE_CASE_COORDINATES = [
    (0.0, 0.0),
    (90.0, 0.0),
    (10.0, 180.0),
    (10.0, -180.0),
    (9.0, 45.0),
    (179.95, 10.0),
    (-90.0, 5.0),
    (None, 3.0),
    (None, None),
    (45.0, 181.0),
]
EDGE_CASE_VALUES = [None, -999.0, 0.0, 25.0, 35.0, 4000.0]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2024-03-05T10:00:00",
    "2024-03-05 10:00:00Z",
    "2024-02-30T10:00:00Z",
    "2024-03-05T24:00:00Z",
    "2024-03-05T10:00:00+18:01",
    "2024-03-05T10:00:00.1234567Z",
    "2024-03-05T10:00:00Z\n",
    "1969-12-31T23:59:59.5Z",
    "1970-01-01T00:00:00Z",
    "1500-03-01T00:00:00-18:00",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"city": "Alba"',
    '{"city": "Alba"} x',
    '[{"name": "A"}]',
]

FIRST_HOUR, LAST_HOUR = -96, 240


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    return _EdgeCaseGenerator(seed).tables()


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        self.stations = [self.station(index) for index in range(14)]
        points = [self.spot() for _ in range(150)] + [s["spot"] for s in self.stations]
        cities = [self.city(index) for index in range(500)]
        return {
            "station_snapshots": self.history(),
            "snapshot_messages": self.messages(self.polls(262, 280), 0),
            "city_messages": self.messages(
                [(self.uniform(255, 280), c) for c in cities], 1
            ),
            "api_responses": [self.api_response(index) for index in range(40)],
            "dump_lines": self.dump_lines(),
            "gazetteer_lines": self.gazetteer_lines(cities[::4]),
            "coordinate_points": [(n, *self.choice(points)) for n in range(400)],
            "geocoder_responses": [
                self.answer(n, self.choice(points)) for n in range(300)
            ],
        }

    def rarely(self, default, edge_cases: list, probability: float = 0.05):
        return self.choice(edge_cases) if self.random() < probability else default

    def spot(self) -> tuple:
        latitude, longitude = self.choice(CENTRES[:1] + CENTRES)
        stddev = self.choice([0.001, 0.03, 0.4, 1.5])
        jittered_lat = latitude + self.gauss(0, stddev)
        point = (
            min(jittered_lat, 180 - jittered_lat),
            (longitude + self.gauss(0, stddev) + 180) % 360 - 180,
        )
        return self.rarely(point, EDGE_CASE_COORDINATES, 0.1)

    def station(self, index: int) -> dict:
        in_capital = index < 4
        return {
            "country": "AA" if in_capital else self.choice(COUNTRIES),
            "location": NAMES[index + 4],
            "city": "Alba" if in_capital else self.choice(NAMES),
            "spot": self.spot(),
            "level": self.choice([8, 20, 30, 45]),
            "parameters": [
                "pm25",
                "pm10",
                *self.sample(["o3", "no2", "so2", "co", "PM2.5"], 2),
            ],
        }

    def measurement(self, station: dict, parameter: str, hour: float) -> dict | None:
        timestamp = utc_at(
            math.floor(hour) - self.rarely(0, [1, 2, 3, 24, 30, -1, 0.5, 1e-7], 0.15)
        )
        tz = timezone(timedelta(minutes=self.choice([0, 0, 330, -180])))
        value = station["level"] * math.exp(
            0.5 * math.sin(hour / 5) + self.gauss(0, 0.1)
        )
        value = 7.0 if parameter == "so2" and hour > 100 else round(value, 1)
        reading = {
            "lastUpdated": self.rarely(
                timestamp.astimezone(tz).isoformat(), EDGE_CASE_TIMESTAMPS, 0.02
            ),
            "parameter": self.rarely(parameter, [None, "", "pm25"], 0.02),
            "unit": self.rarely("ug/m3", [None, "ppb", "ppm", "µg/m³"], 0.04),
            "value": self.rarely(value, EDGE_CASE_VALUES, 0.04),
        }
        return self.rarely(reading, [None], 0.01)

    def snapshot(self, station: dict, hour: float) -> dict:
        readings = [
            self.measurement(station, name, hour) for name in station["parameters"]
        ]
        coordinates = dict(
            zip(
                ("latitude", "longitude"),
                self.rarely(station["spot"], EDGE_CASE_COORDINATES, 0.02),
            )
        )
        return {
            "city": self.rarely(station["city"], [None, None, *NAMES]),
            "coordinates": self.rarely(coordinates, [None], 0.01),
            "country": self.rarely(station["country"], [None, "NA"], 0.02),
            "location": self.rarely(station["location"], [None], 0.01),
            "measurements": self.rarely(readings, [None, [], readings * 2], 0.03),
        }

    def polls(self, start_hour: int, end_hour: int) -> list[tuple[float, dict]]:
        """Generate hourly snapshots with outages, skewed so the first station sends about a third."""
        return [
            (hour + 0.25, self.snapshot(station, hour))
            for hour in range(start_hour, end_hour)
            for index, station in enumerate(self.stations + self.stations[:1] * 5)
            if (hour + 11 * index) % 120 >= index % 10
        ]

    def history(self) -> list[dict]:
        polls = self.polls(FIRST_HOUR, LAST_HOUR)
        for index in range(300):
            mobile_station = {**self.station(9), "location": f"Mobile {index}"}
            mobile_snapshot = self.snapshot(mobile_station, 24 * (index % 4))
            polls.insert(self.randrange(len(polls)), (50, mobile_snapshot))
        rows = []
        for index, (hour, snapshot) in enumerate(polls):
            for reading in filter(None, snapshot["measurements"] or []):
                reading["value"] = self.rarely(
                    reading["value"], NON_FINITE_VALUES, 0.005
                )
            received_at = utc_at(hour - self.rarely(0, [0.25, 7], 0.02))
            row = {
                "snapshot_id": index * 700_001,
                "received_at": received_at,
                **snapshot,
            }
            rows += [row] * self.rarely(1, [2, 3])
        self.shuffle(rows)
        return rows

    def text(self, record: dict) -> str | None:
        field = self.choice(list(record))
        wrong_type = {
            **record,
            field: self.choice([12, "12.5", True, [1, {"value": 3}], {"a": 1}]),
        }
        wrong_case = {
            name.upper() if name == field else name: v for name, v in record.items()
        }
        return self.rarely(
            json.dumps(self.rarely(record, [wrong_type, wrong_case])),
            MALFORMED_PAYLOADS,
        )

    def messages(
        self, events: list[tuple[float, dict]], first_offset: int
    ) -> list[tuple]:
        rows = []
        for index, (hour, record) in enumerate(events):
            payload = self.text(record)
            sent_at = utc_at(math.floor(hour) + 0.25 - self.rarely(0, [0.25, 3, -2]))
            rows.append(
                (
                    first_offset + index * 1_900_001,
                    sent_at,
                    payload and payload.encode(),
                )
            )
        self.shuffle(rows)
        return rows

    def city(self, index: int) -> dict:
        latitude, longitude = self.spot()
        return {
            "name": self.rarely(f"Town {index}", [None, *NAMES], 0.3),
            self.choice(["asciiName", "city_ascii"]): "Plain",
            "latitude": latitude,
            "longitude": longitude,
            "country": "Aaland",
            "iso2": self.rarely(self.choice(COUNTRIES), [None]),
            "iso3": "AAL",
            self.choice(["adminName", "admin_name"]): self.choice(
                [None, "North", "South"]
            ),
            "capital": "",
            "population": self.rarely(
                self.randrange(1, 10**6), [None, 0, -5, 500], 0.3
            ),
            "id": self.rarely(str(index), [None, "", "7", 11]),
        }

    def api_response(self, index: int) -> tuple:
        results = [s for _, s in self.sample(self.polls(290 + index, 291 + index), 4)]
        results.append(
            self.choice([None, 7, "text", [], results[0], json.dumps(results[0])])
        )
        record = {"meta": {}, "results": self.rarely(results, [None, [], {}, "x"], 0.2)}
        body = self.rarely(
            json.dumps(record, indent=self.choice([None, 1])), MALFORMED_PAYLOADS, 0.15
        )
        return (
            3 * index,
            utc_at(290 + index / 7),
            self.rarely(200, [None, 500], 0.15),
            body,
        )

    def dump_lines(self) -> list[tuple]:
        extra_fields = [
            {},
            {"tags": [["a"], [], None]},
            {"a.b": {"": 1.5}},
            {"owner": {}},
            {"owner": 3},
        ]
        return [
            (
                f"dump-{index % 3}.json",
                self.text({**snapshot, **self.choice(extra_fields)}) or "",
            )
            for index, (_, snapshot) in enumerate(self.polls(0, 6))
        ]

    def gazetteer_lines(self, cities: list[dict]) -> list[tuple]:
        edge_case_fields = [
            "",
            '""',
            "1,5",
            " 1e1 ",
            "NaN",
            "+7",
            ".5",
            "2147483648",
            '"a;b"',
            '"open',
        ]
        lines = ["header"]
        for city in cities:
            city = {**city, "id": self.rarely(city["id"], ["new 1", "new 2"], 0.1)}
            values = [
                "" if v is None else " ".join(str(v).split()) for v in city.values()
            ]
            fields = [
                self.rarely(f'"{value}"', edge_case_fields, 0.04) for value in values
            ]
            lines.append(
                ";".join(self.rarely(fields, [[], fields[:10], fields + [""]], 0.1))
            )
        return [(5 + 2 * index, line) for index, line in enumerate(lines)]

    def answer(self, response_id: int, coordinates: tuple) -> tuple:
        fields = self.sample(["city", "town", "village", "City"], self.randrange(4))
        address = {name: self.choice([None, "", *NAMES]) for name in fields}
        media_type = self.rarely(
            " application/json", [None, "text/html", "Application/JSON"], 0.2
        )
        status = self.rarely(200, [None, 503], 0.2)
        body = self.text({"address": self.rarely(address, [None, "street"], 0.1)})
        return (
            response_id,
            utc_at(self.randrange(99)),
            *coordinates,
            status,
            media_type,
            body,
        )
