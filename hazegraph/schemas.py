"""Schemas for feed records, gazetteer records and the landing tables."""

MEASUREMENT_SCHEMA = "lastUpdated string, parameter string, unit string, value double"

# A snapshot is one station's data from one poll. `location` is the station name and `country` is
# a two-letter code.
SNAPSHOT_STATION_SCHEMA = """
    city string, coordinates struct<latitude double, longitude double>, country string,
    location string
"""
SNAPSHOT_SCHEMA = (
    f"{SNAPSHOT_STATION_SCHEMA}, measurements array<struct<{MEASUREMENT_SCHEMA}>>"
)

# A gazetteer entry. `country` is a full name; a snapshot's country corresponds to `iso2`. The last
# two fields are aliases of `asciiName` and `adminName`.
CITY_SCHEMA = """
    name string, asciiName string, latitude float, longitude float, country string, iso2 string,
    iso3 string, adminName string, capital string, population double, id string,
    city_ascii string, admin_name string
"""

MESSAGE_SCHEMA = "msg_offset bigint, sent_at timestamp, payload binary"

# Snapshot fields stored in the archive.
STATION_RECORD_SCHEMA = "country string, location string, city string"
RECORD_FIELDS = ("country", "location", "city")

TABLE_SCHEMAS = {
    "station_snapshots": f"snapshot_id bigint, received_at timestamp, {SNAPSHOT_SCHEMA}",
    "snapshot_messages": MESSAGE_SCHEMA,
    "city_messages": MESSAGE_SCHEMA,
    "api_responses": "poll_id bigint, fetched_at timestamp, status_code int, body string",
    "dump_lines": "file_name string, line_text string",
    "gazetteer_lines": "line_no bigint, line_text string",
    "coordinate_points": "point_id bigint, latitude double, longitude double",
    "geocoder_responses": """
        request_id bigint, requested_at timestamp, latitude double, longitude double,
        status_code int, content_type string, body string
    """,
}

# Key columns shared across the library.
STATION_KEY = ("country", "location")
SENSOR_KEY = (*STATION_KEY, "parameter")
SERIES_KEY = (*SENSOR_KEY, "unit")
READING_KEY = (*SERIES_KEY, "measured_at")
FEED_CITY_KEY = ("country", "city")
COORDINATE_KEY = ("latitude", "longitude")
