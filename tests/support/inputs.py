"""Builders for small test inputs."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hazegraph.schemas import TABLE_SCHEMAS

START = datetime(2024, 3, 1, tzinfo=UTC)


def utc_at(hours: float) -> datetime:
    """Return the UTC timestamp the given number of hours after `START`."""
    return START + timedelta(hours=hours)


def naive_at(hours: float) -> datetime:
    """Return `utc_at(hours)` as a naive datetime for comparison with results."""
    return utc_at(hours).replace(tzinfo=None)


def measurement(hours: float, value, parameter="pm25", unit="ug/m3") -> dict:
    timestamp = utc_at(hours).isoformat()
    return {
        "lastUpdated": timestamp,
        "parameter": parameter,
        "unit": unit,
        "value": value,
    }


def snapshot(
    *measurements, city="Alba", country="AA", location="Park", spot=(1.0, 2.0)
) -> dict:
    return {
        "city": city,
        "coordinates": spot and dict(zip(("latitude", "longitude"), spot)),
        "country": country,
        "location": location,
        "measurements": list(measurements),
    }


def city(name="Alba", iso2="AA", population=1000, id="1", spot=(1.0, 2.0)) -> dict:
    coordinates = dict(zip(("latitude", "longitude"), spot))
    return {
        "name": name,
        "iso2": iso2,
        "population": population,
        "id": id,
        **coordinates,
    }


def message(offset: int, payload, hours: float = 1000) -> tuple:
    """Build a topic message row, encoding `payload` as JSON unless it is bytes or None."""
    is_raw = payload is None or isinstance(payload, bytes)
    return offset, utc_at(hours), payload if is_raw else json.dumps(payload).encode()


def make_history_rows(snapshots: list[dict]) -> list[dict]:
    """Build snapshot history rows, using list order as the arrival order."""
    return [
        {"snapshot_id": n, "received_at": utc_at(1000), **s}
        for n, s in enumerate(snapshots)
    ]


def arrow_table(rows: list, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def write_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write every table as Parquet and return the directory. Unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def load(data_dir: str, name: str) -> pa.Table:
    """Read an input table, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0])


def land_stream_file(source_dir: str, table: pa.Table) -> str:
    """Atomically add a Parquet file to a streaming source directory."""
    path = Path(source_dir)
    path.mkdir(parents=True, exist_ok=True)
    file_name = f"delivery-{len(list(path.iterdir())):04d}.parquet"
    pq.write_table(table, path / f"_{file_name}")
    (path / f"_{file_name}").rename(path / file_name)
    return source_dir
