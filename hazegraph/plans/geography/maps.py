"""Gridded PM2.5 aggregates and detection of smog events across grid cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.geo import grid_cell, has_valid_coordinates
from hazegraph.functions.times import utc_day
from hazegraph.functions.values import round_for_comparison
from hazegraph.operators.components import with_component
from hazegraph.operators.readings import mass_readings
from hazegraph.schemas import COORDINATE_KEY, STATION_KEY
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize

# Cell sizes in minutes of arc; each is a multiple of the smallest.
ZOOM_LEVELS = (240, 60, 15)

SMOG_CELL_DEGREES = 0.5
SMOG_LEVEL = 25

_SMOG_GRID_COLUMNS = int(360 / SMOG_CELL_DEGREES)
_CELL_KEY = ("cell_row", "cell_col")


def _geolocated_pm25_readings(history: DataFrame) -> DataFrame:
    readings = mass_readings(history, ["pm25"], COORDINATE_KEY).filter(
        has_valid_coordinates()
    )
    return readings.withColumn("day", utc_day("measured_at"))


def aggregate_map_cells(history: DataFrame) -> DataFrame:
    """Aggregate daily PM2.5 per cell at each zoom level, rolling up from the finest grid."""
    min_cell_minutes = min(ZOOM_LEVELS)
    per_station = (
        _geolocated_pm25_readings(history)
        .groupBy(*grid_cell(min_cell_minutes / 60), "day", *STATION_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max("value").alias("peak"),
        )
    )
    cell_indices = [
        F.floor(F.col(axis) * min_cell_minutes / F.col("cell_minutes")).cast("int")
        for axis in _CELL_KEY
    ]
    return (
        per_station.withColumn("cell_minutes", F.explode(F.lit(list(ZOOM_LEVELS))))
        .withColumns(dict(zip(_CELL_KEY, cell_indices)))
        .groupBy("cell_minutes", *_CELL_KEY, "day")
        .agg(
            F.sum("n").alias("n_readings"),
            F.count_distinct(*STATION_KEY).alias("n_stations"),
            (F.sum("total") / F.sum("n")).alias("mean_pm25"),
            F.max("peak").alias("max_pm25"),
        )
    )


@query
def pollution_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily PM2.5 levels in grid cells of 4, 1 and 0.25 degrees."""
    return aggregate_map_cells(read_history(spark, data_dir))


def detect_smog_events(history: DataFrame) -> DataFrame:
    """Find connected components of polluted cell-days, each keyed by its earliest cell-day."""
    polluted_cells = materialize(
        _geolocated_pm25_readings(history)
        .groupBy("day", *grid_cell(SMOG_CELL_DEGREES))
        .agg(F.avg("value").alias("mean"))
        .filter(round_for_comparison("mean") > SMOG_LEVEL)
        .withColumn("node", _cell_day_id(0, 0, 0))
    )
    # Adjacency is symmetric, so half of the 26 neighbour offsets are enough to find every edge.
    deltas = (-1, 0, 1)
    forward_offsets = [
        (d, r, c)
        for d in deltas
        for r in deltas
        for c in deltas
        if (d, r, c) > (0, 0, 0)
    ]
    neighbours = F.array(*[_cell_day_id(*offset) for offset in forward_offsets])
    edges = polluted_cells.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    ).join(polluted_cells.select(F.col("node").alias("b")), "b", "left_semi")
    return (
        with_component(polluted_cells, edges)
        .groupBy("component")
        .agg(
            F.min(F.struct(F.col("day").alias("first_day"), *_CELL_KEY)).alias(
                "origin"
            ),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_cell_days"),
            F.count_distinct(*_CELL_KEY).alias("n_cells"),
            F.max("mean").alias("peak_mean"),
        )
        .select("origin.*", "last_day", "n_cell_days", "n_cells", "peak_mean")
    )


def _cell_day_id(day_offset: int, row_offset: int, col_offset: int) -> Column:
    """Encode the cell-day at the given offsets as an integer; columns wrap at the antimeridian."""
    day = F.unix_date("day").cast("bigint") + day_offset
    row = F.col("cell_row") + row_offset
    column = F.pmod(F.col("cell_col") + col_offset, F.lit(_SMOG_GRID_COLUMNS))
    return (day * _SMOG_GRID_COLUMNS + row) * _SMOG_GRID_COLUMNS + column


@query
def smog_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect regional smog events as groups of polluted cells connected in space and time."""
    return detect_smog_events(read_history(spark, data_dir))
