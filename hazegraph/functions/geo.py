"""Geometry on a spherical Earth. Coordinates are in degrees and distances in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Placeholder name for coordinates that could not be resolved to a place.
UNRESOLVED = "---"


def has_valid_coordinates() -> Column:
    """Return whether latitude and longitude are both non-null and in range; never null."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & lat.between(-90, 90)
        & lon.between(-180, 180)
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_half_dlon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to 3D Cartesian coordinates, avoiding edge cases at the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat)
    return xy_radius * F.cos(lon), xy_radius * F.sin(lon), EARTH_RADIUS_KM * F.sin(lat)


def chord_km(arc_km: float) -> float:
    """Return the chord length between two points that are `arc_km` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def grid_cell(cell_size_deg: float) -> tuple[Column, Column]:
    """Return the grid `cell_row` and `cell_col` for each row, treating longitude 180 as -180."""
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    return (
        F.floor(F.col("latitude") / cell_size_deg).cast("int").alias("cell_row"),
        F.floor(longitude / cell_size_deg).cast("int").alias("cell_col"),
    )
