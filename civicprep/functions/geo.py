"""Geospatial expressions for locations, grid cells and distances.

A location is a struct of ``latitude`` and ``longitude`` in degrees, or null if the row has no location.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicprep.functions.text import (
    NUMBER_PATTERN,
    ColumnOrName,
    as_column,
    label,
    to_number,
)

# The city's bounding box. Coordinates outside it are invalid.
SOUTH, NORTH = 40.4, 41.0
WEST, EAST = -74.3, -73.6

CELLS_PER_DEGREE = 256
EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


def make_location(latitude: Column, longitude: Column) -> Column:
    """Build a location struct from numeric coordinates."""
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def parse_location(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Parse coordinate strings into a location, or null unless both are numeric and within the bounding box."""
    lat = to_number(latitude)
    lon = to_number(longitude)
    return F.when(
        lat.between(SOUTH, NORTH) & lon.between(WEST, EAST), make_location(lat, lon)
    )


def point_to_place(point: ColumnOrName) -> Column:
    """Parse a case-insensitive WKT ``POINT (longitude latitude)`` into a location; null outside the bounding box."""
    pattern = rf"\Apoint \(({NUMBER_PATTERN}) ({NUMBER_PATTERN})\)\z"
    text = label(point)
    return parse_location(
        F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 1)
    )


def to_grid_cell(
    location: ColumnOrName,
    cells_per_degree: float = CELLS_PER_DEGREE,
    index_type: str = "int",
) -> Column:
    """Return the grid cell of a location as a struct of ``cell_row`` and ``cell_col``."""
    location = as_column(location)
    return F.struct(
        F.floor(location["latitude"] * cells_per_degree)
        .cast(index_type)
        .alias("cell_row"),
        F.floor(location["longitude"] * cells_per_degree)
        .cast(index_type)
        .alias("cell_col"),
    )


def distance_m(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the great-circle distance in metres between two locations, using the haversine formula."""
    first = as_column(first)
    second = as_column(second)
    sin_half_dlat = F.sin(F.radians(second["latitude"] - first["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(second["longitude"] - first["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(first["latitude"])) * F.cos(
        F.radians(second["latitude"])
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(
            F.sqrt(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
        )
    )


def to_cartesian(location: ColumnOrName) -> Column:
    """Convert a location to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres."""
    location = as_column(location)
    latitude = F.radians(location["latitude"])
    longitude = F.radians(location["longitude"])
    axis_distance = EARTH_RADIUS_M * F.cos(latitude)
    return F.struct(
        (axis_distance * F.cos(longitude)).alias("x"),
        (axis_distance * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * F.sin(latitude)).alias("z"),
    )


def euclidean_distance_m(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the Euclidean distance in metres between two Cartesian points.

    This ranks locations in the same order as great-circle distance, without any trigonometry.
    """
    dx, dy, dz = (as_column(first)[axis] - as_column(second)[axis] for axis in "xyz")
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def arc_to_chord_m(arc_length: float) -> float:
    """Convert a great-circle distance to a chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_length / EARTH_RADIUS_M / 2)


def chord_to_arc_m(chord_length: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance, both in metres."""
    return 2 * EARTH_RADIUS_M * F.asin(as_column(chord_length) / EARTH_RADIUS_M / 2)
