"""Helpers for coordinates, grid cells and road-attribute cache keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatch.functions.text import format_decimal

GEO_KEY_PLACES = 4

_GEO_KEY = r"^(-?\d+\.\d+)_(-?\d+\.\d+)\z"


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check that latitude and longitude are in range; null and NaN do not pass."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def grid_cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the index of the grid cell containing a coordinate, with the origin at 0 degrees."""
    return F.floor(degrees * cells_per_degree)


def geo_key(latitude: Column, longitude: Column) -> Column:
    """Build a cache key from coordinates rounded to four decimals, with trailing zeros trimmed."""
    parts = [
        F.regexp_replace(format_decimal(degrees, GEO_KEY_PLACES), r"0{1,3}\z", "")
        for degrees in (latitude, longitude)
    ]
    return F.concat(parts[0], F.lit("_"), parts[1])


def parse_geo_key(key: Column) -> dict[str, Column]:
    """Parse a cache key into ``latitude`` and ``longitude``; both are null if it is malformed."""
    return {
        "latitude": F.regexp_extract(key, _GEO_KEY, 1).try_cast("double"),
        "longitude": F.regexp_extract(key, _GEO_KEY, 2).try_cast("double"),
    }
