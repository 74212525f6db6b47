"""Distances on a spherical Earth, between points and between latitude/longitude bounding boxes.

Distances are compared as chord lengths (straight lines through the sphere). Chord length is
monotonic in great-circle distance, so comparisons give the same result, and computing it from
Cartesian ``x``, ``y`` and ``z`` coordinates needs no trigonometry.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Tolerance in metres applied to distance bounds, well above any floating-point error.
SLACK_M = 1e-6


class Bounds(NamedTuple):
    """Bounding box edges in degrees. A box never crosses the antimeridian."""

    south: Column
    north: Column
    west: Column
    east: Column

    @classmethod
    def of_box(cls, prefix: str) -> "Bounds":
        """Build a bounding box from the edge columns with the given prefix."""
        return cls(*(F.col(f"{prefix}_{edge}") for edge in cls._fields))

    @classmethod
    def of_point(cls, prefix: str) -> "Bounds":
        """Build a single-point bounding box from the coordinate columns with the given prefix."""
        latitude = F.col(f"{prefix}_latitude")
        longitude = F.col(f"{prefix}_longitude")
        return cls(latitude, latitude, longitude, longitude)

    def narrowest_scale(self) -> Column:
        """Return the box's minimum longitude scale, cos(latitude), at its most poleward edge."""
        return F.cos(F.radians(F.greatest(-self.south, self.north)))

    def widest_scale(self) -> Column:
        """Return the box's maximum longitude scale, cos(latitude), nearest the equator."""
        return F.cos(F.radians(F.greatest(self.south, -self.north, F.lit(0.0))))


def position(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred Cartesian ``x``, ``y`` and ``z`` coordinates in metres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    axis_distance = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lon_rad),
        "y": axis_distance * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def chord_of_arc(arc_m: Column) -> Column:
    """Convert a great-circle distance to a chord length, in metres."""
    return F.sin(arc_m / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)


def arc_of_chord(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    return F.asin(chord_m / (2 * EARTH_RADIUS_M)) * (2 * EARTH_RADIUS_M)


def chord(prefix_a: str, prefix_b: str) -> Column:
    """Return the chord length between two points, given their :func:`position` column prefixes."""
    deltas = [f"({prefix_a}_{axis} - {prefix_b}_{axis})" for axis in "xyz"]
    return F.sqrt(F.expr(" + ".join(f"{delta} * {delta}" for delta in deltas)))


def _haversine_chord(lat_delta: Column, lon_delta: Column, scale: Column) -> Column:
    lat_term = F.sin(F.radians(lat_delta) / 2)
    lon_term = F.sin(F.radians(lon_delta) / 2)
    return F.sqrt(lat_term * lat_term + scale * lon_term * lon_term) * (
        2 * EARTH_RADIUS_M
    )


def chord_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the chord length between two points given in degrees, padded by ``SLACK_M``."""
    scale = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return _haversine_chord(lat_a - lat_b, lon_a - lon_b, scale) + SLACK_M


def _longitude_gaps(box_a: Bounds, box_b: Bounds) -> tuple[Column, Column]:
    """Return the minimum and maximum longitude difference, ignoring antimeridian wraparound."""
    min_delta = F.greatest(box_a.west - box_b.east, box_b.west - box_a.east, F.lit(0.0))
    return min_delta, F.greatest(box_a.east - box_b.west, box_b.east - box_a.west)


def shortest_chord(box_a: Bounds, box_b: Bounds) -> Column:
    """Return a lower bound on the chord length between points in two bounding boxes."""
    min_lon_delta, max_lon_delta = _longitude_gaps(box_a, box_b)
    lat_delta = F.greatest(
        box_a.south - box_b.north, box_b.south - box_a.north, F.lit(0.0)
    )
    scale = box_a.narrowest_scale() * box_b.narrowest_scale()
    return (
        _haversine_chord(lat_delta, F.least(min_lon_delta, 360 - max_lon_delta), scale)
        - SLACK_M
    )


def longest_chord(box_a: Bounds, box_b: Bounds) -> Column:
    """Return an upper bound on the chord length between points in two bounding boxes."""
    min_lon_delta, max_lon_delta = _longitude_gaps(box_a, box_b)
    lat_delta = F.greatest(box_a.north - box_b.south, box_b.north - box_a.south)
    lon_delta = F.least(max_lon_delta, 360 - min_lon_delta, F.lit(180.0))
    scale = box_a.widest_scale() * box_b.widest_scale()
    return _haversine_chord(lat_delta, lon_delta, scale) + SLACK_M
