"""A global grid index sized so that any two points in a cell are within the search radius.

The globe is split into latitude bands, and each band into as many columns as fit its length.
Cells are therefore roughly square everywhere, and about twenty lie within the radius of any cell,
including at the poles and across the antimeridian. Cells with too many points can be recursively
subdivided into 4 x 4 boxes.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.errors import ConfigurationError
from kerbwatch.operators.spatial import sphere

SMALLEST_RADIUS_M = 10.0
LARGEST_RADIUS_M = 1_000_000.0
MAX_LEVEL = 14

# A cell id packs layer, band and column; these bit widths fit the grid at the minimum radius.
_COLUMN_BITS, _BAND_BITS = 23, 22
_SUBCELL_BITS = 2 * MAX_LEVEL

_DEGREES_PER_METRE = math.degrees(1 / sphere.EARTH_RADIUS_M)

# Shrink cells and widen searches by this factor to absorb floating-point error.
_MARGIN = 1 + 1e-6


def validate_radius(radius_m: float) -> float:
    """Return the radius as a float, or raise ``ConfigurationError`` if it is out of range."""
    if not SMALLEST_RADIUS_M <= radius_m <= LARGEST_RADIUS_M:
        raise ConfigurationError(
            f"The radius must be {SMALLEST_RADIUS_M:g} to {LARGEST_RADIUS_M:g} m, not {radius_m}"
        )
    return float(radius_m)


def _band_height(radius_m: Column) -> Column:
    return radius_m * (_DEGREES_PER_METRE / math.sqrt(2) / _MARGIN)


def _columns_in_band(height: Column) -> Column:
    south = F.col("band") * height - 90
    min_abs_latitude = F.greatest(south, -(south + height), F.lit(0.0))
    return F.greatest(
        F.ceil(F.cos(F.radians(min_abs_latitude)) * 360 / height), F.lit(1)
    )


def _column_position(longitude: Column) -> Column:
    return (longitude + 180) / 360 * F.col("columns")


def _cell_id(layer: Column, column: Column) -> Column:
    return (
        F.shiftleft(F.shiftleft(layer, _BAND_BITS) + F.col("band"), _COLUMN_BITS)
        + column
    )


def assign_grid_cells(points: DataFrame, radius_m: float | Column) -> DataFrame:
    """Add ``radius_m``, the ``cell`` id and the sub-cell position ``spot`` to geolocated points.

    An optional ``layer`` column, from 0 to 262,143, isolates several point sets within one job.
    Points in different layers are never paired, and each layer may use a different radius.
    """
    radius = (
        radius_m if isinstance(radius_m, Column) else F.lit(validate_radius(radius_m))
    )
    layer = (F.col("layer") if "layer" in points.columns else F.lit(0)).cast("long")
    height = _band_height(radius)
    grid_y = (F.col("latitude") + 90) / height
    grid_x = _column_position(F.col("longitude"))
    column = F.least(F.floor(grid_x), F.col("columns") - 1)

    def quantize(fraction: Column) -> Column:
        return F.least(
            F.floor(fraction * 2**_SUBCELL_BITS), F.lit(2**_SUBCELL_BITS - 1)
        )

    subcell = F.shiftleft(quantize(grid_y - F.col("band")), _SUBCELL_BITS) + quantize(
        grid_x - column
    )
    return (
        points.withColumn("band", F.floor(grid_y))
        .withColumn("columns", _columns_in_band(height))
        .withColumns(
            {"radius_m": radius, "cell": _cell_id(layer, column), "spot": subcell}
        )
        .drop("band", "columns")
    )


def box_id_at_level(level: int) -> Column:
    """Return the cell-local id of the box containing a point after ``level`` subdivisions."""
    prefix_mask = (2 ** (2 * level) - 1) << (_SUBCELL_BITS - 2 * level)
    corner = F.col("spot").bitwiseAND(prefix_mask << _SUBCELL_BITS | prefix_mask)
    return corner + (level << 2 * _SUBCELL_BITS)


def explode_neighbour_cells(
    boxes: DataFrame,
    cell: Column,
    bounds: sphere.Bounds,
    radius_m: Column,
    output_col: str,
) -> DataFrame:
    """Explode each box into one row per cell that may be in its radius, with ids in ``output_col``."""
    height = _band_height(radius_m)
    radius_deg = radius_m * (_DEGREES_PER_METRE * _MARGIN)
    first_band = F.floor(
        F.greatest(bounds.south - radius_deg + 90, F.lit(0.0)) / height
    )
    last_band = F.floor(F.least(bounds.north + radius_deg + 90, F.lit(180.0)) / height)

    # A search circle that contains a pole covers every longitude.
    sine = F.sin(F.radians(radius_deg)) / bounds.narrowest_scale()
    longitude_delta = F.when(sine < 1, F.degrees(F.asin(sine))).otherwise(180.0)
    first_column = F.floor(_column_position(bounds.west - F.col("sideways")))
    last_column = F.least(
        F.floor(_column_position(bounds.east + F.col("sideways"))),
        first_column + F.col("columns") - 1,
    )
    layer = F.shiftright(cell, _BAND_BITS + _COLUMN_BITS)
    return (
        boxes.withColumn("sideways", longitude_delta)
        .withColumn("band", F.explode(F.sequence(first_band, last_band)))
        .withColumn("columns", _columns_in_band(height))
        .withColumn("column", F.explode(F.sequence(first_column, last_column)))
        .select(
            *boxes.columns,
            _cell_id(layer, F.pmod("column", "columns")).alias(output_col),
        )
    )
