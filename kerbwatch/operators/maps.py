"""Build map datasets: heatmap cells, smoothed density and hotspot markers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.geo import has_valid_coordinates, grid_cell_index
from kerbwatch.operators.hotspots import DEFAULT_HOTSPOT_CONFIG, risk_sort_order
from kerbwatch.operators.ranking import global_aggregate, get_top_k_rows
from kerbwatch.operators.spatial.neighbours import compute_neighbour_totals

HEAT_CELLS_PER_DEGREE = 1000

# Risk score thresholds for marker colours, and the marker size range in pixels.
RED_ABOVE, ORANGE_FROM = 70, 40
SMALLEST_MARKER, LARGEST_MARKER = 8, 25


def build_heatmap_grid(
    tickets: DataFrame, cells_per_degree: int = HEAT_CELLS_PER_DEGREE
) -> DataFrame:
    """Count tickets with valid coordinates per grid cell."""
    cell_counts = (
        tickets.filter(has_valid_coordinates())
        .groupBy(
            grid_cell_index(F.col("latitude"), cells_per_degree).alias("lat_cell"),
            grid_cell_index(F.col("longitude"), cells_per_degree).alias("lon_cell"),
        )
        .agg(F.count("*").alias("violations"))
    )
    return cell_counts.select(
        "lat_cell",
        "lon_cell",
        ((F.col("lat_cell") + 0.5) / cells_per_degree).alias("center_lat"),
        ((F.col("lon_cell") + 0.5) / cells_per_degree).alias("center_lon"),
        "violations",
    )


def estimate_local_density(
    tickets: DataFrame,
    radius_m: float = DEFAULT_HOTSPOT_CONFIG.radius_m,
    cells_per_degree: int = HEAT_CELLS_PER_DEGREE,
) -> DataFrame:
    """Estimate the ticket count within the radius of each non-empty cell's centre.

    Tickets are snapped to their cell centre, so the cost scales with the number of non-empty cells
    rather than the number of tickets. This introduces a radius error of at most half a cell
    diagonal, which is 79 m at the default cell size.
    """
    cells = build_heatmap_grid(tickets, cells_per_degree)
    # Wrap the centres of cells that start at the pole or antimeridian back into the valid range.
    is_past_pole = F.col("center_lat") > 90
    longitude = F.col("center_lon") + F.when(is_past_pole, 180).otherwise(0)
    centres = cells.withColumns(
        {
            "latitude": F.least("center_lat", 180 - F.col("center_lat")),
            "longitude": F.when(longitude > 180, longitude - 360).otherwise(longitude),
            "weight": F.col("violations"),
        }
    ).drop("center_lat", "center_lon")
    return compute_neighbour_totals(centres, radius_m).select(
        "lat_cell",
        "lon_cell",
        "violations",
        F.col("neighbour_weight").alias("nearby_violations"),
    )


def hotspot_markers(hotspots: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` hotspots by risk with their marker colour ``tier`` and ``radius``."""
    risk_score = F.col("risk_score")
    tier = (
        F.when(risk_score > RED_ABOVE, "red")
        .when(risk_score >= ORANGE_FROM, "orange")
        .otherwise("yellow")
    )
    relative_count = F.col("violation_count") / global_aggregate(
        hotspots, F.max("violation_count")
    )
    return get_top_k_rows(hotspots, risk_sort_order(), k).select(
        "cluster_id",
        "rank",
        "top_junction",
        "centroid_lat",
        "centroid_lon",
        "risk_score",
        "violation_count",
        "top_violation",
        "peak_hour",
        tier.alias("tier"),
        (SMALLEST_MARKER + relative_count * (LARGEST_MARKER - SMALLEST_MARKER)).alias(
            "radius"
        ),
    )
