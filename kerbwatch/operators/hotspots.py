"""Detect hotspots: high-volume named junctions and density clusters at unnamed locations."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import (
    percent_of_max,
    round_half_even,
    fraction_of_max,
    split_for_stable_sum,
)
from kerbwatch.operators.cleaning import (
    filter_named_junctions,
    filter_unnamed_locations,
)
from kerbwatch.operators.profiles import profile_groups
from kerbwatch.operators.ranking import (
    number_rows_by_month,
    number_rows,
    global_aggregate,
)
from kerbwatch.operators.sampling import sample_rows
from kerbwatch.operators.spatial.dbscan import dbscan
from kerbwatch.operators.spatial.neighbours import (
    COORDINATES,
    find_nearest_within_radius,
    to_weighted_points,
)
from kerbwatch.sources.scratch import materialize

UNKNOWN = "Unknown"
CLUSTER_PREFIX = "Cluster near "

# Flag a hotspot when its normalised violation and policing levels differ by more than this.
DIVERGENCE_THRESHOLD = 0.2

PROFILE_COLUMNS = [
    "top_junction",
    "centroid_lat",
    "centroid_lon",
    "violation_count",
    "center_count_mean",
    "top_police_station",
    "top_vehicle_type",
    "top_violation",
    "peak_hour",
    "peak_day",
]
HOTSPOT_COLUMNS = ["cluster_id", *PROFILE_COLUMNS, "risk_score"]

# Maps each profile column to the ticket column whose mode (most frequent value) it holds.
_MODE_COLUMNS = {
    "top_police_station": "police_station",
    "top_vehicle_type": "vehicle_type",
    "top_violation": "primary_violation",
    "peak_hour": "hour",
    "peak_day": "day_of_week",
}


@dataclass(frozen=True)
class HotspotRules:
    """Thresholds for hotspot detection.

    :param radius_m: maximum distance between neighbouring points, in metres.
    :param min_neighbours: minimum violations within the radius for a DBSCAN core point.
    :param min_violations: minimum violations for a junction or cluster to be reported.
    """

    radius_m: float = 500.0
    min_neighbours: int = 10
    min_violations: int = 10


DEFAULT_HOTSPOT_CONFIG = HotspotRules()


def coordinate_sum_aggregates() -> dict[str, Column]:
    """Return the order-independent aggregates required by :func:`mean_coordinates`."""
    aggregates = {"violation_count": F.count("*")}
    for axis in COORDINATES:
        coarse, fine = split_for_stable_sum(F.col(axis))
        aggregates |= {f"{axis}_coarse": F.sum(coarse), f"{axis}_fine": F.sum(fine)}
    return aggregates


def mean_coordinates() -> dict[str, Column]:
    """Return the unrounded mean ``latitude`` and ``longitude``, and a centroid rounded for display."""
    latitude, longitude = (
        (F.col(f"{axis}_coarse") + F.col(f"{axis}_fine")) / F.col("violation_count")
        for axis in COORDINATES
    )
    return {
        "latitude": latitude,
        "longitude": longitude,
        "centroid_lat": round_half_even(latitude, 6),
        "centroid_lon": round_half_even(longitude, 6),
    }


def _build_hotspot_profiles(
    tickets: DataFrame, keys: list[str], config: HotspotRules
) -> DataFrame:
    policing_aggregates = {
        "policing": F.sum("center_count"),
        "policed_rows": F.count("center_count"),
    }
    profiles = profile_groups(
        tickets, keys, coordinate_sum_aggregates() | policing_aggregates, _MODE_COLUMNS
    )
    mean_policing = round_half_even(
        fraction_of_max(F.col("policing"), F.col("policed_rows")), 2
    )
    return (
        profiles.filter(F.col("violation_count") >= config.min_violations)
        .withColumns({**mean_coordinates(), "center_count_mean": mean_policing})
        .fillna(dict.fromkeys(_MODE_COLUMNS, UNKNOWN) | {"peak_hour": 0})
    )


def detect_named_hotspots(
    clean_tickets: DataFrame, config: HotspotRules = DEFAULT_HOTSPOT_CONFIG
) -> DataFrame:
    """Return profiles and unrounded mean coordinates for junctions with enough geolocated violations."""
    profiles = _build_hotspot_profiles(
        filter_named_junctions(clean_tickets), ["junction_name"], config
    )
    named_hotspots = profiles.withColumnRenamed("junction_name", "top_junction")
    return named_hotspots.select(*PROFILE_COLUMNS, *COORDINATES)


def sample_unnamed(tickets: DataFrame, size: int = 15_000, seed: int = 42) -> DataFrame:
    """Return a reproducible uniform sample of geolocated tickets at unnamed locations."""
    return sample_rows(filter_unnamed_locations(tickets), size, seed)


def find_cluster_members(
    tickets: DataFrame, config: HotspotRules = DEFAULT_HOTSPOT_CONFIG
) -> DataFrame:
    """Return the unnamed-location tickets in a DBSCAN cluster, labelled with its ``anchor``.

    If a ``layer`` column is present, each layer is clustered independently.
    """
    unnamed_tickets = filter_unnamed_locations(tickets)
    clustering = dbscan(
        to_weighted_points(unnamed_tickets), config.radius_m, config.min_neighbours
    )
    return (
        clustering.label(unnamed_tickets)
        .filter(F.col("anchor").isNotNull())
        .drop("role")
    )


def detect_hotspots(
    clean_tickets: DataFrame,
    config: HotspotRules = DEFAULT_HOTSPOT_CONFIG,
    members: DataFrame | None = None,
) -> DataFrame:
    """Combine named junctions and clusters, assign IDs in that order and add risk scores.

    The output has ``HOTSPOT_COLUMNS``, the unrounded mean coordinates and, for clusters, the
    ``anchor``. Clusters are named after their most frequent police station, so names can repeat
    and only ``cluster_id`` is unique.

    :param members: output of :func:`find_cluster_members`, to profile clusters found in a sample
        or to reuse existing ones. By default all tickets at unnamed locations are clustered.
    """
    if members is None:
        members = find_cluster_members(clean_tickets, config)
    tickets = members.unionByName(
        filter_named_junctions(clean_tickets), allowMissingColumns=True
    )
    hotspot_name = F.when(F.col("anchor").isNull(), F.col("junction_name")).otherwise(
        F.concat(F.lit(CLUSTER_PREFIX), "top_police_station")
    )
    profiles = _build_hotspot_profiles(tickets, ["junction_name", "anchor"], config)
    hotspots = number_rows(
        profiles.withColumn("top_junction", hotspot_name).select(
            *PROFILE_COLUMNS, *COORDINATES, "anchor"
        ),
        [F.asc_nulls_first("anchor"), "top_junction"],
        "cluster_id",
        start=0,
    )
    return with_risk_score(hotspots).select(*HOTSPOT_COLUMNS, *COORDINATES, "anchor")


def with_risk_score(hotspots: DataFrame) -> DataFrame:
    """Add ``risk_score``, each hotspot's violation count as a percentage of the maximum."""
    max_violations = global_aggregate(hotspots, F.max("violation_count"))
    return hotspots.withColumn(
        "risk_score", percent_of_max(F.col("violation_count"), max_violations)
    )


def risk_sort_order() -> list[Column]:
    """Return sort expressions for descending risk, breaking ties by ``cluster_id``."""
    return [F.desc("risk_score"), F.asc("cluster_id")]


def compute_coverage_divergence(
    hotspots: DataFrame, threshold: float = DIVERGENCE_THRESHOLD
) -> DataFrame:
    """Compare each hotspot's normalised violation count with its normalised policing level."""
    density_norm, policing_norm = (
        fraction_of_max(F.col(name), global_aggregate(hotspots, F.max(name)))
        for name in ("violation_count", "center_count_mean")
    )
    divergence = F.col("density_norm") - F.col("center_norm")
    status = (
        F.when(divergence > threshold, "Under-policed Hotspot")
        .when(divergence < -threshold, "Over-policed Easy Spot")
        .otherwise("Balanced")
    )
    return (
        hotspots.select(
            "cluster_id", "top_junction", "violation_count", "center_count_mean"
        )
        .withColumns({"density_norm": density_norm, "center_norm": policing_norm})
        .withColumns({"divergence": divergence, "status": status})
    )


def find_nearest_named_hotspot(
    clean_tickets: DataFrame, config: HotspotRules = DEFAULT_HOTSPOT_CONFIG
) -> DataFrame:
    """Match each unnamed location to the nearest named hotspot within the radius."""
    points = to_weighted_points(filter_unnamed_locations(clean_tickets))
    nearest = find_nearest_within_radius(
        points,
        detect_named_hotspots(clean_tickets, config),
        "top_junction",
        config.radius_m,
    )
    return nearest.select(
        *COORDINATES,
        F.col("weight").alias("row_count"),
        F.col("top_junction").alias("nearest_junction"),
        F.rint("distance_m").cast("int").alias("distance_m"),
    )


def build_patrol_zones(
    hotspots: DataFrame, radius_m: float = DEFAULT_HOTSPOT_CONFIG.radius_m
) -> DataFrame:
    """Group neighbouring hotspots into zones (connected components) keyed by minimum ``cluster_id``."""
    locations = hotspots.select(
        "cluster_id", "top_junction", "violation_count", *COORDINATES
    )
    clustering = dbscan(to_weighted_points(locations), radius_m, min_weight=1)
    zone_members = materialize(clustering.label(locations).drop("role"), "zones")
    zone_totals = zone_members.groupBy("anchor").agg(
        F.min("cluster_id").alias("zone_id"),
        F.count("*").alias("zone_hotspots"),
        F.sum("violation_count").alias("zone_violations"),
    )
    return zone_members.join(materialize(zone_totals, "zone-totals"), "anchor").drop(
        "anchor", *COORDINATES
    )


def rank_hotspots_by_month(
    clean_tickets: DataFrame, config: HotspotRules = DEFAULT_HOTSPOT_CONFIG
) -> DataFrame:
    """Rank named hotspots within each month and add the previous month's count and rank."""
    monthly_counts = (
        filter_named_junctions(clean_tickets.dropna(subset="date"))
        .groupBy(F.trunc("date", "month").alias("month_start"), "junction_name")
        .agg(F.count("*").alias("violation_count"))
        .filter(F.col("violation_count") >= config.min_violations)
    )
    sort_order = [F.desc("violation_count"), "junction_name"]
    ranked = number_rows_by_month(monthly_counts, sort_order, "rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("int"))
    monthly_max = ranked.groupBy("month_start").agg(
        F.max("violation_count").alias("busiest")
    )
    previous_month = ranked.select(
        F.add_months("month_start", 1).alias("month_start"),
        "junction_name",
        F.col("violation_count").alias("previous_count"),
        F.col("rank").alias("previous_rank"),
    )
    risk_score = percent_of_max(F.col("violation_count"), F.col("busiest")).alias(
        "risk_score"
    )
    return (
        ranked.join(F.broadcast(monthly_max), "month_start")
        .select("month_start", "junction_name", "violation_count", risk_score, "rank")
        .join(previous_month, ["month_start", "junction_name"], "left")
    )
