"""Geospatial queries: hotspots, clusters, map layers and road attributes."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import cleaning, clusters, hotspots, maps, roads
from kerbwatch.plans import profiling, tracking
from kerbwatch.plans.run import Run, Table
from kerbwatch.queries.common import (
    PLACE_COLUMNS,
    read_approved_tickets,
    read_clean_tickets,
    open_store,
    load_road_cache,
    prepare_run,
    materialize_clean_tickets,
)
from kerbwatch.sources.scratch import materialize


def _prepare_hotspot_run(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Run:
    return prepare_run(
        spark, data_dir, output_dir, PLACE_COLUMNS, profiling.store_hotspots
    )


def _compute_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.detect_hotspots(read_clean_tickets(spark, data_dir))


def _load_unnamed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    approved_df = read_approved_tickets(spark, data_dir).drop("description", "location")
    return hotspots.sample_unnamed(approved_df)


def named_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named hotspot's location and most common station, vehicle, offence and time."""
    return hotspots.detect_named_hotspots(read_clean_tickets(spark, data_dir)).select(
        hotspots.PROFILE_COLUMNS
    )


def detect_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return named junctions and density clusters of all unnamed violations, with risk scores."""
    return _prepare_hotspot_run(spark, data_dir, output_dir).store.read(Table.HOTSPOTS)


def sample_unnamed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 15,000 unnamed violations with coordinates."""
    output_columns = [
        "id",
        "latitude",
        "longitude",
        "created_datetime",
        "police_station",
    ]
    return _load_unnamed_sample(spark, data_dir).select(output_columns)


def sampled_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview hotspots quickly by clustering only the sample of unnamed violations."""
    sample_df = cleaning.clean_violations(_load_unnamed_sample(spark, data_dir)).select(
        *PLACE_COLUMNS
    )
    members_df = hotspots.find_cluster_members(materialize(sample_df, "sample"))
    clean_df = read_clean_tickets(spark, data_dir).select(*PLACE_COLUMNS)
    return hotspots.detect_hotspots(clean_df, members=members_df).select(
        hotspots.HOTSPOT_COLUMNS
    )


def coverage_divergence(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify hotspots that are over- or under-policed relative to their violation load."""
    return profiling.store_coverage(_prepare_hotspot_run(spark, data_dir, output_dir))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group neighbouring hotspots into zones that one patrol can cover."""
    return hotspots.build_patrol_zones(_compute_hotspots(spark, data_dir))


def monthly_hotspot_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank named hotspots per month to identify rising, declining and new hotspots."""
    return hotspots.rank_hotspots_by_month(read_clean_tickets(spark, data_dir))


def nearest_named_hotspot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unnamed location to the nearest named hotspot within 500 metres."""
    return hotspots.find_nearest_named_hotspot(read_clean_tickets(spark, data_dir))


def track_hotspot_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hotspots across three successive runs with stable IDs, ranks and lifecycle events."""
    clean_df = materialize_clean_tickets(spark, data_dir, PLACE_COLUMNS)
    return tracking.backfill_registry(
        clean_df, open_store(spark, output_dir).path("hotspot_registry")
    )


def radius_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of unnamed violations within 500 metres of each unnamed location."""
    return clusters.neighbour_counts(read_approved_tickets(spark, data_dir))


def cluster_unnamed_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each unnamed location as a core, border or noise point by density clustering."""
    return clusters.label_unnamed_points(read_approved_tickets(spark, data_dir))


def cluster_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the radius from 100 to 1,000 metres to show how clusters split or merge."""
    return clusters.radius_sweep(read_approved_tickets(spark, data_dir))


def monthly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each month independently to detect short-lived and emerging clusters."""
    return clusters.monthly_clusters(read_clean_tickets(spark, data_dir))


def heat_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per 0.001-degree grid cell for the heatmap layer."""
    heatmap_df = maps.build_heatmap_grid(read_approved_tickets(spark, data_dir))
    return open_store(spark, output_dir).write("heat_grid", heatmap_df)


def approx_local_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total violation count within 500 metres of each non-empty grid cell."""
    return maps.estimate_local_density(read_approved_tickets(spark, data_dir))


def hotspot_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 highest-risk hotspots with their map marker colour and size."""
    return maps.hotspot_markers(_compute_hotspots(spark, data_dir))


def enrich_hotspots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each hotspot with its road class, capacity loss and choke point proximity."""
    return profiling.store_enriched(_prepare_hotspot_run(spark, data_dir, output_dir))


def nearest_geo_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the nearest cached road attributes for centroids that no longer match a cache key."""
    return roads.find_nearest_road_attributes(
        _compute_hotspots(spark, data_dir), load_road_cache(spark, data_dir)
    )


def road_class_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all violations with coordinates by road class and nearby POI type."""
    return roads.aggregate_violations_by_road_class(
        read_clean_tickets(spark, data_dir), load_road_cache(spark, data_dir)
    )
