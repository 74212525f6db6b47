"""DBSCAN cluster diagnostics by point, radius and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators.cleaning import filter_unnamed_locations
from kerbwatch.operators.hotspots import (
    DEFAULT_HOTSPOT_CONFIG,
    HotspotRules,
    find_cluster_members,
    coordinate_sum_aggregates,
    mean_coordinates,
)
from kerbwatch.operators.ranking import number_rows_by_month, number_rows
from kerbwatch.operators.spatial.dbscan import BORDER, CORE, NOISE, dbscan
from kerbwatch.operators.spatial.grid import validate_radius
from kerbwatch.operators.spatial.neighbours import (
    COORDINATES,
    compute_neighbour_totals,
    to_weighted_points,
)
from kerbwatch.sources.scratch import materialize

NO_CLUSTER = -1
SWEEP_RADII_M = (100, 250, 500, 1000)


def neighbour_counts(
    tickets: DataFrame, radius_m: float = DEFAULT_HOTSPOT_CONFIG.radius_m
) -> DataFrame:
    """For each unnamed location, count the unnamed locations and violations within the radius."""
    totals = compute_neighbour_totals(
        to_weighted_points(filter_unnamed_locations(tickets)), radius_m
    )
    return totals.withColumnsRenamed(
        {"weight": "row_count", "neighbour_weight": "neighbour_rows"}
    )


def label_unnamed_points(
    tickets: DataFrame, config: HotspotRules = DEFAULT_HOTSPOT_CONFIG
) -> DataFrame:
    """Label each unnamed location with its ``role`` and ``cluster_no``, numbered south to north."""
    points = to_weighted_points(filter_unnamed_locations(tickets))
    clustering = dbscan(points, config.radius_m, config.min_neighbours)
    cluster_numbers = number_rows(clustering.anchors, ["anchor"], "cluster_no", start=0)
    labelled_points = clustering.labelled_points().join(
        cluster_numbers, "anchor", "left"
    )
    return labelled_points.select(
        *COORDINATES,
        F.col("weight").alias("row_count"),
        "role",
        F.coalesce("cluster_no", F.lit(NO_CLUSTER)).alias("cluster_no"),
    )


def radius_sweep(
    tickets: DataFrame,
    radii_m: Sequence[int] = SWEEP_RADII_M,
    min_neighbours: int = DEFAULT_HOTSPOT_CONFIG.min_neighbours,
) -> DataFrame:
    """Run DBSCAN with one layer per radius in a single job and summarise the results by radius."""
    for radius_m in radii_m:
        validate_radius(radius_m)
    radius_layers = F.posexplode(F.lit(list(radii_m))).alias("layer", "tried_m")
    points = to_weighted_points(filter_unnamed_locations(tickets)).select(
        "*", radius_layers
    )
    labelled_points = dbscan(points, F.col("tried_m"), min_neighbours).labelled_points()

    role_cols = {role: f"{role}_rows" for role in (CORE, BORDER, NOISE)}
    clusters = labelled_points.groupBy("tried_m", "anchor").agg(
        F.sum(F.when(F.col("anchor").isNotNull(), F.col("weight"))).alias(
            "cluster_rows"
        ),
        *[
            F.sum(F.when(F.col("role") == r, F.col("weight"))).alias(n)
            for r, n in role_cols.items()
        ],
    )
    radius_stats = clusters.groupBy("tried_m").agg(
        F.count("anchor").alias("clusters"),
        *[F.sum(name).alias(name) for name in role_cols.values()],
        F.max("cluster_rows").alias("largest_cluster_rows"),
    )
    radii_df = tickets.sparkSession.range(1).select(radius_layers).drop("layer")
    summary = radii_df.join(radius_stats, "tried_m", "left").fillna(0)
    return summary.withColumnRenamed("tried_m", "radius_m")


def monthly_clusters(
    clean_df: DataFrame, config: HotspotRules = DEFAULT_HOTSPOT_CONFIG
) -> DataFrame:
    """Cluster each calendar month independently, with one layer per month in a single job.

    Clusters are numbered before the minimum-size filter is applied, so the numbers may have gaps.
    """
    unnamed_df = filter_unnamed_locations(clean_df).select(
        *COORDINATES, "junction_name", "date"
    )
    dated_df = materialize(unnamed_df, "unnamed").dropna(subset="date")
    layered_df = dated_df.withColumn("layer", F.year("date") * 12 + F.month("date"))
    agg_exprs = coordinate_sum_aggregates() | {"active_days": F.countDistinct("date")}
    clusters = (
        find_cluster_members(layered_df, config)
        .groupBy(F.trunc("date", "month").alias("month_start"), "anchor")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
    )
    centroid = mean_coordinates()
    return (
        number_rows_by_month(clusters, ["anchor"], "cluster_no", start=0)
        .filter(F.col("violation_count") >= config.min_violations)
        .select(
            "month_start",
            "cluster_no",
            "violation_count",
            centroid["latitude"].alias("centroid_lat"),
            centroid["longitude"].alias("centroid_lon"),
            "active_days",
        )
    )
