"""Summary metrics and top-k rankings for the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators.hotspots import risk_sort_order
from kerbwatch.operators.ranking import (
    get_most_frequent_values,
    global_aggregate,
    get_top_k_rows,
)


def summarise_dataset(
    clean_tickets: DataFrame, hotspots: DataFrame | None
) -> DataFrame:
    """Return one row with the date range and the violation, hotspot, station and junction counts."""
    hotspot_count = (
        F.lit(0) if hotspots is None else global_aggregate(hotspots, F.count("*"))
    )
    totals = clean_tickets.agg(
        F.count("*").alias("total_violations"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.countDistinct("police_station").alias("police_stations"),
        F.countDistinct("junction_name").alias("junctions"),
    )
    return totals.select(
        "total_violations",
        "first_date",
        "last_date",
        hotspot_count.cast("long").alias("total_hotspots"),
        "police_stations",
        "junctions",
    )


def daily_trend(clean_tickets: DataFrame) -> DataFrame:
    """Count violations per date, omitting dates with no violations."""
    daily_counts = clean_tickets.groupBy("date").agg(
        F.count("date").alias("violations")
    )
    return daily_counts.filter(F.col("violations") > 0)


def get_top_vehicle_types(tickets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` vehicle types, ranked by ticket count."""
    return get_most_frequent_values(tickets, "vehicle_type", k)


def get_riskiest_hotspots(enriched_hotspots: DataFrame, k: int = 50) -> DataFrame:
    """Return the top ``k`` hotspots by risk with their road attributes, in the dashboard schema."""
    return get_top_k_rows(enriched_hotspots, risk_sort_order(), k, "id").select(
        "id",
        "cluster_id",
        F.col("centroid_lat").alias("lat"),
        F.col("centroid_lon").alias("lon"),
        F.col("top_junction").alias("junction"),
        "risk_score",
        "violation_count",
        "top_violation",
        F.col("top_vehicle_type").alias("top_vehicle"),
        "peak_hour",
        "peak_day",
        "road_class",
        "road_capacity_loss_factor",
        "nearby_poi_type",
        "choke_proximity_score",
    )
