"""Backtests of alerts and hotspot rankings against a one-week holdout.

Alerts and rankings are recomputed from pre-holdout tickets only, to avoid look-ahead bias.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.geo import has_valid_coordinates
from kerbwatch.operators import alerts, congestion, hotspots, priority, roads
from kerbwatch.operators.cleaning import (
    filter_named_junctions,
    filter_unnamed_locations,
)
from kerbwatch.operators.forecast.panel import SLOT_KEYS, hourly_panel, latest_date
from kerbwatch.operators.forecast.seasonal import seasonal_forecast
from kerbwatch.operators.ranking import global_aggregate, rank_rows, with_running_total
from kerbwatch.operators.spatial.dbscan import CORE, ClusteringResult, dbscan
from kerbwatch.operators.spatial.neighbours import (
    find_min_key_within_radius,
    to_weighted_points,
)
from kerbwatch.sources.scratch import materialize

HELD_OUT_DAYS = 7


def split_last_week(clean_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split materialized tickets into history and a holdout of the last seven days."""
    age_days = F.datediff(latest_date(clean_df), "date")
    return clean_df.filter(age_days >= HELD_OUT_DAYS), clean_df.filter(
        age_days < HELD_OUT_DAYS
    )


def alert_outcomes(clean_df: DataFrame) -> DataFrame:
    """Evaluate seasonal alerts per junction over the last week of a materialized table.

    A surge is an hour whose actual count exceeds the junction's threshold. ``hits`` counts surges
    with an alert, ``misses`` those without, and ``empty_alerts`` alerted hours with no tickets.
    """
    history, holdout = split_last_week(clean_df)
    thresholds = materialize(alerts.historical_thresholds(history), "thresholds")
    forecast = materialize(_forecast_from_history(history), "forecast")
    alerts_df = alerts.forecast_alerts(forecast, thresholds).select(
        *SLOT_KEYS, "recommended_officers"
    )

    actual = F.coalesce("violations", F.lit(0))
    officers = F.col("recommended_officers")
    has_alert = officers.isNotNull()
    is_surge = actual > F.col("alert_threshold")
    is_empty_alert = has_alert & (actual == 0)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    return (
        forecast.join(thresholds, "junction_name")
        .join(alerts_df, SLOT_KEYS, "left")
        .join(hourly_panel(holdout), SLOT_KEYS, "left")
        .groupBy("junction_name", "alert_threshold")
        .agg(
            F.count_if(has_alert).alias("alerts"),
            F.count_if(has_alert & is_surge).alias("hits"),
            F.count_if(~has_alert & is_surge).alias("misses"),
            F.count_if(is_empty_alert).alias("empty_alerts"),
            sum_if(officers, has_alert).alias("officer_hours"),
            sum_if(officers, is_empty_alert).alias("idle_officer_hours"),
            F.sum(actual).alias("violations"),
            sum_if(actual, has_alert).alias("alerted_violations"),
        )
    )


def ranking_backtest(
    clean_df: DataFrame,
    road_cache: DataFrame,
    config: hotspots.HotspotRules = hotspots.DEFAULT_HOTSPOT_CONFIG,
) -> DataFrame:
    """Measure how well hotspots ranked on earlier data cover a materialized table's last week.

    ``covered_pct`` is the cumulative percentage of geolocated holdout tickets covered by hotspots
    up to each priority ``rank``. ``volume_covered_pct`` is the same for a ranking by past volume.
    """
    history, holdout = split_last_week(clean_df)
    unnamed_df = filter_unnamed_locations(history)
    clustering = dbscan(
        to_weighted_points(unnamed_df), config.radius_m, config.min_neighbours
    )
    members = clustering.label(unnamed_df).dropna(subset="anchor").drop("role")
    hotspots_df = hotspots.detect_hotspots(history, config, members)
    enriched_df = materialize(
        roads.enrich_hotspots(hotspots_df, road_cache), "enriched"
    )
    scores = congestion.congestion_impact(history, enriched_df)
    ranking = priority.priority_index(
        scores, enriched_df, _forecast_from_history(history)
    )

    outcomes = (
        ranking.join(hotspots_df.select("cluster_id", "violation_count"), "cluster_id")
        .join(
            _tickets_per_hotspot(holdout, hotspots_df, clustering), "cluster_id", "left"
        )
        .fillna({"held_out_violations": 0})
    )
    outcomes = rank_rows(
        outcomes, [F.desc("violation_count"), "cluster_id"], "volume_rank"
    )
    geolocated_count = global_aggregate(
        holdout.filter(has_valid_coordinates()), F.count("*")
    )
    coverage_ranks = {"covered_pct": "rank", "volume_covered_pct": "volume_rank"}
    for coverage_col, rank_col in coverage_ranks.items():
        outcomes = with_running_total(
            outcomes, rank_col, "held_out_violations", coverage_col
        )
    return outcomes.select(
        "cluster_id",
        "junction_name",
        "epi",
        *coverage_ranks.values(),
        "held_out_violations",
        *[
            (F.try_divide(name, geolocated_count) * 100).alias(name)
            for name in coverage_ranks
        ],
    )


def _forecast_from_history(history: DataFrame) -> DataFrame:
    return seasonal_forecast(hourly_panel(history), latest_date(history))


def _tickets_per_hotspot(
    tickets: DataFrame, hotspots_df: DataFrame, clustering: ClusteringResult
) -> DataFrame:
    """Count tickets per hotspot.

    Tickets at named junctions are matched by name. Tickets at unnamed locations are assigned to
    the lowest ``cluster_id`` with a core point within the clustering radius.
    """
    junctions = hotspots_df.filter(F.col("anchor").isNull()).withColumnRenamed(
        "top_junction", "junction_name"
    )
    junction_counts = (
        filter_named_junctions(tickets)
        .groupBy("junction_name")
        .agg(F.count("*").alias("weight"))
    )
    core_points = clustering.labelled_points().filter(F.col("role") == CORE)
    core_points = core_points.join(hotspots_df.select("anchor", "cluster_id"), "anchor")
    points = to_weighted_points(filter_unnamed_locations(tickets))
    matched_points = find_min_key_within_radius(
        points, core_points, "cluster_id", clustering.radius_m
    )
    return (
        junction_counts.join(junctions, "junction_name")
        .select("cluster_id", "weight")
        .union(matched_points.select("cluster_id", "weight"))
        .groupBy("cluster_id")
        .agg(F.sum("weight").alias("held_out_violations"))
    )
