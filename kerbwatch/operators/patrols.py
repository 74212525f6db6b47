"""Reconstruct patrol visits by sessionizing each officer's tickets.

A high ticket count can reflect heavy illegal parking or simply frequent patrols. Tickets per visit
distinguishes the two.
"""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.operators.cleaning import filter_named_junctions
from kerbwatch.operators.quantiles import compute_exact_quantiles

MAX_VISIT_GAP = datetime.timedelta(minutes=30)

_MICROS_PER_HOUR = 3_600_000_000
_PATROL_KEYS = ["cluster_id", "created_by_id"]


def assign_tickets_to_hotspots(
    clean_tickets: DataFrame, members: DataFrame, hotspots: DataFrame
) -> DataFrame:
    """Return the ``cluster_id``, officer and timestamp of each ticket that belongs to a hotspot."""
    junction_lookup = hotspots.filter(F.col("anchor").isNull()).select(
        F.col("top_junction").alias("junction_name"), "cluster_id"
    )
    junction_tickets = filter_named_junctions(clean_tickets).join(
        junction_lookup, "junction_name"
    )
    cluster_tickets = members.join(hotspots.select("anchor", "cluster_id"), "anchor")
    output_cols = [*_PATROL_KEYS, "created_datetime"]
    return junction_tickets.select(output_cols).union(
        cluster_tickets.select(output_cols)
    )


def sessionize_patrol_visits(
    tickets: DataFrame, max_gap: datetime.timedelta = MAX_VISIT_GAP
) -> DataFrame:
    """Return one row per visit, splitting an officer's tickets at a hotspot on gaps over ``max_gap``.

    Tickets are pre-aggregated into time buckets spanning ``max_gap``, which cannot contain a session
    boundary. Window partition size is then bounded by the time range, even for the busiest officer.
    """
    max_gap_micros = max_gap // datetime.timedelta(microseconds=1)
    event_micros = F.unix_micros("created_datetime")
    time_buckets = (
        tickets.dropna(subset=["created_by_id", "created_datetime"])
        .groupBy(
            *_PATROL_KEYS,
            event_micros - F.pmod(event_micros, F.lit(max_gap_micros + 1)),
        )
        .agg(
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
            F.count("*").alias("tickets"),
        )
    )
    patrol_window = Window.partitionBy(_PATROL_KEYS).orderBy("first")
    return (
        time_buckets.withColumn(
            "opens", F.col("first") - F.lag("last").over(patrol_window) > max_gap_micros
        )
        .withColumn("visit", F.count_if("opens").over(patrol_window))
        .groupBy(*_PATROL_KEYS, "visit")
        .agg(
            F.timestamp_micros(F.min("first")).alias("start"),
            F.timestamp_micros(F.max("last")).alias("end"),
            F.sum("tickets").alias("violations"),
        )
        .drop("visit")
    )


def patrol_coverage(hotspots: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute visit frequency, officer count and duration per hotspot from materialized ``visits``."""
    duration_micros = (F.unix_micros("end") - F.unix_micros("start")).cast(
        "decimal(28)"
    )
    visit_metrics = visits.groupBy("cluster_id").agg(
        F.count("*").alias("visits"),
        F.countDistinct("created_by_id").alias("officers"),
        F.avg("violations").alias("violations_per_visit"),
        (F.sum(duration_micros).cast("double") / _MICROS_PER_HOUR).alias(
            "patrol_hours"
        ),
    )
    intervals = _compute_revisit_intervals(visits)
    medians = compute_exact_quantiles(
        intervals, "cluster_id", "hours", {"median_revisit_hours": 0.5}
    )
    return (
        hotspots.select("cluster_id", "top_junction", "violation_count")
        .join(visit_metrics, "cluster_id", "left")
        .join(medians, "cluster_id", "left")
        .fillna(0, ["visits", "officers", "patrol_hours"])
    )


def _compute_revisit_intervals(visits: DataFrame) -> DataFrame:
    """Compute the ``hours`` between consecutive visit starts at each hotspot.

    Intervals are computed within hourly buckets and then between buckets, so no window partition
    has to hold all of a hotspot's visits.
    """
    start = F.col("start")
    visit_starts = visits.select("cluster_id", F.unix_micros(start).alias("start"))
    visit_starts = visit_starts.withColumn(
        "hour", start - F.pmod(start, F.lit(_MICROS_PER_HOUR))
    )
    hourly_bounds = visit_starts.groupBy("cluster_id", "hour").agg(
        F.min(start).alias("start"), F.max(start).alias("last")
    )
    lag_within_hour = F.lag(start).over(
        Window.partitionBy("cluster_id", "hour").orderBy(start)
    )
    lag_across_hours = F.lag("last").over(
        Window.partitionBy("cluster_id").orderBy("hour")
    )
    within_hour_intervals, cross_hour_intervals = (
        df.select(
            "cluster_id", ((start - previous_start) / _MICROS_PER_HOUR).alias("hours")
        )
        for df, previous_start in (
            (visit_starts, lag_within_hour),
            (hourly_bounds, lag_across_hours),
        )
    )
    return within_hour_intervals.union(cross_hour_intervals)
