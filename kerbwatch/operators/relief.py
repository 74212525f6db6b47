"""Estimated enforcement impact at hotspots. These are relative scores, not measurements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import (
    required_officers,
    round_half_even,
    fraction_of_max,
)
from kerbwatch.operators.junctions import build_hourly_profile
from kerbwatch.operators.priority import VIOLATIONS_PER_OFFICER
from kerbwatch.operators.ranking import global_aggregate, rank_rows, get_top_k_rows

# Relief assigned to the top-scoring hotspot, and the maximum number of officers per hotspot.
BEST_RELIEF_PCT, MOST_OFFICERS = 45, 10

# Speed model: free-flow and minimum speeds in km/h, km/h lost per unit of obstruction, and the
# fraction of that loss remaining after enforcement.
FREE_FLOW_KMH, CRAWL_KMH = 35.0, 5.0
KMH_PER_OBSTRUCTION = 0.8
LOSS_AFTER_ENFORCEMENT = 0.25


def compute_relief_scores(congestion: DataFrame) -> DataFrame:
    """Rank all hotspots by expected congestion relief.

    Volume is log-scaled to model diminishing returns from each additional vehicle cleared.
    """
    log_volume = F.log1p("violation_count")
    relative_volume = (
        fraction_of_max(log_volume, global_aggregate(congestion, F.max(log_volume)))
        * 100
    )
    weighted = congestion.withColumn(
        "gain", relative_volume * (F.col("cii") / 100) * F.col("junction_multiplier")
    )
    relief = (
        fraction_of_max(F.col("gain"), global_aggregate(weighted, F.max("gain")))
        * BEST_RELIEF_PCT
    )
    officers = required_officers(
        F.col("violation_count"), VIOLATIONS_PER_OFFICER, MOST_OFFICERS
    )
    scored = weighted.select(
        "cluster_id",
        "junction_name",
        "violation_count",
        "cii",
        round_half_even(relief, 1).alias("expected_relief_pct"),
        officers.alias("officers_required"),
        F.lit(True).alias("is_estimated_metric"),
    )
    ranked = rank_rows(scored, [F.desc("expected_relief_pct"), "cluster_id"])
    return ranked.select("cluster_id", "rank", *scored.columns[1:])


def allocate_officers(relief: DataFrame, officers: int = 25) -> DataFrame:
    """Allocate a fixed number of officers to hotspots in descending order of relief per officer.

    Relief is prorated for partially staffed hotspots, so greedy allocation is optimal (fractional
    knapsack). Each hotspot needs at least one officer, so only the top ``officers`` are considered.
    """
    required = F.col("officers_required")
    relief_per_officer = F.col("expected_relief_pct") / required
    candidates = get_top_k_rows(
        relief.drop("rank"), [relief_per_officer.desc(), "cluster_id"], officers
    )
    remaining = officers - (F.sum(required).over(Window.orderBy("rank")) - required)
    assigned = candidates.withColumn(
        "officers_assigned", F.least(required, remaining).cast("int")
    )
    return assigned.filter(F.col("officers_assigned") > 0).select(
        "rank",
        "cluster_id",
        "junction_name",
        required,
        "officers_assigned",
        round_half_even(relief_per_officer * F.col("officers_assigned"), 1).alias(
            "relief_pct"
        ),
    )


def compute_peak_speed_scores(
    violations: DataFrame, congestion: DataFrame, hotspots: DataFrame, k: int = 10
) -> DataFrame:
    """Estimate peak-hour speed before and after enforcement at the top ``k`` hotspots by CII."""
    most_congested = congestion.orderBy(F.desc("cii"), "cluster_id").limit(k)
    peak_hours = hotspots.select("cluster_id", F.col("peak_hour").alias("hour"))
    peaks = peak_hours.join(F.broadcast(most_congested), "cluster_id")
    junction_violations = violations.join(
        F.broadcast(most_congested), "junction_name", "left_semi"
    )
    peak_counts = peaks.join(
        build_hourly_profile(junction_violations), ["junction_name", "hour"], "left"
    )

    violation_count = F.coalesce("violations", F.lit(0))
    obstruction = F.sqrt(F.greatest(violation_count, F.lit(1))) * F.col(
        "junction_multiplier"
    )
    speed_loss = obstruction * KMH_PER_OBSTRUCTION
    speed_before = F.greatest(FREE_FLOW_KMH - speed_loss, F.lit(CRAWL_KMH))
    speed_after = F.greatest(
        FREE_FLOW_KMH - speed_loss * LOSS_AFTER_ENFORCEMENT, speed_before
    )
    return peak_counts.select(
        "cluster_id",
        "junction_name",
        F.col("hour").alias("peak_hour"),
        violation_count.alias("violations_at_peak"),
        round_half_even(speed_before, 1).alias("current_speed_kmh"),
        round_half_even(speed_after, 1).alias("predicted_speed_kmh"),
        round_half_even((speed_after - speed_before) / speed_before * 100, 1).alias(
            "improvement_pct"
        ),
        F.lit(True).alias("is_estimated_metric"),
    )
