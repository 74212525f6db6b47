"""Assign each hotspot an enforcement mode: fixed camera, mobile patrol or monitor only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.text import format_decimal
from kerbwatch.operators import junctions
from kerbwatch.operators.ranking import global_aggregate

# Enforcement mode labels and their reason templates.
CAMERA = "Fixed ANPR Camera / Signage Candidate"
PATROL = "Mobile Patrol Candidate"
MONITOR = "Monitor Only"
REASON_TEMPLATES = {
    CAMERA: (
        "Chronic daily pattern (%s%% days), highly clustered times (std %sh)"
        " — fixed camera more cost-effective than patrol"
    ),
    PATROL: (
        "High congestion impact (CII %s) but variable timing/frequency"
        " — prioritize for mobile patrol routing"
    ),
    MONITOR: (
        "Low/moderate congestion impact (CII %s), low chronicity (%s%% days)"
        " — monitor via analytics"
    ),
}


def _build_mode_struct(mode: str, *format_args: Column) -> Column:
    reason = F.format_string(REASON_TEMPLATES[mode], *format_args)
    return F.struct(
        F.lit(mode).alias("enforcement_mode"), reason.alias("reason_string")
    )


def classify_enforcement_modes(
    clean_tickets: DataFrame,
    congestion: DataFrame,
    chronicity_threshold: float = 0.6,
    hour_std_threshold: float = 4.0,
    patrol_quantile: float = 0.75,
) -> DataFrame:
    """Assign an enforcement mode and a reason to each hotspot.

    A camera is cost-effective where violations recur on most days at similar hours. The remaining
    hotspots get a patrol if their congestion index reaches ``patrol_quantile`` across all hotspots,
    and are otherwise only monitored.
    """
    regularity = junctions.compute_regularity(clean_tickets)
    metrics = congestion.join(regularity, "junction_name", "left").select(
        "cluster_id",
        "junction_name",
        "cii",
        junctions.active_day_ratio(clean_tickets).alias("chronicity"),
        F.coalesce("hour_std", F.lit(0.0)).alias("hour_std"),
    )
    cii = F.col("cii")
    chronicity = F.col("chronicity")
    hour_std = F.col("hour_std")
    is_regular = (chronicity > chronicity_threshold) & (hour_std < hour_std_threshold)
    # The exact percentile buffers only distinct values, and the index has at most 1,001 of them.
    is_severe = cii >= global_aggregate(congestion, F.percentile(cii, patrol_quantile))

    chronicity_text = format_decimal(chronicity * 100, 0)
    cii_text = format_decimal(cii, 1)
    classification = (
        F.when(
            is_regular,
            _build_mode_struct(CAMERA, chronicity_text, format_decimal(hour_std, 1)),
        )
        .when(is_severe, _build_mode_struct(PATROL, cii_text))
        .otherwise(_build_mode_struct(MONITOR, cii_text, chronicity_text))
    )
    return metrics.withColumn("verdict", classification).select(
        *metrics.columns, "verdict.*"
    )


def count_hotspots_by_mode(modes: DataFrame) -> DataFrame:
    """Count hotspots per enforcement mode."""
    return modes.groupBy("enforcement_mode").agg(F.count("*").alias("hotspots"))
