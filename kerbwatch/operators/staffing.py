"""Compute hourly officer requirements from forecast violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.functions.numeric import required_officers
from kerbwatch.operators.junctions import filter_to_top_junctions

# Violations one officer handles per hour, and the maximum number of officers per junction.
HOURLY_LOAD_PER_OFFICER = 20
MOST_OFFICERS_AT_JUNCTION = 6

PREDICTION_COLUMNS = schemas.PREDICTIONS.names


def officers_for_hour(violations: Column) -> Column:
    """Return the number of officers a junction requires for an hourly violation count."""
    return required_officers(
        violations, HOURLY_LOAD_PER_OFFICER, MOST_OFFICERS_AT_JUNCTION
    )


def _with_required_officers(predictions: DataFrame) -> DataFrame:
    officers_needed = officers_for_hour(F.col("predicted_violations")).alias(
        "officers_needed"
    )
    return predictions.select(*PREDICTION_COLUMNS, officers_needed)


def deployment_schedule(
    predictions: DataFrame, clean_df: DataFrame, k: int = 5
) -> DataFrame:
    """Return officers required per forecast hour at the ``k`` historically busiest junctions."""
    return _with_required_officers(filter_to_top_junctions(predictions, clean_df, k))


def filter_active_deployments(schedule: DataFrame) -> DataFrame:
    """Return the schedule rows that require at least one officer."""
    return schedule.filter(F.col("officers_needed") > 0)


def build_station_roster(
    predictions: DataFrame, named_hotspots: DataFrame
) -> DataFrame:
    """Aggregate hourly officer requirements by each named hotspot's most frequent station."""
    station_lookup = named_hotspots.select(
        F.col("top_junction").alias("junction_name"),
        F.col("top_police_station").alias("police_station"),
    )
    junction_sort_key = F.struct(-F.col("predicted_violations"), "junction_name")
    return (
        filter_active_deployments(_with_required_officers(predictions))
        .join(station_lookup, "junction_name")
        .groupBy("police_station", "date", "hour")
        .agg(
            F.count("*").alias("staffed_junctions"),
            F.sum("predicted_violations").alias("predicted_violations"),
            F.sum("officers_needed").alias("officers_needed"),
            F.min(junction_sort_key)["junction_name"].alias("lead_junction"),
        )
    )
