"""Queries for station performance, junction profiles and patrol coverage."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import hotspots, junctions, patrols, stations
from kerbwatch.plans import profiling
from kerbwatch.plans.run import Table
from kerbwatch.queries.common import (
    PLACE_COLUMNS,
    SERIES_COLUMNS,
    read_approved_tickets,
    read_clean_tickets,
    open_store,
    prepare_run,
    materialize_clean_tickets,
)

_STATION_COLUMNS = (
    "police_station",
    "created_by_id",
    "junction_name",
    "hour",
    "day_of_week",
    "day_num",
    "unactioned_violation",
    "enforcement_lag_hours",
)


def station_priority(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each police station's metrics, priority score, rank and recommended staffing."""
    return profiling.store_stations(
        prepare_run(spark, data_dir, output_dir, _STATION_COLUMNS)
    )


def enforcement_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quantiles of enforcement lag (hours to close a violation) per station."""
    return stations.compute_lag_quantiles(read_clean_tickets(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of enforcement lag per month across all stations."""
    return stations.estimate_monthly_lag_quantiles(read_clean_tickets(spark, data_dir))


def unactioned_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily backlog of approved but unactioned violations."""
    return stations.compute_unactioned_backlog(read_clean_tickets(spark, data_dir))


def violation_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations by station and offence label, including non-primary labels."""
    return stations.count_labels_by_station(read_clean_tickets(spark, data_dir))


def approx_station_distincts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct officers, junctions and vehicles using only the stored daily sketches."""
    sketches_df = stations.build_daily_sketches(read_clean_tickets(spark, data_dir))
    stored_sketches_df = open_store(spark, output_dir).write(
        "station_day_sketches", sketches_df
    )
    return stations.estimate_distinct_counts(stored_sketches_df)


def top_junction_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the hour-of-day profiles of the ten busiest junctions."""
    profiles_df = junctions.build_top_junction_hourly_profiles(
        read_clean_tickets(spark, data_dir)
    )
    return open_store(spark, output_dir).write(Table.JUNCTION_HOURS, profiles_df)


def junction_vehicle_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's vehicle-weighted severity and obstruction type."""
    return junctions.compute_vehicle_severity(read_approved_tickets(spark, data_dir))


def junction_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak share, severity, regularity and alert threshold per junction, hotspot or not."""
    columns = (*SERIES_COLUMNS, "violation_severity_score")
    return junctions.build_scorecard(
        materialize_clean_tickets(spark, data_dir, columns)
    )


def local_time_peaks(
    spark: SparkSession, data_dir: str, zone: str = "+05:30"
) -> DataFrame:
    """Return each junction's peak times in both the local time zone and UTC."""
    return junctions.local_time_peaks(read_clean_tickets(spark, data_dir), zone)


def patrol_coverage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_gap: datetime.timedelta = patrols.MAX_VISIT_GAP,
) -> DataFrame:
    """Sessionize tickets and return each hotspot's patrol visits and violations per visit."""
    clean_df = materialize_clean_tickets(
        spark, data_dir, (*PLACE_COLUMNS, "created_by_id", "created_datetime")
    )
    members_df = hotspots.find_cluster_members(clean_df)
    hotspots_df = hotspots.detect_hotspots(clean_df, members=members_df)
    visits_df = patrols.sessionize_patrol_visits(
        patrols.assign_tickets_to_hotspots(clean_df, members_df, hotspots_df), max_gap
    )
    stored_visits_df = open_store(spark, output_dir).write("patrol_visits", visits_df)
    return patrols.patrol_coverage(hotspots_df, stored_visits_df)
