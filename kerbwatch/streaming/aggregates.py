"""Streaming aggregations over tickets. Each produces the same rows on a batch DataFrame.

Tickets can arrive weeks late and must still update their event-time window, so state is never
evicted by default. State is only a few numbers per key, and RocksDB stores it off-heap. If a feed
has bounded lateness, pass ``max_lateness`` to set a watermark and evict older windows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.geo import has_valid_coordinates, grid_cell_index
from kerbwatch.functions.numeric import split_for_stable_sum, to_tenths
from kerbwatch.functions.times import local_date, parse_timestamp
from kerbwatch.operators import hotspots
from kerbwatch.operators.cleaning import filter_named_junctions, is_approved
from kerbwatch.operators.updates import latest_version_aggregate
from kerbwatch.partitioning import deduplicate_within_batches

WEEKLY_HEAT_CELLS_PER_DEGREE = 100


def _assign_windows(
    clean_df: DataFrame, duration: str, slide: str, max_lateness: str | None
) -> DataFrame:
    """Return one row per timestamped ticket and matching ``window``, aligned to UTC midnight."""
    events_df = (
        clean_df.withWatermark("created_datetime", max_lateness)
        if max_lateness
        else clean_df
    )
    return events_df.withColumn("window", F.window("created_datetime", duration, slide))


def _window_date() -> Column:
    return local_date(F.col("window.start"))


def hourly_counts(clean_df: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Aggregate violation count, unactioned count and total severity per junction and hour."""
    severity_sum = F.sum(to_tenths(F.col("violation_severity_score"))) / 10
    return (
        _assign_windows(
            clean_df.dropna(subset="junction_name"), "1 hour", "1 hour", max_lateness
        )
        .groupBy("junction_name", "window")
        .agg(
            F.col("window.start").alias("hour_start"),
            F.count("*").alias("violations"),
            F.count_if("unactioned_violation").alias("unactioned"),
            severity_sum.alias("severity_sum"),
        )
        .drop("window")
    )


def weekly_heat(clean_df: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Count violations with valid coordinates per grid cell in seven-day windows sliding daily."""
    return (
        _assign_windows(
            clean_df.filter(has_valid_coordinates()), "7 days", "1 day", max_lateness
        )
        .groupBy(
            "window",
            grid_cell_index(F.col("latitude"), WEEKLY_HEAT_CELLS_PER_DEGREE).alias(
                "lat_cell"
            ),
            grid_cell_index(F.col("longitude"), WEEKLY_HEAT_CELLS_PER_DEGREE).alias(
                "lon_cell"
            ),
        )
        .agg(F.count("*").alias("violations"))
        .select(
            _window_date().alias("window_start"), "lat_cell", "lon_cell", "violations"
        )
    )


def station_load(clean_df: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Aggregate violation count, exact distinct officer count and mean lag per station and day.

    Streaming does not support distinct counts, and a daily set of officers could grow large.
    Instead, tickets are deduplicated to one row per station, day and officer, and those rows are
    counted. Each task deduplicates locally before the stateful deduplication.
    """
    clean_df = clean_df.dropna(subset="police_station")
    group_keys = ["police_station", "window"]
    officer_keys = ["police_station", "created_by_id"]
    created_at = F.col("created_datetime")
    dated_df = clean_df.select(
        *officer_keys, created_at, local_date(created_at).alias("on")
    )
    officers_df = deduplicate_within_batches(
        dated_df.dropna(subset="created_by_id"), [*officer_keys, "on"]
    )
    tickets_df, officers_df = (
        _assign_windows(df, "1 day", "1 day", max_lateness)
        for df in (clean_df, officers_df)
    )
    distinct_officers_df = officers_df.select(
        *group_keys, "created_by_id"
    ).dropDuplicates()
    facts_df = tickets_df.select(
        *group_keys, "unactioned_violation", "enforcement_lag_hours"
    )

    lag = F.col("enforcement_lag_hours")
    violation_count = F.count("unactioned_violation")
    officer_count = F.count("created_by_id")
    return (
        facts_df.unionByName(distinct_officers_df, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            _window_date().alias("date"),
            violation_count.alias("violations"),
            F.count_if("unactioned_violation").alias("unactioned"),
            officer_count.alias("officers"),
            F.try_divide(violation_count, officer_count).alias(
                "violations_per_officer"
            ),
            F.try_divide(
                sum(map(F.sum, split_for_stable_sum(lag))), F.count(lag)
            ).alias("avg_lag_hours"),
        )
        .drop("window")
    )


def junction_totals(
    clean_df: DataFrame, config: hotspots.HotspotRules = hotspots.DEFAULT_HOTSPOT_CONFIG
) -> DataFrame:
    """Aggregate count, centroid and peak hour for named junctions that qualify as hotspots."""
    counts_by_hour = F.array(*[F.count_if(F.col("hour") == hour) for hour in range(24)])
    agg_exprs = hotspots.coordinate_sum_aggregates() | {"per_hour": counts_by_hour}
    earliest_peak_hour = (
        F.array_position("per_hour", F.array_max("per_hour")).cast("int") - 1
    )
    return (
        filter_named_junctions(clean_df)
        .groupBy(F.col("junction_name").alias("top_junction"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .filter(F.col("violation_count") >= config.min_violations)
        .withColumns({**hotspots.mean_coordinates(), "peak_hour": earliest_peak_hour})
        .select(
            "top_junction",
            "violation_count",
            "centroid_lat",
            "centroid_lon",
            "peak_hour",
        )
    )


def violation_states(updates_df: DataFrame) -> DataFrame:
    """Return the latest version of each updated ticket and its distinct version count."""
    status_columns = ["validation_status", "junction_name", "closed_date"]
    actioned_at = F.col("action_taken_timestamp")
    versions_df = updates_df.dropna(subset="id").select(
        "update_id", "exported_at", "id", *status_columns
    )
    return (
        deduplicate_within_batches(versions_df, ["update_id"])
        .dropDuplicates(["update_id"])
        .groupBy("id")
        .agg(
            latest_version_aggregate(*status_columns).alias("newest"),
            F.count("*").alias("versions"),
        )
        .select("id", "newest.*", "versions")
        .withColumn("action_taken_timestamp", parse_timestamp(F.col("closed_date")))
        .select(
            "id",
            "update_id",
            "exported_at",
            "validation_status",
            "junction_name",
            actioned_at,
            (is_approved() & actioned_at.isNull()).alias("unactioned_violation"),
            "versions",
        )
    )
