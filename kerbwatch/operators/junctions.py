"""Per-junction metrics for violation timing, severity and regularity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions import times
from kerbwatch.functions.numeric import (
    mean_of_tenths,
    percent_of_max,
    sample_std,
    fraction_of_max,
    to_tenths,
    category_weight,
)
from kerbwatch.functions.text import strip
from kerbwatch.operators.profiles import profile_groups
from kerbwatch.operators.ranking import get_most_frequent_values, global_aggregate

# Traffic obstruction weight per vehicle type, and the default for unlisted types.
VEHICLE_SEVERITY = {
    "MAXI-CAB": 1.8,
    "CAR": 1.4,
    "PASSENGER AUTO": 1.3,
    "MOTOR CYCLE": 1.0,
    "SCOOTER": 1.0,
}
OTHER_VEHICLE_SEVERITY = 1.2

# Placeholder names for mid-block locations, and the multipliers for blocking a lane or a turn.
MID_BLOCK_NAMES = ("no junction", "unknown", "")
MID_BLOCK_MULTIPLIER = 1.0
JUNCTION_MULTIPLIER = 1.8

_DAYS_PER_MASK = 64


def _is_mid_block(junction_name: Column) -> Column:
    return F.lower(strip(junction_name)).isin(*MID_BLOCK_NAMES)


def junction_multiplier(junction_name: Column) -> Column:
    """Return the obstruction multiplier, higher at junctions because turns are also blocked."""
    return F.when(_is_mid_block(junction_name), MID_BLOCK_MULTIPLIER).otherwise(
        JUNCTION_MULTIPLIER
    )


def obstruction_type(junction_name: Column) -> Column:
    """Classify how a vehicle parked at this location obstructs traffic."""
    mid_block_case = F.when(_is_mid_block(junction_name), "Lane-Capacity-Reduction")
    return mid_block_case.otherwise("Turning-Movement-Block")


def _filter_non_null_junctions(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("junction_name").isNotNull())


def filter_to_top_junctions(df: DataFrame, tickets: DataFrame, k: int) -> DataFrame:
    """Filter ``df`` to the ``k`` most frequent junction names in ``tickets``."""
    top_junctions = get_most_frequent_values(tickets, "junction_name", k).select(
        "junction_name"
    )
    return df.join(F.broadcast(top_junctions), "junction_name", "left_semi")


def build_hourly_profile(clean_tickets: DataFrame) -> DataFrame:
    """Count violations per junction and hour of day across all dates, omitting zero-count hours."""
    valid_tickets = clean_tickets.dropna(subset=["junction_name", "hour"])
    return valid_tickets.groupBy("junction_name", "hour").agg(
        F.count("*").alias("violations")
    )


def build_top_junction_hourly_profiles(
    clean_tickets: DataFrame, k: int = 10
) -> DataFrame:
    """Apply :func:`build_hourly_profile` to the top ``k`` junctions by ticket count."""
    return build_hourly_profile(
        filter_to_top_junctions(clean_tickets, clean_tickets, k)
    )


def compute_alert_thresholds(
    hourly_counts: DataFrame, quantile: float = 0.5
) -> DataFrame:
    """Compute each junction's ``alert_threshold`` as an interpolated quantile of ``violations``.

    The input is already aggregated by hour, so group size is bounded by the number of hours.
    """
    threshold = F.percentile("violations", quantile).alias("alert_threshold")
    return hourly_counts.groupBy("junction_name").agg(threshold)


def _mean_weight(weight: Column) -> Column:
    return mean_of_tenths(F.sum(to_tenths(weight)), F.count("*"))


def _vehicle_weight() -> Column:
    return category_weight(
        F.col("vehicle_type"), VEHICLE_SEVERITY, OTHER_VEHICLE_SEVERITY
    )


def _count_peak_rows(hour_col: str = "hour") -> Column:
    return F.count_if(times.is_peak(F.col(hour_col)))


def peak_severity_aggregates(tickets: DataFrame) -> list[Column]:
    """Return aggregates for a location's peak-hour ticket percentage and mean severity.

    Severity uses the offence-based score, falling back to vehicle weights if that column is absent.
    """
    has_score = "violation_severity_score" in tickets.columns
    severity = F.col("violation_severity_score") if has_score else _vehicle_weight()
    return [
        percent_of_max(_count_peak_rows(), F.count("*")).alias(
            "peak_hour_concentration"
        ),
        _mean_weight(severity).alias("vehicle_severity_avg"),
    ]


def regularity_aggregates() -> list[Column]:
    """Return aggregates for the active day count and the standard deviation of ticket hours."""
    hour = F.col("hour")
    return [
        F.countDistinct("date").alias("active_days"),
        sample_std(F.count(hour), F.sum(hour), F.sum(hour * hour)).alias("hour_std"),
    ]


def compute_regularity(tickets: DataFrame) -> DataFrame:
    """Compute the :func:`regularity_aggregates` metrics for each junction.

    Dates are encoded as bitmasks so that one row covers many days, reducing shuffle size.
    """
    epoch_day = F.unix_date("date")
    hour = F.col("hour")
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(epoch_day, F.lit(_DAYS_PER_MASK))
    )
    hour_aggregates = {
        "timed": F.count(hour),
        "hours": F.sum(hour),
        "squares": F.sum(hour * hour),
    }
    date_buckets = tickets.groupBy(
        "junction_name", F.floor(epoch_day / _DAYS_PER_MASK)
    ).agg(
        F.bit_or(day_bit).alias("days"),
        *[expr.alias(name) for name, expr in hour_aggregates.items()],
    )
    return date_buckets.groupBy("junction_name").agg(
        F.coalesce(F.sum(F.bit_count("days")), F.lit(0)).alias("active_days"),
        sample_std(*map(F.sum, hour_aggregates)).alias("hour_std"),
    )


def active_day_ratio(clean_tickets: DataFrame) -> Column:
    """Return a location's ``active_days`` as a fraction of the distinct dates in the dataset."""
    return fraction_of_max(
        F.col("active_days"), global_aggregate(clean_tickets, F.countDistinct("date"))
    )


def compute_vehicle_severity(tickets: DataFrame) -> DataFrame:
    """Compute the mean vehicle severity, multiplier and obstruction type for each junction."""
    junction_name = F.col("junction_name")
    return (
        _filter_non_null_junctions(tickets)
        .groupBy(junction_name)
        .agg(
            F.count("*").alias("violations"),
            _mean_weight(_vehicle_weight()).alias("vehicle_severity_avg"),
            junction_multiplier(junction_name).alias("junction_multiplier"),
            obstruction_type(junction_name).alias("segmentation_type"),
        )
    )


def build_scorecard(clean_tickets: DataFrame) -> DataFrame:
    """Return each junction's unrounded peak percentage, severity, regularity and alert threshold."""
    row_count = F.count("*")
    metrics = (
        _filter_non_null_junctions(clean_tickets)
        .groupBy("junction_name")
        .agg(
            row_count.alias("violations"),
            (_count_peak_rows() / row_count * 100).alias("peak_pct"),
            (
                F.sum(to_tenths(F.col("violation_severity_score"))) / 10 / row_count
            ).alias("severity_avg"),
            *regularity_aggregates(),
        )
    )
    return metrics.join(
        compute_alert_thresholds(build_hourly_profile(clean_tickets)),
        "junction_name",
        "left",
    ).select(
        "junction_name",
        "violations",
        "peak_pct",
        "severity_avg",
        "active_days",
        active_day_ratio(clean_tickets).alias("chronicity"),
        "hour_std",
        F.coalesce("alert_threshold", F.lit(0.0)).alias("alert_threshold"),
    )


def local_time_peaks(clean_tickets: DataFrame, timezone: str) -> DataFrame:
    """Compute each junction's busiest hour and peak-hour percentage in both ``timezone`` and UTC."""
    created_at = F.col("created_datetime")
    ticket_times = clean_tickets.dropna(
        subset=["junction_name", "created_datetime"]
    ).select(
        "junction_name",
        times.local_hour(created_at).alias("utc_hour"),
        times.local_hour(created_at, timezone).alias("local_hour"),
        times.day_name(times.local_date(created_at, timezone)).alias("local_day"),
    )
    modes = {
        "utc_peak_hour": "utc_hour",
        "local_peak_hour": "local_hour",
        "local_peak_day": "local_day",
    }
    totals = {
        "violations": F.count("*"),
        "utc": _count_peak_rows("utc_hour"),
        "local": _count_peak_rows("local_hour"),
    }
    peak_percentages = [
        (F.col(prefix) / F.col("violations") * 100).alias(f"{prefix}_peak_pct")
        for prefix in ("utc", "local")
    ]
    profiles = profile_groups(ticket_times, ["junction_name"], totals, modes)
    return profiles.select("junction_name", "violations", *modes, *peak_percentages)
