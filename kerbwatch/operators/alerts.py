"""Alerts with severity levels for hours in which a junction exceeds its threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import band
from kerbwatch.functions.times import day_name
from kerbwatch.operators.forecast.panel import SLOT_KEYS, latest_date
from kerbwatch.operators.junctions import compute_alert_thresholds, build_hourly_profile
from kerbwatch.operators.ranking import global_aggregate
from kerbwatch.operators.staffing import PREDICTION_COLUMNS, officers_for_hour
from kerbwatch.sources.scratch import materialize

# Bin edges in violations per hour: the count with no severity, then each level's upper bound.
SEVERITY_EDGES = (0, 50, 100, 10_000)
SEVERITY_NAMES = ("Watch", "Warning", "Critical")


def historical_thresholds(clean_df: DataFrame) -> DataFrame:
    """Compute each junction's threshold as the median of its violation totals by hour of day.

    The totals cover the full history, so the threshold rises as history grows and only extreme
    forecasts exceed it. For a threshold on the scale of a single hour, call
    ``compute_alert_thresholds`` on the hourly panel.
    """
    return compute_alert_thresholds(build_hourly_profile(clean_df))


def alert_sort_order() -> list[Column]:
    """Return the sort order for forecast alerts, largest prediction first."""
    return [
        F.desc("predicted_violations"),
        F.asc("junction_name"),
        F.asc("date"),
        F.asc("hour"),
    ]


def _join_thresholds(slots: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined = slots.join(thresholds, "junction_name", "left")
    return joined.fillna({"alert_threshold": 0.0})


def _alert_response_columns(violations: Column) -> dict[str, Column]:
    return {
        "recommended_officers": officers_for_hour(violations),
        "severity": band(violations, SEVERITY_EDGES, SEVERITY_NAMES),
    }


def forecast_alerts(
    predictions: DataFrame, thresholds: DataFrame, fallback_limit: int = 10
) -> DataFrame:
    """Return the forecast hours that exceed their junction's ``alert_threshold`` (0 if missing).

    If there are none, return the top ``fallback_limit`` predictions with ``is_fallback`` set.
    """
    predicted = F.col("predicted_violations")
    slots = _join_thresholds(predictions.select(PREDICTION_COLUMNS), thresholds)
    slots = materialize(slots, "forecast-slots")
    alerts = slots.filter(predicted > F.col("alert_threshold"))
    is_fallback = alerts.isEmpty()
    if is_fallback:
        alerts = slots.orderBy(*alert_sort_order()).limit(fallback_limit)
    return alerts.withColumns(
        {**_alert_response_columns(predicted), "is_fallback": F.lit(is_fallback)}
    )


def forecast_high_volume_hours(
    panel: DataFrame, quantile: float = 0.9, min_share: float = 0.3
) -> DataFrame:
    """Forecast each junction's high-volume hours for the week after a materialised panel ends.

    All statistics include hours with no violations. The ``alert_threshold`` is a quantile of the
    junction's historical hourly counts. Each hour is evaluated on the same hour of the week in
    past weeks: its mean (``expected_violations``) must exceed the threshold, and its count must
    have exceeded the threshold at least twice and in at least ``min_share`` of the weeks. A one-off
    enforcement drive therefore raises no alert, and a quiet week has no alerts at all.
    """
    count, days = F.col("violations"), F.col("days")
    history_days = global_aggregate(panel, F.datediff(F.max("date"), F.min("date")) + 1)
    panel = panel.withColumns({"days": history_days, "last_date": latest_date(panel)})
    empty_hours = panel.groupBy("junction_name").agg(
        F.lit(0), F.max(days) * 24 - F.count("*")
    )
    weighted_counts = panel.select(
        "junction_name", count, F.lit(1).alias("hours")
    ).union(empty_hours)
    threshold = F.percentile(count, quantile, F.col("hours")).alias("alert_threshold")
    thresholds = weighted_counts.groupBy("junction_name").agg(threshold)

    days_back = F.datediff("last_date", "date") % 7
    forecast_cols = {
        "date": F.date_add("last_date", 7 - days_back),
        "weeks": F.ceil((days - days_back) / 7),
    }
    expected = F.col("expected_violations")
    share = F.col("pass_share")
    return (
        panel.join(thresholds, "junction_name")
        .withColumns(forecast_cols)
        .groupBy(*SLOT_KEYS, "alert_threshold", "weeks")
        .agg(
            (F.sum(count) / F.col("weeks")).alias("expected_violations"),
            F.count_if(count > F.col("alert_threshold")).alias("passes"),
        )
        .withColumn("pass_share", F.col("passes") / F.col("weeks"))
        .filter(
            (expected > F.col("alert_threshold"))
            & (F.col("passes") > 1)
            & (share >= min_share)
        )
        .withColumn("day_name", day_name(F.col("date")))
        .select(*SLOT_KEYS, "day_name", expected, "alert_threshold", share)
        .withColumns(_alert_response_columns(expected))
    )


def surge_alerts(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the observed hours whose ``violations`` exceed the junction's ``alert_threshold``."""
    observed = F.col("violations")
    slots = _join_thresholds(
        counts.select("junction_name", "date", "hour", observed), thresholds
    )
    return slots.filter(observed > F.col("alert_threshold")).withColumns(
        _alert_response_columns(observed)
    )
