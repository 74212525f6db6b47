"""Tests for indices, relief, alerts, staffing and enforcement modes on synthetic hotspots.

Expected values are calculated by hand.
"""

import datetime

import pytest

from kerbwatch import schemas
from kerbwatch.operators import alerts, congestion, modes, relief, staffing
from tests.support import export_timestamp, make_clean_df, rows, make_df, ticket

_HOTSPOT_DEFAULTS = {
    "top_junction": ("string", "Mill Cross"),
    "junction_name": ("string", "Mill Cross"),
    "violation_count": ("long", 10),
    "risk_score": ("double", 100.0),
    "density_score": ("double", 100.0),
    "junction_multiplier": ("double", 1.8),
    "cii": ("double", 64.3),
    "road_capacity_loss_factor": ("double", 0.9),
    "choke_proximity_score": ("double", 0.5),
    "peak_hour": ("int", 23),
    "peak_day": ("string", "Friday"),
    "top_vehicle_type": ("string", "CAR"),
    "top_violation": ("string", "NO PARKING"),
}
SCORE_COLUMNS = ("junction_name", "density_score")
RELIEF = "cluster_id long, junction_name string, expected_relief_pct double, officers_required int"
THRESHOLDS_SCHEMA = "junction_name string, alert_threshold double"


def make_hotspots(spark, *overrides: dict):
    """Build one hotspot per override, with sequential IDs and the columns of every stage."""
    defaults = {name: value for name, (_, value) in _HOTSPOT_DEFAULTS.items()}
    schema = ", ".join(
        f"{name} {data_type}" for name, (data_type, _) in _HOTSPOT_DEFAULTS.items()
    )
    records = [
        defaults | override | {"cluster_id": n} for n, override in enumerate(overrides)
    ]
    return make_df(spark, records, f"cluster_id long, {schema}")


def forecast(spark, counts: dict[str, list[int]]):
    monday = datetime.date(2025, 1, 13)
    slots = [
        (name, monday, hour, "Monday", count)
        for name, hourly_counts in counts.items()
        for hour, count in enumerate(hourly_counts)
    ]
    return make_df(spark, slots, schemas.PREDICTIONS)


def test_congestion_index_with_and_without_optional_columns(spark):
    tickets = [
        ticket(
            created_datetime=export_timestamp(6, hour),
            violation_type='["WRONG PARKING"]',
            latitude=None,
        )
        for hour in (8, 20, 7, 11, 21)
    ]
    clean_df = make_clean_df(spark, tickets)
    hotspots = make_hotspots(spark, {}, {"top_junction": "\tUNKNOWN "}).drop(
        *SCORE_COLUMNS
    )
    without_road_columns = hotspots.drop(
        "road_capacity_loss_factor", "choke_proximity_score"
    )
    columns = "cluster_id", "vehicle_severity_avg", "cii", "cii_band"

    scores = congestion.congestion_impact(clean_df, hotspots)
    fallback_scores = congestion.congestion_impact(
        clean_df.drop("violation_severity_score"), without_road_columns
    )

    assert rows(scores, *columns) == [(0, 1.2, 64.3, "High"), (1, 1.2, 55.9, "High")]
    assert rows(fallback_scores, *columns) == [
        (0, 1.4, 49.2, "High"),
        (1, 1.2, 40.4, "High"),
    ]


def test_mean_severity_rounds_half_to_even(spark):
    # The mean (7 x 1.0 + 1.2) / 8 is 1.025, which a double cannot represent exactly.
    clean_df = make_clean_df(
        spark, [*[ticket()] * 7, ticket(violation_type='"WRONG PARKING"')]
    )

    scores = congestion.congestion_impact(
        clean_df, make_hotspots(spark, {}).drop(*SCORE_COLUMNS)
    )

    assert scores.first().vehicle_severity_avg == 1.02


def test_relief_scales_with_log_volume(spark):
    hotspots = make_hotspots(spark, {"violation_count": 9}, {"violation_count": 99})

    scores = relief.compute_relief_scores(hotspots)

    assert rows(scores, "rank", "cluster_id", "expected_relief_pct") == [
        (1, 1, 45),
        (2, 0, 22.5),
    ]


def test_allocation_prioritizes_highest_relief_per_officer(spark):
    scores = [
        (0, "large", 45.0, 9),
        (1, "cheap", 12.0, 1),
        (2, "pair", 20.0, 2),
        (3, "poor", 1.0, 1),
    ]

    allocation = relief.allocate_officers(make_df(spark, scores, RELIEF), officers=5)

    assert rows(
        allocation, "rank", "junction_name", "officers_assigned", "relief_pct"
    ) == [
        (1, "cheap", 1, 12.0),
        (2, "pair", 2, 20.0),
        (3, "large", 2, 10.0),
    ]


def test_peak_speeds_across_congestion_levels(spark):
    ticket_counts = {"empty": 0, "busy": 100, "jammed": 10_000}
    tickets = [
        ticket(junction_name=name)
        for name, count in ticket_counts.items()
        for _ in range(count)
    ]
    hotspots = make_hotspots(
        spark, *[{"junction_name": name, "peak_hour": 12} for name in ticket_counts]
    )

    speeds = relief.compute_peak_speed_scores(
        make_clean_df(spark, tickets), hotspots.drop("peak_hour"), hotspots
    )

    assert rows(speeds, *speeds.columns[3:7]) == [
        (0, 33.6, 34.6, 3.2),
        (100, 20.6, 31.4, 52.4),
        (10_000, 5.0, 5.0, 0.0),
    ]


def test_alerts_fire_only_strictly_above_threshold(spark):
    predictions = forecast(
        spark, {"a": [10, 50, 51, 101, 10_001], "no history": [0, 1]}
    )

    alerts_df = alerts.forecast_alerts(
        predictions, make_df(spark, [("a", 10.0)], THRESHOLDS_SCHEMA)
    )

    columns = "predicted_violations", "recommended_officers", "severity", "is_fallback"
    assert rows(alerts_df, *columns) == [
        (1, 1, "Watch", False),
        (50, 3, "Watch", False),
        (51, 3, "Warning", False),
        (101, 6, "Critical", False),
        (10_001, 6, None, False),
    ]


def test_alerts_fall_back_to_top_ten_predictions_when_none_fire(spark):
    predictions = forecast(spark, {"a": [5] * 11 + [7]})

    alerts_df = alerts.forecast_alerts(
        predictions, make_df(spark, [("a", 7.0)], THRESHOLDS_SCHEMA)
    )

    assert rows(alerts_df, "hour", "is_fallback") == [
        (hour, True) for hour in [*range(9), 11]
    ]


def test_schedule_covers_top_junctions_by_historical_volume(spark):
    clean_df = make_clean_df(spark, [ticket(junction_name=name) for name in "aabbc"])
    predictions = forecast(spark, {"a": [0, 1, 20, 21, 500], "b": [900], "c": [900]})

    schedule = staffing.deployment_schedule(predictions, clean_df, k=1)

    assert rows(schedule, "officers_needed") == [(0,), (1,), (1,), (2,), (6,)]
    assert staffing.filter_active_deployments(schedule).count() == 4


def test_camera_mode_requires_high_chronicity_and_low_hour_stddev(spark):
    hours_by_junction = {
        "regular": [8, 9, 10, 11],
        "three days in five": [8, 9, 10],
        "spread of exactly four": [4, 4, 8, 12, 12],
    }
    tickets = [
        ticket(junction_name=name, created_datetime=export_timestamp(day, hour))
        for name, hours in hours_by_junction.items()
        for day, hour in enumerate(hours, start=1)
    ]
    junction_scores = zip(
        [*hours_by_junction, "Cluster near North"],
        (10.0, 20.0, 30.0, 40.0),
        strict=True,
    )
    hotspots = make_hotspots(
        spark, *[{"junction_name": name, "cii": cii} for name, cii in junction_scores]
    )

    classified = modes.classify_enforcement_modes(
        make_clean_df(spark, tickets), hotspots
    )

    _, actual_modes, reasons = zip(
        *rows(classified, "cii", "enforcement_mode", "reason_string"), strict=True
    )
    assert actual_modes == (modes.CAMERA, modes.MONITOR, modes.MONITOR, modes.PATROL)
    assert "(80% days), highly clustered times (std 1.3h)" in reasons[0]
    assert "(CII 20.0), low chronicity (60% days)" in reasons[1]
    assert "(CII 40.0)" in reasons[3]
