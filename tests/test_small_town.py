"""End-to-end query tests on a synthetic dataset small enough to verify by hand.

Junctions A and B are 334 m apart, and one cluster is far from both. 6 January 2025 is a Monday.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from kerbwatch import schemas
from kerbwatch.queries.catalog import QUERIES
from tests.support import export_timestamp, make_raw_df, rows, make_df, ticket

TWO_OFFENCES = {
    "violation_type": '["wrong parking ", "NO PARKING"]',
    "vehicle_type": "MAXI-CAB",
}
AT_JUNCTION_B = {"junction_name": "B", "latitude": -17.003, "vehicle_type": "SCOOTER"}
FAR_AWAY = {
    "junction_name": "No Junction",
    "latitude": -18.0,
    "police_station": "South",
}
TICKETS = [
    *[ticket(junction_name="A", created_datetime=export_timestamp(6, 9))] * 10,
    *[
        ticket(
            junction_name="A", created_datetime=export_timestamp(7, 13), **TWO_OFFENCES
        )
    ]
    * 30,
    *[ticket(junction_name="A", created_datetime=export_timestamp(13, 9))] * 20,
    *[ticket(created_datetime="2024-12-30 12:00:00+00", **AT_JUNCTION_B)] * 10,
    *[ticket(created_datetime=export_timestamp(6, 12), **AT_JUNCTION_B)] * 14,
    *[ticket(created_datetime=export_timestamp(13, 18), vehicle_type="car", **FAR_AWAY)]
    * 12,
]

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    # A's mean counts are 20 overall, 15 at 09:00 and on Mondays, and 30 at 13:00 and on Tuesdays.
    "seasonal_forecast": (
        "junction_name = 'A' AND hour IN (0, 9, 13) AND day(date) IN (14, 20)",
        "day_name hour predicted_violations",
        [
            *[("Monday", 0, 15), ("Monday", 9, 11), ("Monday", 13, 22)],
            *[("Tuesday", 0, 30), ("Tuesday", 9, 22), ("Tuesday", 13, 45)],
        ],
    ),
    "seasonal_backtest": (
        "method = 'seasonal'",
        "fold first_date test_rows mae r2",
        [(1, date(2025, 1, 7), 2, 15, -9), (2, date(2024, 12, 31), 1, 4, None)],
    ),
    "station_staffing_week": (
        "day(date) = 14 AND hour = 13 OR day(date) = 20 AND hour = 9",
        "police_station hour staffed_junctions predicted_violations officers_needed lead_junction",
        [("North", 9, 2, 23, 2, "B"), ("North", 13, 2, 57, 4, "A")],
    ),
    "cluster_member_scores": (
        "true",
        "cluster_id peak_hour_concentration vehicle_severity_avg chronicity cii member_cii",
        [(2, 100, 1, 0.25, 5 + 5.4 + 2.4 + 18, 5 + 3 + 15 + 2 + 18)],
    ),
    "hotspot_zones": (
        "true",
        "cluster_id zone_id zone_hotspots zone_violations",
        [(0, 0, 2, 84), (1, 0, 2, 84), (2, 2, 1, 12)],
    ),
    "monthly_hotspot_ranks": (
        "month(month_start) = 1",
        "junction_name violation_count risk_score rank previous_count previous_rank",
        [("A", 60, 100, 1, None, None), ("B", 14, 23.3, 2, 10, 1)],
    ),
    "hotspot_markers": (
        "true",
        "rank risk_score tier radius",
        [(1, 100, "red", 25), (2, 40, "orange", 14.8), (3, 20, "yellow", 11.4)],
    ),
    "road_class_breakdown": (
        "true",
        "geo_matched road_class nearby_poi_type violations peak_violations severity_avg",
        [
            (False, "local", "none", 36, 12, 1),
            (True, "arterial", "metro_station", 60, 30, 1.6),
        ],
    ),
    "violation_label_mix": (
        "police_station = 'North'",
        "label violations as_primary with_others station_pct",
        [("NO PARKING", 84, 54, 30, 100), ("WRONG PARKING", 30, 30, 30, 30 / 84 * 100)],
    ),
    "junction_scorecard": (
        "junction_name IN ('A', 'B')",
        "junction_name peak_pct severity_avg active_days chronicity hour_std alert_threshold",
        [("A", 50, 1.6, 3, 0.75, (240 / 59) ** 0.5, 30), ("B", 0, 1, 2, 0.5, 0, 24)],
    ),
    "junction_vehicle_severity": (
        "true",
        "junction_name vehicle_severity_avg junction_multiplier",
        [("A", 1.6, 1.8), ("B", 1, 1.8), ("No Junction", 1.2, 1)],
    ),
    "local_time_peaks": (
        "junction_name IN ('A', 'B')",
        "utc_peak_hour local_peak_hour local_peak_day utc_peak_pct local_peak_pct",
        [(9, 14, "Monday", 50, 50), (12, 17, "Monday", 0, 100)],
    ),
    "top_junction_hours": (
        "true",
        "junction_name hour violations",
        [("A", 9, 30), ("A", 13, 30), ("B", 12, 24), ("No Junction", 18, 12)],
    ),
    "volume_vs_impact": (
        "true",
        "volume_rank cluster_id cii cii_band",
        [(1, 0, 62.1, "High"), (2, 1, 35.4, "Medium"), (3, 2, 30.8, "Medium")],
    ),
    # Up to 6 January no forecast exceeds its threshold, so alerts fall back to B's first ten hours.
    "alert_outcomes": (
        "true",
        "junction_name alert_threshold alerts hits misses idle_officer_hours violations",
        [("A", 10, 0, 0, 2, 0, 50), ("B", 24, 10, 0, 0, 10, 0)],
    ),
    "ranking_backtest": (
        "true",
        "junction_name rank volume_rank held_out_violations covered_pct",
        [("A", 2, 2, 50, 50 / 62 * 100), ("B", 1, 1, 0, 0)],
    ),
    "patrol_coverage": (
        "true",
        "cluster_id visits officers violations_per_visit patrol_hours median_revisit_hours",
        [(0, 3, 1, 20, 0, 84), (1, 2, 1, 12, 0, 168), (2, 1, 1, 12, 0, None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Collect the rows under test concurrently, since a single query leaves most cores idle."""
    input_dir = tmp_path_factory.mktemp("town")
    cache_df = make_df(
        spark, [("-17.0_66.0", "arterial", "metro_station", 9.0)], schemas.GEO_CACHE
    )
    cache_df.write.parquet(str(input_dir / "geo_cache.parquet"))
    make_raw_df(spark, TICKETS).coalesce(1).write.parquet(
        str(input_dir / "violations.parquet")
    )

    def run_query(name: str) -> list[tuple]:
        condition, columns, _ = EXPECTED[name]
        return rows(
            QUERIES[name](spark, str(input_dir)).filter(condition), *columns.split()
        )

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in EXPECTED}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == [pytest.approx(row) for row in EXPECTED[name][2]]
