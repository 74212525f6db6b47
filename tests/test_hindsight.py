"""Tests for backtests and patrol visit sessionization.

Backtests are compared with SQL run on pre-holdout tickets only. Visits use synthetic tickets.
"""

import datetime
from importlib.resources import files

import numpy as np
import pytest

from kerbwatch.operators import patrols, ranking
from kerbwatch.queries import decisions, sql
from tests.support import distances_m, make_timestamp, rows, make_df


def query_without_last_week(duck, name: str):
    """Run the named SQL query with the last week's tickets excluded."""
    clean_sql = (files(sql) / "clean_violations.sql").read_text(encoding="utf-8")
    history_sql = f"FROM (\n{clean_sql}) QUALIFY date <= max(date) OVER () - 7"
    return (
        duck.sql(sql.build_statement(name).replace(clean_sql, history_sql))
        .to_arrow_table()
        .to_pandas()
    )


@pytest.fixture(scope="module")
def last_week(duck):
    holdout_sql = f"FROM ({sql.build_statement('clean_violations')}) QUALIFY date > max(date) OVER () - 7"
    query = (
        f"SELECT junction_name, date, hour, latitude, longitude FROM ({holdout_sql})"
    )
    return duck.sql(query).to_arrow_table().to_pandas()


def test_alert_outcomes_match_replay_of_historical_alerts(
    spark, duck, data_dir, last_week
):
    slot_keys = ["junction_name", "date", "hour"]
    alerts_df = query_without_last_week(duck, "seasonal_alerts")[
        [*slot_keys, "recommended_officers"]
    ]
    slots = (
        query_without_last_week(duck, "seasonal_forecast")
        .merge(
            query_without_last_week(duck, "junction_scorecard")[
                ["junction_name", "alert_threshold"]
            ]
        )
        .merge(alerts_df, how="left")
        .merge(
            last_week.groupby(slot_keys).size().rename("actual").reset_index(),
            how="left",
        )
        .fillna(0)
    )
    is_alerted = slots.recommended_officers > 0
    is_surge = slots.actual > slots.alert_threshold
    expected = {
        "alerts": is_alerted,
        "hits": is_alerted & is_surge,
        "misses": ~is_alerted & is_surge,
        "empty_alerts": is_alerted & (slots.actual == 0),
        "officer_hours": slots.recommended_officers,
        "idle_officer_hours": slots.recommended_officers * (slots.actual == 0),
        "violations": slots.actual,
        "alerted_violations": slots.actual * is_alerted,
    }

    actual = (
        decisions.alert_outcomes(spark, data_dir).toPandas().set_index("junction_name")
    )

    for metric, slot_values in expected.items():
        assert (
            actual[metric].to_dict()
            == slot_values.groupby(slots.junction_name).sum().to_dict()
        )


def test_ranking_backtest_matches_brute_force_core_point_search(
    spark, duck, data_dir, last_week
):
    expected = (
        query_without_last_week(duck, "seasonal_priority_index")
        .set_index("cluster_id")
        .sort_index()
    )
    profiles = query_without_last_week(duck, "hotspot_profiles").sort_values(
        "cluster_id"
    )
    place_keys = [
        place["name"] if place["cluster_no"] < 0 else place["cluster_no"]
        for place in profiles.place
    ]
    ids = {key: cluster_id for cluster_id, key in enumerate(place_keys)}
    core_points = query_without_last_week(duck, "cluster_unnamed_points").query(
        "role == 'core'"
    )
    geolocated = last_week[
        (last_week.latitude.abs() <= 90) & (last_week.longitude.abs() <= 180)
    ]
    unnamed = geolocated[geolocated.junction_name == "No Junction"]
    coord_columns = ["latitude", "longitude"]
    within_radius = (
        distances_m(
            unnamed[coord_columns].to_numpy(), core_points[coord_columns].to_numpy()
        )
        <= 500
    )
    unnamed_ids = np.where(
        within_radius, core_points.cluster_no.map(ids).fillna(len(ids)), len(ids)
    ).min(axis=1)
    assigned_ids = np.append(
        unnamed_ids, geolocated.junction_name.map(ids).dropna()
    ).astype(int)
    counts = np.bincount(assigned_ids, minlength=len(ids) + 1)[:-1]

    actual = (
        decisions.ranking_backtest(spark, data_dir).toPandas().sort_values("cluster_id")
    )

    assert actual.held_out_violations.tolist() == counts.tolist()
    assert (
        actual[["rank", "epi"]].values.tolist()
        == expected[["rank", "epi"]].values.tolist()
    )
    by_volume = np.argsort(-profiles.violation_count.to_numpy(), kind="stable")
    by_priority = np.argsort(expected["rank"].to_numpy())
    sort_orders = {"covered_pct": by_priority, "volume_covered_pct": by_volume}
    for column, order in sort_orders.items():
        expected_coverage = counts[order].cumsum() / len(geolocated) * 100
        np.testing.assert_allclose(actual[column].to_numpy()[order], expected_coverage)


def test_running_total_accumulates_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_RANKS_PER_BLOCK", 3)
    numbers = spark.range(1, 11).selectExpr("id", "id AS value")

    totals = rows(ranking.with_running_total(numbers, "id", "value", "total"), "total")

    assert totals == [(n * (n + 1) // 2,) for n in range(1, 11)]


def test_visits_split_per_officer_and_hotspot_only_when_gap_is_exceeded(spark):
    minutes_by_key = {
        (0, "A"): [0, 0, 10, 20, 31, 41],
        (1, "A"): [5],
        (0, "B"): [25],
        (0, None): [1],
    }
    tickets = [
        (*key, make_timestamp(minute))
        for key, minutes in minutes_by_key.items()
        for minute in minutes
    ]
    schema = "cluster_id long, created_by_id string, created_datetime timestamp"

    visits = patrols.sessionize_patrol_visits(
        make_df(spark, [*tickets, (0, "A", None)], schema),
        datetime.timedelta(minutes=10),
    )

    actual = visits.selectExpr("*", "bigint(end) - bigint(start)").drop("start", "end")
    assert rows(actual) == [
        (0, "A", 2, 600),
        (0, "A", 4, 1200),
        (0, "B", 1, 0),
        (1, "A", 1, 0),
    ]
