"""Test station metrics against hand-computed values and approximations against exact results."""

import datetime

import numpy as np
import pytest

from kerbwatch.operators import stations
from kerbwatch.queries import policing, sql
from tests.support import export_timestamp, make_clean_df, rows, ticket


def make_station_tickets(
    station: str, total: int, num_officers: int, num_junctions: int, num_weekend: int
) -> list[dict]:
    return [
        ticket(
            police_station=station,
            created_by_id=f"OF{n % num_officers}" if num_officers else None,
            junction_name=f"J{n % num_junctions}",
            created_datetime=export_timestamp(11 if n < num_weekend else 6),
        )
        for n in range(total)
    ]


@pytest.fixture(scope="module")
def given_clean(duck):
    return duck.sql(sql.build_statement("clean_violations")).df()


def test_ranks_stations_and_recommends_officers_by_workload(spark):
    tickets = [
        *make_station_tickets("A", 100, 1, 2, 20),
        *make_station_tickets("B", 400, 2, 4, 200),
    ]
    tickets += [
        *make_station_tickets("C", 40, 0, 1, 0),
        *make_station_tickets(None, 999, 1, 9, 0),
    ]

    ranking_df = stations.rank_stations_by_priority(make_clean_df(spark, tickets))

    columns = (
        "priority_rank",
        "police_station",
        "priority_score",
        "recommended_officers",
    )
    assert rows(ranking_df, *columns) == [
        (1, "B", 95.0, 4),
        (2, "A", 37.0, 2),
        (3, "C", 9.0, None),
    ]


def test_unactioned_count_is_zero_without_closure_columns(spark):
    clean_df = make_clean_df(spark, [ticket(created_datetime=None)])

    metrics_df = stations.compute_station_metrics(
        clean_df.drop("unactioned_violation", "enforcement_lag_hours")
    )

    columns = "unactioned_count", "avg_lag_hours", "peak_hour", "peak_day"
    assert rows(metrics_df, *columns) == [(0, None, 0, "Unknown")]


def test_backlog_stays_non_negative_when_closure_precedes_creation(spark):
    tickets = [
        ticket(closed_date=closed)
        for closed in (export_timestamp(2), export_timestamp(8), None)
    ]
    tickets.append(ticket(created_datetime=None, closed_date=export_timestamp(9)))

    backlog_df = stations.compute_unactioned_backlog(make_clean_df(spark, tickets))

    assert rows(backlog_df.drop("police_station")) == [
        (datetime.date(2025, 1, 6), 3, 1, 2),
        (datetime.date(2025, 1, 8), 0, 1, 1),
    ]


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, given_clean):
    with_lag_pdf = given_clean.dropna(subset="enforcement_lag_hours")
    lags_by_month = with_lag_pdf.groupby(
        with_lag_pdf.date.dt.to_period("M")
    ).enforcement_lag_hours

    actual = rows(policing.approx_lag_quantiles(spark, data_dir))

    for (month, lags), (month_start, count, *estimates) in zip(
        lags_by_month, actual, strict=True
    ):
        assert (month_start, count) == (month.start_time.date(), len(lags))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert np.sum(lags < estimate) <= (quantile + 0.002) * count + 1
            assert np.sum(lags <= estimate) >= (quantile - 0.002) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, given_clean):
    tickets_pdf = given_clean.dropna(subset="police_station")
    groups = [(None, tickets_pdf), *tickets_pdf.groupby("police_station")]

    actual = rows(policing.approx_station_distincts(spark, data_dir))

    for (station, group_pdf), (name, count, *estimates) in zip(
        groups, actual, strict=True
    ):
        exact_counts = (
            group_pdf[["created_by_id", "junction_name", "vehicle_number"]]
            .nunique()
            .tolist()
        )
        assert (name, count) == (station, len(group_pdf))
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_sketch_estimates_count_empty_strings_ignore_nulls_and_include_total_row(spark):
    tickets = [
        ticket(created_by_id="", created_datetime=export_timestamp(day))
        for day in (6, 7)
    ]
    sketches_df = stations.build_daily_sketches(make_clean_df(spark, tickets))

    assert rows(stations.estimate_distinct_counts(sketches_df)) == [
        (None, 2, 1, 1, 0),
        ("North", 2, 1, 1, 0),
    ]
    assert rows(
        stations.estimate_distinct_counts(sketches_df.filter("date IS NULL"))
    ) == [(None, 0, 0, 0, 0)]
