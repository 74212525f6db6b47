"""Tests for how History aggregates junctions excluded from the forecast."""

import datetime

from pyspark.sql import functions as F

from kerbwatch.operators.forecast.features import History
from tests.support import export_timestamp, make_clean_df, rows, ticket


def test_excluded_junctions_are_aggregated_and_count_toward_latest_date(spark):
    top_junction_tickets = [ticket(), *[ticket(created_datetime=None)] * 2]
    other_tickets = [
        ticket(junction_name=f"Gate {n}", created_datetime=export_timestamp(9))
        for n in range(50)
    ] * 2

    history = History.of(
        make_clean_df(spark, top_junction_tickets + other_tickets), junctions=1
    )

    summary = history.counts.agg(F.count("*"), F.sum("violations"), F.max("date"))
    assert rows(summary) == [(3, 103, datetime.date(2025, 1, 9))]
    assert rows(history.panel, "junction_name", "violations") == [("Mill Cross", 1)]
