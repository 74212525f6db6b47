"""Tests for counting the distinct days on which a junction has tickets."""

import datetime
import re

from kerbwatch.operators import junctions, modes
from tests.support import rows, make_df

TICKETS_SCHEMA = "junction_name string, date date, hour int"


def daily_tickets(spark):
    dates = [
        datetime.date(1970, 1, 1) + datetime.timedelta(day) for day in range(-130, 130)
    ]
    dated_rows = [("a", date, date.day % 24) for date in dates] * 2
    rows_with_nulls = [("a", None, None), ("undated", None, None), (None, dates[0], 3)]
    return make_df(spark, dated_rows + rows_with_nulls, TICKETS_SCHEMA)


def test_bitmap_day_count_matches_distinct_date_count(spark):
    tickets_df = daily_tickets(spark)

    actual = rows(junctions.compute_regularity(tickets_df))

    assert [row[:2] for row in actual] == [(None, 1), ("a", 260), ("undated", 0)]
    assert actual == rows(
        tickets_df.groupBy("junction_name").agg(*junctions.regularity_aggregates())
    )


def test_mode_classification_does_not_shuffle_by_junction_and_date(spark):
    scores_df = make_df(
        spark, [(0, "a", 50.0)], "cluster_id long, junction_name string, cii double"
    )

    classified_df = modes.classify_enforcement_modes(daily_tickets(spark), scores_df)

    assert rows(classified_df, "chronicity") == [(1.0,)]
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(junction_name#\d+, date#", plan)
