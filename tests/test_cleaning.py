"""Test cleaning and validation of synthetic raw tickets."""

import math

import pytest
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.errors import MissingInputError, SchemaError
from kerbwatch.operators.cleaning import clean_violations
from kerbwatch.plans import upkeep
from kerbwatch.queries import loading
from kerbwatch.sources.tables import TableStore
from tests.support import export_timestamp, make_clean_df, make_raw_df, rows, ticket


def test_requires_exact_approved_status_and_keeps_duplicates(spark):
    statuses = ["approved", "approved", "Approved", "approved ", "rejected", None]

    assert (
        make_clean_df(spark, [ticket(validation_status=s) for s in statuses]).count()
        == 2
    )


def test_lag_is_signed_and_unparseable_closed_date_is_treated_as_null(spark):
    closed_dates = {
        "a": export_timestamp(7, 18),
        "b": export_timestamp(6, 11),
        "c": "########",
        "d": None,
    }
    tickets = [
        ticket(id=ticket_id, closed_date=closed)
        for ticket_id, closed in closed_dates.items()
    ]
    clean_df = make_clean_df(
        spark,
        [
            *tickets,
            ticket(id="e", created_datetime="", closed_date=export_timestamp(7)),
        ],
    )

    assert rows(clean_df, "id", "enforcement_lag_hours", "unactioned_violation") == [
        ("a", 30.0, False),
        ("b", -1.0, False),
        ("c", None, True),
        ("d", None, True),
        ("e", None, False),
    ]


def test_nan_becomes_null(spark):
    clean_df = make_clean_df(
        spark, [ticket(latitude=math.nan, longitude=999.0, center_count=math.nan)]
    )

    assert rows(clean_df, "latitude", "longitude", "center_count") == [
        (None, 999.0, None)
    ]


def test_allows_missing_optional_columns_and_preserves_extra_columns(spark):
    raw_df = make_raw_df(spark, [ticket(closed_datetime=export_timestamp(7))]).drop(
        "closed_date", "center_count"
    )
    raw_df = raw_df.withColumn("device.model", F.lit("handheld"))

    clean_df = clean_violations(raw_df)

    assert clean_df.columns == [*schemas.CLEAN_VIOLATIONS.names, "device.model"]
    assert clean_df.first().unactioned_violation
    custom_column_df = clean_violations(raw_df, closed_column="closed_datetime")
    assert custom_column_df.first().enforcement_lag_hours == 24


def test_schema_error_lists_all_missing_and_mistyped_columns(spark):
    raw_df = (
        make_raw_df(spark, [])
        .drop("police_station")
        .withColumn("latitude", F.lit("south"))
    )

    with pytest.raises(
        SchemaError, match=r"police_station is missing.*latitude is string"
    ):
        clean_violations(raw_df)


def test_stage_raises_on_missing_input(spark, tmp_path):
    with pytest.raises(MissingInputError, match="violations"):
        loading.clean_violations(spark, str(tmp_path))


def test_stage_overwrites_table_and_reports_row_counts_and_date_range(spark, tmp_path):
    tickets = [
        ticket(),
        ticket(created_datetime=export_timestamp(9)),
        ticket(validation_status="pending"),
    ]
    make_raw_df(spark, tickets).write.parquet(str(tmp_path / "violations.parquet"))

    for _ in range(2):
        clean_df = loading.clean_violations(spark, str(tmp_path), str(tmp_path / "out"))

    assert clean_df.count() == 2
    assert TableStore(spark, tmp_path / "out").read_document(
        "cleaning_report.json"
    ) == {
        "raw_rows": 3,
        "approved_rows": 2,
        "first_date": "2025-01-06",
        "last_date": "2025-01-09",
    }


def test_quarantines_invalid_rows_with_all_failed_rules(spark, tmp_path):
    tickets = [
        ticket(id="sound"),
        ticket(id="twice"),
        ticket(id="twice", closed_date=export_timestamp(5)),
        ticket(id=None, latitude=math.nan, validation_status=None, violation_type="[]"),
    ]
    store = TableStore(spark, tmp_path)

    rule_counts_df = upkeep.validate(make_raw_df(spark, tickets), store)

    assert rows(store.read(upkeep.QUARANTINE_TABLE), "id", "broken_rules") == [
        (None, ["id_missing", "not_approved", "not_located", "no_labels"]),
        ("twice", ["id_repeated"]),
        ("twice", ["id_repeated", "closed_before_created"]),
    ]
    assert {("id_repeated", 2, 4), ("station_missing", 0, 4)} <= set(
        rows(rule_counts_df)
    )
    assert rule_counts_df.count() == 10
