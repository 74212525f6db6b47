"""Test merging updates into stored tables using synthetic tickets."""

from kerbwatch import schemas
from kerbwatch.operators import updates
from kerbwatch.operators.forecast.panel import hourly_panel
from kerbwatch.plans import upkeep
from tests.support import (
    export_timestamp,
    make_clean_df,
    get_file_mtimes,
    make_raw_df,
    rows,
    make_df,
    ticket,
    update,
)


def test_merge_is_idempotent_and_independent_of_batch_order(spark, tmp_path):
    raw_df = make_raw_df(
        spark, [ticket(id=key) for key in ("kept", "kept", "twice", "twice", None)]
    )
    newer_batch = [
        update(5, 2, id="twice", junction_name=None),
        update(4, 2, id="twice", junction_name="smaller delivery number"),
        *[update(6, 3, id="late", junction_name="newest")] * 2,
        update(7, 9, id=None),
    ]
    older_batch = [update(8, 1, id="twice"), update(9, 1, id="late")]

    for name, batches in {
        "forward": [older_batch, newer_batch],
        "backward": [newer_batch, older_batch, newer_batch],
    }.items():
        violation_table = upkeep.open_violation_table(spark, str(tmp_path / name))
        violation_table.replace(updates.to_versioned(raw_df))
        for batch in batches:
            upkeep.merge_updates(
                violation_table, make_df(spark, batch, schemas.VIOLATION_UPDATES)
            )

        assert rows(
            violation_table.read(), "id", "junction_name", "update_id", "merge_action"
        ) == [
            (None, "Mill Cross", None, "kept"),
            *[("kept", "Mill Cross", None, "kept")] * 2,
            ("late", "newest", 6, "inserted"),
            ("twice", None, 5, "updated"),
        ]


def test_refresh_overwrites_only_changed_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    tickets = [
        ticket(id=f"T{day}", created_datetime=export_timestamp(day))
        for day in (1, 2, 3, 4, 5)
    ]
    update_records = [
        update(
            1,
            0,
            id="T2",
            created_datetime=export_timestamp(2),
            closed_date=export_timestamp(9),
        ),
        update(2, 0, id="T3", created_datetime=export_timestamp(4)),
        update(
            3,
            0,
            id="T5",
            created_datetime=export_timestamp(5),
            validation_status="rejected",
        ),
        update(4, 0, id="late", created_datetime=export_timestamp(5, 7)),
        update(5, 0, id="mistyped year", created_datetime="0025-01-31 08:00:00"),
    ]
    raw_df = make_raw_df(spark, tickets)
    updates_df = make_df(spark, update_records, schemas.VIOLATION_UPDATES)
    panel_table = upkeep.open_panel_table(spark, str(tmp_path / "panel"))
    panel_table.replace(hourly_panel(make_clean_df(spark, tickets)))
    original_mtimes = get_file_mtimes(tmp_path, "panel/date=2025-01-0[12]/*")

    changes_df = upkeep.refresh_panel(panel_table, raw_df, updates_df)
    rerun_changes_df = upkeep.refresh_panel(panel_table, raw_df, updates_df)

    assert [(date.day, *rest) for _, date, *rest in rows(changes_df)] == [
        (31, 8, 0, 1, "added"),
        (3, 12, 1, 0, "removed"),
        (4, 12, 1, 2, "changed"),
        (5, 7, 0, 1, "added"),
        (5, 12, 1, 0, "removed"),
    ]
    assert rerun_changes_df.isEmpty()
    panel_rows = rows(panel_table.read(), "date", "hour", "violations")
    assert [(date.day, *rest) for date, *rest in panel_rows] == [
        (31, 8, 1),
        (1, 12, 1),
        (2, 12, 1),
        (4, 12, 2),
        (5, 7, 1),
    ]
    assert get_file_mtimes(tmp_path, "panel/date=2025-01-0[12]/*") == original_mtimes
