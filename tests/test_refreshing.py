"""Tests for incrementally refreshing a stored run with synthetic exports, updates and lookups."""

import pytest

from kerbwatch import schemas
from kerbwatch.errors import MissingInputError
from kerbwatch.plans import profiling, refreshing
from kerbwatch.plans.exports import QUARANTINE_TABLE
from kerbwatch.plans.run import Table
from kerbwatch.sources.csv_exports import read_exports
from tests.support import (
    EXPORT_HEADER,
    make_export_line,
    make_lookup,
    make_raw_df,
    rows,
    stage_widths,
    make_df,
    ticket,
    update,
)


def test_refresh_reports_changes_recovers_from_failure_and_ingests_files_once(
    spark, tmp_path, monkeypatch
):
    run_dir = str(tmp_path / "run")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    lines = [
        EXPORT_HEADER,
        *(make_export_line(f"E{n}") for n in range(12)),
        "too,short",
    ]
    (landing_dir / "export_1.csv").write_text("\n".join(lines))
    continued_tickets = [
        ticket(id=f"S{n}", junction_name="Stay", latitude=1, longitude=2)
        for n in range(10)
    ]
    faded_tickets = [ticket(id=f"F{n}", junction_name="Fade") for n in range(10)]
    rejections = [
        update(n, 0, id=ticket_id, validation_status="no")
        for n, ticket_id in enumerate(["F0", "E0"])
    ]
    inputs = refreshing.Deliveries(
        str(landing_dir),
        make_df(spark, rejections, schemas.VIOLATION_UPDATES),
        make_df(spark, [make_lookup(1, 0, 1.0, "arterial")], schemas.GEO_LOOKUPS),
    )
    with pytest.raises(MissingInputError, match="start one"):
        refreshing.refresh_run(spark, run_dir, inputs)
    empty_cache_df = make_df(spark, [], schemas.GEO_CACHE)
    refreshing.start_run(
        make_raw_df(spark, continued_tickets + faded_tickets), empty_cache_df, run_dir
    )

    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(profiling, "find_hotspots", lambda run: 1 / 0)
        refreshing.refresh_run(spark, run_dir, inputs)
    (initial_snapshot,) = refreshing.list_snapshots(spark, run_dir)
    assert rows(initial_snapshot.read(Table.HOTSPOTS), "top_junction") == [
        ("Fade",),
        ("Stay",),
    ]

    changes_df, rerun_df = (
        refreshing.refresh_run(spark, run_dir, inputs) for _ in range(2)
    )

    assert rows(changes_df, *changes_df.columns[:6]) == [
        (0, "faded", None, "Fade", 10, None),
        (1, "continued", 1, "Stay", 10, 10),
        (2, "new", 0, "Mill", None, 11),
    ]
    unchanged = [
        (1, "continued", 1, "Stay", 10, 10),
        (2, "continued", 0, "Mill", 11, 11),
    ]
    assert rows(rerun_df, *rerun_df.columns[:6]) == unchanged
    _, second_snapshot, third_snapshot = refreshing.list_snapshots(spark, run_dir)
    assert rows(third_snapshot.read(Table.CONGESTION)) == rows(
        second_snapshot.read(Table.CONGESTION)
    )
    assert rows(third_snapshot.read(Table.ENRICHED), "road_class") == [
        ("arterial",),
        ("local",),
    ]
    assert [
        store.read(QUARANTINE_TABLE).count()
        for store in (second_snapshot, third_snapshot)
    ] == [1, 0]


def test_reading_many_small_exports_uses_bounded_task_count(
    spark, spark_conf, tmp_path
):
    spark_conf({"spark.sql.files.maxPartitionBytes": "4m"})
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    file_ids = range(3 * max_tasks)
    for n in file_ids:
        (tmp_path / f"export_{n}.csv").write_text(
            f"{EXPORT_HEADER}\n{make_export_line(str(n))}"
        )

    with stage_widths(spark) as task_counts:
        actual = rows(read_exports(spark, str(tmp_path)).records, "file_id", "id")

    assert max(task_counts) <= max_tasks
    assert actual == [(n, str(n)) for n in file_ids]
