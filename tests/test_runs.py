"""End-to-end pipeline and CLI tests: individual stages, reruns, resuming and the dashboard."""

import json

import pytest

from kerbwatch import schemas
from kerbwatch.cli import main
from kerbwatch.plans.run import DASHBOARD_DOCUMENT, Table
from kerbwatch.queries import reports, sql
from kerbwatch.sources.tables import TableStore
from tests.support import (
    EXPORT_HEADER,
    assert_same_table,
    make_export_line,
    get_file_mtimes,
    make_raw_df,
    rows,
    make_df,
    ticket,
    update,
)

# Output tables that do not depend on a trained model.
EXACT_TABLES = (
    Table.CLEAN,
    Table.HOTSPOTS,
    Table.COVERAGE,
    Table.ENRICHED,
    Table.STATIONS,
    Table.JUNCTION_HOURS,
    Table.CONGESTION,
    Table.RELIEF,
    Table.SPEEDS,
    Table.MODES,
)


@pytest.fixture(scope="module")
def whole_run(spark, data_dir, tmp_path_factory):
    """Run the full pipeline and return its output folder and entry counts per dashboard section."""
    folder = tmp_path_factory.mktemp("run")
    return folder, dict(rows(reports.dashboard_report(spark, data_dir, str(folder))))


@pytest.fixture
def cli(spark, spark_conf, capsys):
    """Provide a helper that runs a CLI command in the test session and returns its output lines."""
    spark_conf({"spark.sql.session.timeZone": "UTC"})

    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).splitlines()

    return run_command


def read_dashboard(folder) -> dict:
    return json.loads((folder / DASHBOARD_DOCUMENT).read_text(encoding="utf-8"))


@pytest.mark.parametrize("name", EXACT_TABLES)
def test_full_run_output_matches_reference_sql(spark, duck, whole_run, name):
    stored_df = TableStore(spark, whole_run[0]).read(name)

    assert_same_table(stored_df, duck.sql(sql.build_statement(name)).to_arrow_table())


def test_schedule_ranking_and_alerts_use_the_same_predictions(spark, duck, whole_run):
    store = TableStore(spark, whole_run[0])
    predictions_df = store.read(Table.PREDICTIONS)
    columns = schemas.PREDICTIONS.names
    totals = dict(
        rows(predictions_df.groupBy("junction_name").sum("predicted_violations"))
    )
    scorecard = duck.sql(sql.build_statement("junction_scorecard"))
    thresholds = dict(scorecard.select("junction_name, alert_threshold").fetchall())
    top_junctions = {
        row[0]
        for row in scorecard.order("violations DESC, junction_name").limit(5).fetchall()
    }
    predictions = rows(predictions_df, *columns)

    above_threshold = [row for row in predictions if row[-1] > thresholds[row[0]]]
    top_predictions = sorted(sorted(predictions, key=lambda row: -row[-1])[:10])
    assert rows(store.read(Table.ALERTS), *columns) == (
        above_threshold or top_predictions
    )
    assert rows(store.read(Table.SCHEDULE), *columns) == [
        row for row in predictions if row[0] in top_junctions
    ]
    for name, total in rows(
        store.read(Table.PRIORITY), "junction_name", "forecast_total"
    ):
        assert total == totals.get(name, 0)


def test_dashboard_has_all_sections_with_sorted_entries(whole_run):
    folder, entry_counts = whole_run
    dashboard = read_dashboard(folder)

    section_sizes = {name: len(content) for name, content in dashboard.items()}
    null_counts = {"predictive_alerts": None, "deployment_schedule": None}
    assert entry_counts == section_sizes | {"meta": 1, "model_metrics": 1} | null_counts
    assert len(entry_counts) == 18
    assert [
        entry_counts[n] for n in ("hotspots", "enforcement_priority", "predictions")
    ] == [50, 20, 840]
    for name in ("cii_scores", "epi_rankings", "roi_simulation", "center_validation"):
        assert entry_counts[name] == dashboard["meta"]["total_hotspots"]
    assert 0 < section_sizes["predictive_alerts"] <= 20
    for name in ("epi_rankings", "roi_simulation", "feature_importance"):
        assert [entry["rank"] for entry in dashboard[name]] == list(
            range(1, entry_counts[name] + 1)
        )
    cii_scores = [entry["CII"] for entry in dashboard["before_after_simulation"]]
    assert (
        cii_scores
        == sorted((entry["CII"] for entry in dashboard["cii_scores"]), reverse=True)[
            :10
        ]
    )
    dates = [entry["date"] for entry in dashboard["daily_trend"]]
    assert dates == sorted(dates)
    assert dashboard["meta"]["date_range"] == {"start": dates[0], "end": dates[-1]}
    shifts = [
        (s["date"], s["hour"], -s["officers_needed"])
        for s in dashboard["deployment_schedule"]
    ]
    assert shifts == sorted(shifts)
    assert all(officers for _, _, officers in shifts)
    assert all(entry["enforcement_reason"] for entry in dashboard["cii_scores"])


def test_run_with_empty_input_writes_all_tables(spark, whole_run, tmp_path):
    make_raw_df(spark, []).write.parquet(str(tmp_path / "violations.parquet"))

    summary_df = reports.run_all_stages(spark, str(tmp_path), str(tmp_path / "out"))

    fixed_counts = {
        Table.METRICS: 1,
        Table.BASELINES: 3,
        Table.IMPORTANCE: 23,
        Table.SENSITIVITY: 6,
    }
    expected = dict.fromkeys(Table, 0) | fixed_counts | {Table.ALERTS: None}
    assert dict(rows(summary_df, "table_name", "row_count")) == expected
    empty_store = TableStore(spark, tmp_path / "out")
    full_store = TableStore(spark, whole_run[0])
    assert all(
        empty_store.read(name).dtypes == full_store.read(name).dtypes for name in Table
    )
    assert read_dashboard(tmp_path / "out")["meta"]["total_violations"] == 0


def test_interrupted_run_resumes_after_completed_stages(
    spark, duck, data_dir, tmp_path
):
    summary_df = reports.resume_stopped_run(spark, data_dir, str(tmp_path))

    outcomes = [outcome for _, outcome in rows(summary_df, "position", "outcome")]
    assert outcomes == ["reused"] * 2 + ["computed"] * 4
    for name in (Table.ENRICHED, Table.MODES):
        expected = duck.sql(sql.build_statement(name)).to_arrow_table()
        assert_same_table(TableStore(spark, tmp_path).read(name), expected)


def test_resume_reuses_only_complete_and_up_to_date_stages(spark, cli, tmp_path):
    raw_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    make_raw_df(spark, [ticket()]).write.parquet(str(raw_dir))
    stage_args = "--stages", "stations", "clean"
    command = (
        "run",
        "--violations",
        raw_dir,
        "--output",
        output_dir,
        "--resume",
        *stage_args,
    )
    all_computed = ["clean: computed", "stations: computed"]

    assert cli(*command) == all_computed
    initial_mtimes = get_file_mtimes(output_dir, "*/*.parquet")
    assert cli(*command, "--trees", 5) == ["clean: reused", "stations: reused"]
    assert get_file_mtimes(output_dir, "*/*.parquet") == initial_mtimes

    (output_dir / Table.STATIONS / "_SUCCESS").unlink()
    assert cli(*command) == ["clean: reused", "stations: computed"]

    make_raw_df(spark, [ticket()]).write.mode("append").parquet(str(raw_dir))
    assert cli(*command) == all_computed
    assert cli(*command, "--zone", "+05:30") == all_computed
    stored_df = TableStore(spark, output_dir).read(Table.JUNCTION_HOURS)
    assert rows(stored_df) == [("Mill Cross", 17, 2)]


@pytest.mark.parametrize(
    "stage", ["hotspots", "geo", "stations", "forecast", "decisions", "mode"]
)
def test_stage_fails_with_clear_error_when_required_input_is_missing(
    cli, tmp_path, stage
):
    stderr_lines = cli("run", "--output", tmp_path, "--stages", stage, status=1)

    assert "is missing or incomplete" in stderr_lines[-1]


def test_report_stage_tolerates_missing_tables(cli, tmp_path, caplog):
    cli("run", "--output", tmp_path, "--stages", "report")

    dashboard = read_dashboard(tmp_path)
    assert len(dashboard) == 18
    assert not any(dashboard.values())
    assert f"Table {Table.CLEAN} is missing" in caplog.text


def test_run_from_csv_and_json_cache_exports_csv_without_forecast(cli, tmp_path):
    csv_path = tmp_path / "tickets.csv"
    cache_path = tmp_path / "cache.json"
    output_dir = tmp_path / "out"
    csv_path.write_text("\n".join([EXPORT_HEADER, *[make_export_line("T1")] * 10]))
    cache_path.write_text(json.dumps({"-17.5_66.0": {"road_class": "arterial"}}))
    input_args = (
        "--violations",
        csv_path,
        "--csv",
        "--geo-cache",
        cache_path,
        "--cluster-sample",
        5,
    )
    stage_args = "--stages", "clean", "hotspots", "geo", "decisions", "report"

    cli("run", *input_args, "--output", output_dir, *stage_args)
    cli(
        "export-csv",
        "--input",
        output_dir,
        "--output",
        tmp_path,
        "--tables",
        Table.PRIORITY,
    )
    track_output = cli(
        "track",
        "--input",
        output_dir,
        "--output",
        tmp_path / "ids",
        "--run-date",
        "2025-01-06",
    )

    dashboard = read_dashboard(output_dir)
    [score] = dashboard["cii_scores"]
    assert (score["road_class"], score["nearby_poi_type"]) == ("arterial", None)
    assert (score["enforcement_mode"], score["enforcement_reason"]) == (
        "Monitor Only",
        "",
    )
    assert dashboard["predictive_alerts"] == []
    [ranking_path] = tmp_path.glob(f"{Table.PRIORITY}.csv/part-*")
    assert "Deploy 1 officers, Monday 12:00-14:00" in ranking_path.read_text()
    assert any("new" in line for line in track_output)


def test_validate_query_merge_updates_and_follow_commands(spark, cli, tmp_path):
    raw_dir = tmp_path / "violations.parquet"
    updates_dir = tmp_path / "updates"
    make_raw_df(spark, [ticket()]).write.parquet(str(raw_dir))
    correction = update(1, 0, location="moved")
    make_df(spark, [correction], schemas.VIOLATION_UPDATES).write.parquet(
        str(updates_dir)
    )
    merged_dir = tmp_path / "merged"
    stream_dir = tmp_path / "streamed"

    validate_output = cli("validate", "--input", raw_dir, "--output", tmp_path)
    query_output = cli(
        "query", "daily_trend", "--input", tmp_path, "--output", tmp_path
    )
    cli(
        "merge-updates",
        "--input",
        updates_dir,
        "--start-from",
        raw_dir,
        "--output",
        merged_dir,
    )
    cli("run", "--violations", merged_dir, "--output", tmp_path, "--stages", "clean")
    cli(
        "follow",
        "violations",
        "--input",
        raw_dir,
        "--output",
        stream_dir,
        "--checkpoint",
        tmp_path / "c",
    )

    assert any("id_missing" in line for line in validate_output)
    assert any("2025-01-06" in line for line in query_output)
    assert rows(TableStore(spark, tmp_path).read(Table.CLEAN), "location") == [
        ("moved",)
    ]
    assert spark.read.parquet(str(stream_dir)).count() == 1


def test_track_uses_hotspot_settings_from_the_input_run(spark, cli, tmp_path):
    raw_dir = tmp_path / "violations"
    output_dir = tmp_path / "out"
    registry_dir = tmp_path / "ids"
    make_raw_df(spark, [ticket()] * 3).write.parquet(str(raw_dir))
    stage_args = "--stages", "clean", "hotspots"
    cli(
        "run",
        "--violations",
        raw_dir,
        "--output",
        output_dir,
        "--min-violations",
        3,
        *stage_args,
    )

    cli(
        "track",
        "--input",
        output_dir,
        "--output",
        registry_dir,
        "--run-date",
        "2025-01-06",
    )

    identities_df = TableStore(spark, registry_dir / "2025-01-06").read("identities")
    assert rows(identities_df, "cluster_id", "violation_count") == [(0, 3)]
