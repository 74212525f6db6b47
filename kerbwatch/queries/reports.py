"""End-to-end pipeline runs and dashboard metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.operators import hotspots, overview
from kerbwatch.operators.forecast.boosting import BoostingSettings
from kerbwatch.plans import recovery
from kerbwatch.plans.run import DASHBOARD_DOCUMENT, Run, Table
from kerbwatch.plans.stages import STAGES, Stage, run_stages
from kerbwatch.queries import places
from kerbwatch.queries.common import read_approved_tickets, read_clean_tickets, open_run
from kerbwatch.sources.documents import count_entries


def _summarise_stored_tables(
    run: Run, stages: Sequence[Stage], outcomes: dict[str, str]
) -> DataFrame:
    """Return one row per output table with its stage, outcome and stored row count."""
    summary_dfs = [
        run.store.read(table).agg(
            F.lit(table.value).alias("table_name"),
            F.lit(stage.name).alias("stage"),
            F.lit(position).alias("position"),
            F.lit(outcomes[stage.name]).alias("outcome"),
            F.count("*").alias("row_count"),
        )
        for position, stage in enumerate(stages, start=1)
        for table in stage.tables
    ]
    return reduce(DataFrame.union, summary_dfs)


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Run all stages and list the stored tables with row counts (null if model-dependent)."""
    run = open_run(spark, data_dir, output_dir, boosting=boosting)
    row_count = F.when(F.col("table_name") != Table.ALERTS.value, F.col("row_count"))
    summary_df = _summarise_stored_tables(run, STAGES, run_stages(run))
    return summary_df.select("table_name", "stage", row_count.alias("row_count"))


def resume_stopped_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a crash during the geo stage, resume the run and return each stage's outcome."""
    run = open_run(spark, data_dir, output_dir)
    outcomes = recovery.simulate_crash_and_resume(run, stop_at=Table.ENRICHED)
    return _summarise_stored_tables(run, recovery.RECOVERY_DRILL_STAGES, outcomes).drop(
        "table_name"
    )


def dashboard_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Write the dashboard document and count entries per section (null if model-dependent)."""
    run = open_run(spark, data_dir, output_dir, boosting=boosting)
    run_stages(run)
    sections_df = count_entries(spark, run.store.path(DASHBOARD_DOCUMENT))
    is_model_dependent = F.col("section").isin(
        "predictive_alerts", "deployment_schedule"
    )
    return sections_df.withColumn(
        "entries", F.when(~is_model_dependent, F.col("entries"))
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the counts of violations, hotspots, stations and junctions."""
    clean_df = read_clean_tickets(spark, data_dir)
    return overview.summarise_dataset(clean_df, hotspots.detect_hotspots(clean_df))


def report_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty highest-risk hotspots with their road attributes."""
    return overview.get_riskiest_hotspots(places.enrich_hotspots(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved violations per day."""
    return overview.daily_trend(read_clean_tickets(spark, data_dir))


def vehicle_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicle types with the most approved violations."""
    return overview.get_top_vehicle_types(read_approved_tickets(spark, data_dir))
