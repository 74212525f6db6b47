"""Enforcement decision queries: indices, relief estimates, alerts and enforcement modes."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import alerts, backtests, congestion, hotspots, relief, roads
from kerbwatch.operators.forecast import panel
from kerbwatch.operators.forecast.boosting import BoostingSettings
from kerbwatch.plans import deciding, forecasting, profiling, refreshing
from kerbwatch.plans.run import Run, Table
from kerbwatch.plans.stages import Step, chain_steps, parallelize_steps
from kerbwatch.queries.common import (
    SCORING_COLUMNS,
    SERIES_COLUMNS,
    read_clean_tickets,
    stage_csv_exports,
    open_store,
    read_raw_tickets,
    load_road_cache,
    prepare_run,
    materialize_clean_tickets,
)
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import read_input


def _prepare_congestion_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    *parallel_steps: Step,
    boosting: BoostingSettings = BoostingSettings(),
) -> Run:
    scoring_step = chain_steps(
        profiling.store_hotspots, profiling.store_enriched, deciding.store_congestion
    )
    steps = parallelize_steps(scoring_step, *parallel_steps)
    return prepare_run(
        spark, data_dir, output_dir, SCORING_COLUMNS, steps, boosting=boosting
    )


def congestion_impact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each hotspot's Congestion Impact Index with its six factors and band."""
    return _prepare_congestion_run(spark, data_dir, output_dir).store.read(
        Table.CONGESTION
    )


def volume_vs_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest hotspots with their congestion index."""
    return congestion.volume_vs_impact(congestion_impact(spark, data_dir))


def cluster_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clusters from their member violations, since a join by name yields only defaults."""
    clean_df = materialize_clean_tickets(spark, data_dir, SCORING_COLUMNS)
    members_df = hotspots.find_cluster_members(clean_df)
    hotspots_df = hotspots.detect_hotspots(clean_df, members=members_df)
    enriched_df = roads.enrich_hotspots(hotspots_df, load_road_cache(spark, data_dir))
    return congestion.cluster_member_scores(clean_df, members_df, enriched_df)


def priority_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Rank hotspots by density, congestion and model forecast, and recommend an action for each."""
    predict_step = forecasting.train_and_predict
    run = _prepare_congestion_run(
        spark, data_dir, output_dir, predict_step, boosting=boosting
    )
    return deciding.store_priority(run)


def seasonal_priority_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank hotspots by priority using the seasonal forecast, which covers every named hotspot."""
    run = _prepare_congestion_run(
        spark, data_dir, output_dir, forecasting.store_seasonal_predictions
    )
    return deciding.store_priority(run)


def weight_sensitivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the hotspots that stay in the top ten when each weight is perturbed by 20%."""
    run = _prepare_congestion_run(
        spark, data_dir, output_dir, forecasting.store_seasonal_predictions
    )
    deciding.store_priority(run)
    return deciding.store_sensitivity(run)


def relief_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank hotspots by the relative relief expected from enforcement, and include its cost."""
    return deciding.store_relief(_prepare_congestion_run(spark, data_dir, output_dir))


def officer_allocation(
    spark: SparkSession, data_dir: str, officers: int = 25
) -> DataFrame:
    """Allocate a limited number of officers to the hotspots with the most congestion relief."""
    return relief.allocate_officers(relief_scores(spark, data_dir), officers)


def peak_speed_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate peak speed before and after enforcement for the top ten hotspots by congestion."""
    return deciding.store_speeds(_prepare_congestion_run(spark, data_dir, output_dir))


def enforcement_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each hotspot an enforcement mode (camera, patrol or monitoring) with a reason."""
    return deciding.store_modes(_prepare_congestion_run(spark, data_dir, output_dir))


def predictive_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return graded alerts for hours when the model forecast exceeds a junction's threshold."""
    predict_step = forecasting.train_and_predict
    run = prepare_run(
        spark, data_dir, output_dir, SERIES_COLUMNS, predict_step, boosting=boosting
    )
    return deciding.store_alerts(run)


def seasonal_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return next week's graded alerts for all junctions, based on the seasonal forecast."""
    run = prepare_run(
        spark,
        data_dir,
        output_dir,
        SERIES_COLUMNS,
        forecasting.store_seasonal_predictions,
    )
    return deciding.store_alerts(run)


def unusual_hour_alerts(
    spark: SparkSession, data_dir: str, quantile: float = 0.9
) -> DataFrame:
    """Flag next week's hours that regularly exceed ``quantile`` of their junction's past counts."""
    panel_df = materialize(
        panel.hourly_panel(read_clean_tickets(spark, data_dir)), "panel"
    )
    return alerts.forecast_high_volume_hours(panel_df, quantile)


def decisions_with_missing_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the congestion and priority indices without stored road attributes or forecasts."""
    run = prepare_run(
        spark, data_dir, output_dir, SCORING_COLUMNS, profiling.store_hotspots
    )
    congestion_df = deciding.store_congestion(run)
    priority_df, _ = parallelize_steps(deciding.store_priority, deciding.store_alerts)(
        run
    )
    return congestion_df.join(priority_df.drop("junction_name"), "cluster_id").select(
        "cluster_id",
        "junction_name",
        "road_class",
        "nearby_poi_type",
        "road_capacity_score",
        "choke_score",
        "cii",
        "cii_band",
        "forecasted_violations_norm",
        "epi",
        "rank",
    )


def refresh_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new exports, ticket updates and map lookups to a run, and return changes by hotspot."""
    editions_dir = open_store(spark, output_dir).path("editions")
    refreshing.start_run(
        read_raw_tickets(spark, data_dir),
        load_road_cache(spark, data_dir),
        editions_dir,
    )
    incremental_inputs = refreshing.Deliveries(
        exports=stage_csv_exports(spark, data_dir),
        updates=read_input(spark, data_dir, "violation_updates"),
        lookups=read_input(spark, data_dir, "geo_lookups"),
    )
    return refreshing.refresh_run(spark, editions_dir, incremental_inputs)


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top-priority hotspots' coverage of a holdout week with a ranking by volume."""
    clean_df = materialize_clean_tickets(spark, data_dir, SCORING_COLUMNS)
    return backtests.ranking_backtest(clean_df, load_road_cache(spark, data_dir))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate last week's alerts against actuals: hits, misses and officers on false alarms."""
    return backtests.alert_outcomes(
        materialize_clean_tickets(spark, data_dir, SERIES_COLUMNS)
    )
