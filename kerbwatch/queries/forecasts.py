"""Forecasting queries: hourly time series, features, and next week's forecasts and rosters."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import hotspots, staffing
from kerbwatch.operators.forecast import features, panel, seasonal
from kerbwatch.operators.forecast.boosting import BoostingSettings
from kerbwatch.operators.forecast.rates import RateSettings
from kerbwatch.plans import forecasting, upkeep
from kerbwatch.plans.run import Run
from kerbwatch.queries.common import (
    PLACE_COLUMNS,
    SERIES_COLUMNS,
    read_clean_tickets,
    open_store,
    read_raw_tickets,
    prepare_run,
    materialize_clean_tickets,
)
from kerbwatch.sources.dated import DatedTable
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import read_input


def _build_panel_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DatedTable:
    table = upkeep.open_panel_table(
        spark, open_store(spark, output_dir).path("hourly_panel")
    )
    table.replace(panel.hourly_panel(read_clean_tickets(spark, data_dir)))
    return table


def _materialize_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(panel.hourly_panel(read_clean_tickets(spark, data_dir)), "panel")


def _prepare_trained_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    boosting: BoostingSettings,
) -> tuple[Run, forecasting.TrainingResult]:
    run = prepare_run(spark, data_dir, output_dir, SERIES_COLUMNS, boosting=boosting)
    return run, forecasting.train(run)


def hourly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per junction, date and hour, and store them partitioned by date."""
    return _build_panel_table(spark, data_dir, output_dir).read()


def refresh_hourly_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late and corrected tickets to the stored panel and return the changed hourly counts."""
    table = _build_panel_table(spark, data_dir, output_dir)
    updates_df = read_input(spark, data_dir, "violation_updates")
    return upkeep.refresh_panel(table, read_raw_tickets(spark, data_dir), updates_df)


def zero_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each junction's zero-filled hourly series with one-day and one-week lags."""
    return panel.zero_fill_panel(_materialize_panel(spark, data_dir))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly training set of 23 features for the twenty busiest junctions."""
    return features.History.of(read_clean_tickets(spark, data_dir)).past_features()


def features_all_junctions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the hourly training set of 23 features for all junctions."""
    features_df = features.History.of(
        read_clean_tickets(spark, data_dir), junctions=None
    ).past_features()
    return open_store(spark, output_dir).write("features_all_junctions", features_df)


def future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's hourly inference features for the twenty busiest junctions."""
    history = features.History.of(read_clean_tickets(spark, data_dir))
    return history.future_features(panel.latest_date(history.counts))


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split hourly counts by time and add historical features with no test-week leakage."""
    features_df = features.leak_free_features(read_clean_tickets(spark, data_dir))
    junction_columns = [
        "junction_avg",
        "junction_std",
        "junction_median",
        "junction_max",
    ]
    temporal_columns = [
        "jh_avg",
        "jh_std",
        "jd_avg",
        "lag_1d",
        "rolling_3d_avg",
        "rolling_7d_avg",
    ]
    return features_df.select(
        *panel.SLOT_KEYS, "violations", "split", *junction_columns, *temporal_columns
    )


def train_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save the boosted-tree model, and return its raw prediction for every hourly row."""
    _, training = _prepare_trained_run(spark, data_dir, output_dir, boosting)
    return training.scored.select(*panel.SLOT_KEYS, "violations", "split", "prediction")


def forecast_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return the model's train and test error metrics, and also write them as JSON."""
    return forecasting.store_metrics(
        *_prepare_trained_run(spark, data_dir, output_dir, boosting)
    )


def baseline_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Compare the model's test error with two simple-average baselines."""
    return forecasting.store_baselines(
        *_prepare_trained_run(spark, data_dir, output_dir, boosting)
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Rank the model's 23 features by importance."""
    return forecasting.store_importance(
        *_prepare_trained_run(spark, data_dir, output_dir, boosting)
    )


def forecast_next_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Predict next week's hourly violations at the busiest junctions with the trained model."""
    predictions_df = forecasting.store_predictions(
        *_prepare_trained_run(spark, data_dir, output_dir, boosting)
    )
    return predictions_df.select(
        *panel.SLOT_KEYS, "day_name", "jh_avg", "predicted_violations"
    )


def deployment_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Build next week's hourly officer schedule for the five busiest junctions."""
    predict_step = forecasting.train_and_predict
    run = prepare_run(
        spark, data_dir, output_dir, SERIES_COLUMNS, predict_step, boosting=boosting
    )
    return forecasting.store_schedule(run)


def holdout_forecaster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Hold out the last week from training and score it for every junction."""
    clean_df = read_clean_tickets(spark, data_dir)
    store = open_store(spark, output_dir)
    return forecasting.evaluate_holdout_week(clean_df, store, boosting)


def forecast_all_junctions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next week's hourly violations at every junction, accounting for zero-count hours."""
    clean_df = read_clean_tickets(spark, data_dir)
    store = open_store(spark, output_dir)
    return forecasting.store_expected_rates(clean_df, store, RateSettings())


def seasonal_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast next week's hourly violations from each junction's hour and weekday averages."""
    run = prepare_run(spark, data_dir, output_dir, SERIES_COLUMNS)
    return forecasting.store_seasonal_predictions(run)


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the errors of the average-based forecasts for each of the last four weeks."""
    return seasonal.backtest(_materialize_panel(spark, data_dir))


def station_staffing_week(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each station's roster for next week: officers per hour across its named hotspots."""
    clean_df = materialize_clean_tickets(spark, data_dir, PLACE_COLUMNS)
    forecast_df = seasonal.seasonal_forecast(
        panel.hourly_panel(clean_df), panel.latest_date(clean_df)
    )
    roster_df = staffing.build_station_roster(
        forecast_df, hotspots.detect_named_hotspots(clean_df)
    )
    return open_store(spark, output_dir).write("station_roster", roster_df)
