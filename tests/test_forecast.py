"""Tests for forecast features (hand-calculated), model invariants and holdout accuracy."""

import datetime
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.errors import MissingInputError
from kerbwatch.operators import alerts
from kerbwatch.operators.forecast import evaluation, features, panel
from kerbwatch.operators.forecast.boosting import BoostingSettings, Forecaster
from kerbwatch.operators.forecast.rates import RateModel, RateSettings
from kerbwatch.plans import forecasting
from kerbwatch.plans.run import METRICS_DOCUMENT
from kerbwatch.queries import common, forecasts
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import TableStore
from tests.support import export_timestamp, make_clean_df, rows, make_df, ticket


@pytest.fixture(scope="module")
def largest_dir(data_root) -> str:
    """Return the largest dataset; smaller ones lack the 1,000 test rows accuracy checks need."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def trained(spark, largest_dir):
    run = common.prepare_run(spark, largest_dir, None, common.SERIES_COLUMNS)
    return run, forecasting.train(run)


def make_daily_tickets(daily_counts: dict[int, int], **fields) -> list[dict]:
    return [
        ticket(created_datetime=export_timestamp(d), **fields)
        for d, n in daily_counts.items()
        for _ in range(n)
    ]


def make_hourly_panel(spark, daily_counts: dict[datetime.date, int]):
    slots = [
        ("a", day, 9, day.weekday(), day.month, count)
        for day, count in daily_counts.items()
    ]
    return make_df(spark, slots, schemas.HOURLY_PANEL)


def is_near_historical_rate(forecast) -> bool:
    """Check that the total and each major junction are within 0.5-2x their historical rate."""
    sums = forecast.groupby("junction_name")[
        ["expected_violations", "history_rate"]
    ].sum()
    major_junctions = sums[sums.history_rate >= 0.05 * sums.history_rate.sum()]
    return all(
        0.5 < predicted / historical < 2
        for predicted, historical in [*major_junctions.values, sums.sum()]
    )


def mean_absolute_errors(scored, *columns):
    return scored.agg(
        *[F.avg(F.abs(F.col("violations") - F.col(c))) for c in columns]
    ).first()


def test_lags_skip_days_without_tickets_and_are_constant_over_horizon(spark):
    latest_ticket = ticket(created_datetime=export_timestamp(12), junction_name=None)
    clean_df = make_clean_df(
        spark, [*make_daily_tickets({1: 10, 2: 20, 5: 30, 9: 40}), latest_ticket]
    )
    history = features.History.of(clean_df)

    past = rows(history.past_features(), "violations", "lag_1d", "rolling_3d_avg")
    future = history.future_features(panel.latest_date(clean_df))

    assert past == [(10, 25, 25), (20, 10, 10), (30, 20, 15), (40, 30, 20)]
    assert rows(future, "lag_1d", "rolling_3d_avg", "jh_avg") == [(30, 20, 25)] * 168
    assert rows(future, "date", "day_name")[0] == (datetime.date(2025, 1, 13), "Monday")


def test_holdout_counts_do_not_leak_into_same_day_or_earlier_features(spark):
    def build_features(count_on_day_20: int):
        known_junction_tickets = make_daily_tickets(
            {1: 3, 13: 5, 14: 2, 20: count_on_day_20}
        )
        new_junction_tickets = make_daily_tickets({19: 4}, junction_name="New Gate")
        return features.leak_free_features(
            make_clean_df(spark, known_junction_tickets + new_junction_tickets)
        ).drop("violations")

    baseline = build_features(1)

    assert rows(baseline) == rows(build_features(90))
    assert [row[1:] for row in rows(baseline, "date", "split", "junction_avg")] == [
        *[("train", 4.0)] * 2,
        *[("test", 4.0)] * 2,
    ]


def test_error_metrics_match_hand_calculated_values(spark):
    scored = make_df(
        spark, [(0, 1.0), (2, 1.0), (4, 5.0)], "violations long, guess double"
    )

    metrics = evaluation.compare_methods(scored, {"guess": F.col("guess")})
    zero_target_metrics = evaluation.compare_methods(
        scored.where("violations = 0"), {"guess": F.col("guess")}
    )

    assert rows(metrics) == [("guess", 3, 1.0, 1.0, 0.625, 37.5)]
    assert rows(zero_target_metrics, "r2", "mape") == [(None, 0.0)]


def test_model_outperforms_mean_baselines_on_both_splits(trained):
    _, training = trained

    for split in (features.TRAIN, features.TEST):
        split_df = training.scored.where(F.col("split") == split)
        model_mae, junction_mae, hourly_mae = mean_absolute_errors(
            split_df, "prediction", "junction_avg", "jh_avg"
        )
        assert model_mae < 0.75 * junction_mae
        assert model_mae < 0.96 * hourly_mae


def test_stored_metrics_baselines_and_document_match_predictions(trained):
    run, training = trained
    test = (
        training.scored.where("split = 'test'")
        .select("violations", "prediction")
        .toPandas()
    )
    errors = (test.violations - test.prediction).abs()

    metrics = forecasting.store_metrics(run, training).first()
    baselines = dict(rows(forecasting.store_baselines(run, training), "method", "mae"))

    assert (
        1000
        <= metrics.test_size
        == len(test)
        == metrics.panel_rows - metrics.train_size
    )
    assert 0.15 <= metrics.test_size / metrics.panel_rows <= 0.25
    assert metrics.test_mae == round(errors.mean(), 4)
    assert metrics.test_rmse == round(np.sqrt((errors**2).mean()), 4)
    assert metrics.test_r2 == round(
        1 - (errors**2).mean() / test.violations.var(ddof=0), 4
    )
    assert metrics.test_mape == round((errors / test.violations).mean() * 100, 1)
    expected_reduction = (1 - metrics.test_mae / metrics.baseline_naive_mae) * 100
    assert metrics.mae_reduction_pct == pytest.approx(expected_reduction, abs=0.06)
    expected_maes = (
        metrics.baseline_naive_mae,
        metrics.baseline_ma_mae,
        metrics.test_mae,
    )
    assert [baselines[name] for name in evaluation.METHODS] == pytest.approx(
        expected_maes, abs=0.0051
    )
    document = run.store.read_document(METRICS_DOCUMENT)
    assert document["scores"]["test_mae"] == metrics.test_mae
    assert document["settings"]["trees"] == 800
    assert document["trees_grown"] == training.model.trees.getNumTrees
    assert document["features"] == list(features.FEATURES)


def test_feature_importances_are_ranked_and_normalized(trained):
    ranks, importances = zip(
        *rows(forecasting.store_importance(*trained), "rank", "importance"), strict=True
    )

    assert ranks == tuple(range(1, 24))
    assert list(importances) == sorted(importances, reverse=True)
    assert importances[-1] >= 0
    assert sum(importances) == pytest.approx(1)


def test_dominant_feature_ranks_first_with_its_variance_share(spark, trained):
    # The two flags are nearly independent, so each one's importance is its share of the variance.
    target = 20 * F.col("is_weekend") + 5 * (F.col("month") == 1).cast("int")
    examples = trained[1].rows.withColumn("violations", target)
    variance_share = examples.agg(
        F.var_pop(20 * F.col("is_weekend")) / F.var_pop(target)
    ).first()[0]
    zeroed_correlated_features = dict.fromkeys(["day_num", "day_sin"], F.lit(0))

    model = Forecaster.fit(
        examples.withColumns(zeroed_correlated_features),
        BoostingSettings(feature_share=1.0),
    )

    top = model.importances(spark).where("rank = 1").first()
    assert (top.feature, top.importance) == (
        "is_weekend",
        pytest.approx(variance_share, abs=0.02),
    )


def test_per_tree_error_reductions_match_training_loss_decrease(spark, trained):
    examples = trained[1].rows
    settings = BoostingSettings(trees=4, depth=3, row_share=1.0, validation_share=0.0)

    model = Forecaster.fit(examples, settings)

    assembler = VectorAssembler(inputCols=list(features.FEATURES), outputCol="features")
    errors = model.trees.evaluateEachIteration(assembler.transform(examples), "squared")
    variance, row_count = examples.agg(F.var_pop("violations"), F.count("*")).first()
    reductions = dict(
        rows(model.error_reductions(spark).groupBy("tree").sum("reduction"))
    )
    assert model.trees_grown == 4
    assert list(reductions.values()) == pytest.approx(
        -np.diff([variance, *errors]) * row_count, rel=1e-6
    )


def test_predictions_cover_horizon_with_non_negative_counts_near_hourly_means(trained):
    predictions = forecasting.store_predictions(*trained).toPandas()

    assert predictions.groupby("junction_name").size().tolist() == [168] * 20
    assert predictions.predicted_violations.min() >= 0
    assert 0.5 < predictions.predicted_violations.sum() / predictions.jh_avg.sum() < 2


def test_training_is_independent_of_row_order(trained):
    examples = trained[1].scored.drop("prediction")
    settings = BoostingSettings(trees=3, depth=5)

    model_a, model_b = (
        Forecaster.fit(examples.repartition(n), settings) for n in (1, 5)
    )

    assert rows(model_a.score(examples), "prediction") == rows(
        model_b.score(examples), "prediction"
    )


def test_fit_checkpoints_feature_vectors_without_changing_predictions(
    trained, monkeypatch
):
    examples = trained[1].rows
    settings = BoostingSettings(trees=3, depth=4, validation_share=0.0)
    original_fit, plan_roots = GBTRegressor.fit, []

    def spy_fit(regressor, vectors):
        plan_roots.append(vectors._jdf.queryExecution().optimizedPlan().nodeName())
        return original_fit(regressor, vectors)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    model = Forecaster.fit(examples, settings)
    for method in ("withMetadata", "checkpoint"):
        monkeypatch.setattr(type(examples), method, lambda vectors, *_: vectors)
    model_without_checkpoint = Forecaster.fit(examples, settings)

    assert plan_roots[0] == "LogicalRDD" != plan_roots[1]
    assert rows(model.score(examples)) == rows(model_without_checkpoint.score(examples))


def test_empty_training_set_falls_back_to_hourly_mean(spark, tmp_path):
    slots = features.History.of(
        make_clean_df(spark, make_daily_tickets({6: 3}))
    ).past_features()
    with pytest.raises(MissingInputError, match="train"):
        Forecaster.load(spark, str(tmp_path))

    Forecaster.fit(slots.limit(0), BoostingSettings()).save(spark, str(tmp_path))
    model = Forecaster.load(spark, str(tmp_path))

    assert model.score(slots).first().prediction is None
    assert model.predict_counts(slots).first().predicted_violations == 3
    assert rows(model.importances(spark), "importance") == [(0.0,)] * 23


def test_model_outperforms_baselines_on_holdout_week(spark, largest_dir, tmp_path):
    scored = forecasts.holdout_forecaster(spark, largest_dir, str(tmp_path))

    model_mae, junction_mae, hourly_mae = mean_absolute_errors(
        scored, "prediction", "junction_avg", "jh_avg"
    )

    assert scored.count() >= 1000
    assert model_mae < junction_mae
    assert model_mae < hourly_mae
    reported = TableStore(spark, tmp_path).read_document("holdout_errors.json")
    assert reported["prediction"]["mae"] == pytest.approx(model_mae)


def test_rate_model_outperforms_mean_and_seasonal_naive_on_holdout_week(
    spark, largest_dir, tmp_path
):
    counts = materialize(
        panel.hourly_panel(common.read_clean_tickets(spark, largest_dir)), "panel"
    )
    train_df = materialize(
        counts.where(F.datediff(panel.latest_date(counts), "date") >= 7), "panel"
    )

    RateModel.fit(train_df, RateSettings()).save(spark, str(tmp_path / "model.json"))
    forecast = RateModel.load(spark, str(tmp_path / "model.json")).forecast(train_df)

    methods = "expected_violations", "history_rate", "same_hour_last_week"
    holdout_df = forecast.join(panel.zero_fill_panel(counts), panel.SLOT_KEYS)
    rmse = dict(
        rows(
            evaluation.compare_methods(holdout_df, {m: F.col(m) for m in methods}),
            "method",
            "rmse",
        )
    )
    assert min(rmse, key=rmse.get) == "expected_violations"


def test_rate_model_coefficients_are_scale_invariant(spark, data_dir):
    counts = materialize(
        panel.hourly_panel(common.read_clean_tickets(spark, data_dir)), "panel"
    )
    scaled_counts = counts.withColumn("violations", F.col("violations") * 1000)
    defaults = RateSettings()

    model = RateModel.fit(counts, defaults)
    scaled_model = RateModel.fit(
        scaled_counts, replace(defaults, smoothing=defaults.smoothing * 1000)
    )

    assert scaled_model.coefficients == pytest.approx(model.coefficients, abs=1e-3)


def test_forecast_covers_all_junctions_and_stays_near_historical_rate(spark, data_dir):
    zero_filled = forecasts.zero_filled_panel(spark, data_dir)
    rates = dict(rows(zero_filled.groupBy("junction_name").avg("violations")))

    forecast = forecasts.forecast_all_junctions(spark, data_dir).toPandas()

    assert len(forecast) == 168 * len(rates)
    np.testing.assert_allclose(forecast.history_rate, forecast.junction_name.map(rates))
    assert np.isfinite(forecast.expected_violations).all()
    assert forecast.expected_violations.min() >= 0
    assert is_near_historical_rate(forecast)


@pytest.mark.parametrize("intercept", [-1.0, 1.0])
def test_biased_rate_model_fails_historical_rate_check(spark, data_dir, intercept):
    counts = materialize(
        panel.hourly_panel(common.read_clean_tickets(spark, data_dir)), "panel"
    )

    assert not is_near_historical_rate(
        RateModel(intercept, {}, RateSettings()).forecast(counts).toPandas()
    )


def test_rate_model_is_robust_to_outlier_dates_and_data_gaps(spark, data_dir):
    counts = panel.hourly_panel(common.read_clean_tickets(spark, data_dir))
    outlier_dates = [datetime.date(2019, 5, 5), datetime.date(2026, 5, 5)]
    irregular_df = counts.where("month(date) <> 2").union(
        make_hourly_panel(spark, dict.fromkeys(outlier_dates, 1))
    )
    irregular_df = materialize(irregular_df, "panel")

    assert is_near_historical_rate(
        RateModel.fit(irregular_df, RateSettings()).forecast(irregular_df).toPandas()
    )


def test_rate_model_training_includes_earliest_weeks(spark):
    # Swapping the weekdays of weeks two and three leaves later weeks' history features unchanged.
    def fit_with_shift(shift: int) -> RateModel:
        days = [0, 1, 8 + shift, 16 - shift, *range(21, 70)]
        dates = [datetime.date(2025, 1, 6) + datetime.timedelta(day) for day in days]
        return RateModel.fit(
            make_hourly_panel(spark, dict.fromkeys(dates, 50)), RateSettings()
        )

    assert fit_with_shift(0).coefficients != pytest.approx(
        fit_with_shift(1).coefficients, abs=1e-3
    )


@pytest.mark.parametrize(
    "days", [[0], [*range(30), 400]], ids=["one day", "a stray late date"]
)
def test_rate_model_stays_near_historical_rate_on_sparse_history(spark, days):
    dates = [datetime.date(2025, 1, 1) + datetime.timedelta(day) for day in days]
    counts = make_hourly_panel(spark, dict.fromkeys(dates, 50))

    forecast = RateModel.fit(counts, RateSettings()).forecast(counts)

    predicted, historical = (
        forecast.groupBy().sum("expected_violations", "history_rate").first()
    )
    assert 0.5 < predicted / historical < 2


def test_high_volume_alerts_flag_recurring_spikes_not_one_offs_or_unseen_hours(spark):
    mondays = [
        datetime.date(2025, 1, 6) + datetime.timedelta(weeks=n) for n in (0, 1, 3, 4)
    ]
    one_off_spike = {datetime.date(2025, 1, 9): 500}

    alerts_df = alerts.forecast_high_volume_hours(
        make_hourly_panel(spark, dict.fromkeys(mondays, 30) | one_off_spike)
    )

    assert rows(alerts_df) == [
        ("a", datetime.date(2025, 2, 10), 9, "Monday", 24, 0, 0.8, 2, "Watch")
    ]
    assert alerts.forecast_high_volume_hours(
        make_hourly_panel(spark, one_off_spike)
    ).isEmpty()


def test_alerted_hours_exceed_threshold_more_often_in_holdout_week(spark, largest_dir):
    counts = materialize(
        panel.hourly_panel(common.read_clean_tickets(spark, largest_dir)), "panel"
    )
    is_train = F.datediff(panel.latest_date(counts), "date") >= 7
    zero_filled = panel.zero_fill_panel(counts)
    p90 = F.percentile("violations", 0.9).alias("limit")
    thresholds = zero_filled.where(is_train).groupBy("junction_name").agg(p90)

    alerts_df = alerts.forecast_high_volume_hours(
        materialize(counts.where(is_train), "panel")
    )

    holdout_df = (
        zero_filled.where(~is_train)
        .join(thresholds, "junction_name")
        .join(alerts_df, panel.SLOT_KEYS, "left")
    )
    exceedance_rate = F.avg((F.col("violations") > F.col("limit")).cast("int"))
    rates = dict(
        rows(holdout_df.groupBy(F.col("severity").isNotNull()).agg(exceedance_rate))
    )
    assert rates[True] > 0.25
    assert rates[True] > 10 * rates[False]
