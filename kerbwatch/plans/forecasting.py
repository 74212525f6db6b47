"""Forecast jobs: train and evaluate models, and store their predictions."""

import datetime
import logging
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators import staffing
from kerbwatch.operators.forecast import evaluation, features, panel, seasonal
from kerbwatch.operators.forecast.boosting import BoostingSettings, Forecaster
from kerbwatch.operators.forecast.rates import RateModel, RateSettings
from kerbwatch.plans.run import METRICS_DOCUMENT, MODEL_FOLDER, Run, Table
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import TableStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model reloaded from storage, with its input history and feature rows."""

    model: Forecaster
    history: features.History
    rows: DataFrame
    seconds: float

    @property
    def scored(self) -> DataFrame:
        """The train and test rows with the model's raw ``prediction``."""
        return self.model.score(self.rows)


def train(run: Run) -> TrainingResult:
    """Fit the forecaster on a random 80% training split of the hourly rows, and save it."""
    start_time = time.monotonic()
    history = features.History.of(
        run.store.read(Table.CLEAN), run.settings.forecast_junctions
    )
    features_df = materialize(
        features.with_random_split(history.past_features()), "features"
    )
    model_path = run.store.path(MODEL_FOLDER)
    train_df = features_df.filter(F.col("split") == features.TRAIN)
    Forecaster.fit(train_df, run.settings.boosting).save(run.spark, model_path)
    model = Forecaster.load(run.spark, model_path)
    log.info("Grew %d of at most %d trees", model.trees_grown, model.settings.trees)
    return TrainingResult(model, history, features_df, time.monotonic() - start_time)


def store_metrics(run: Run, training: TrainingResult) -> DataFrame:
    """Store evaluation metrics as a table, and as a JSON document with model metadata."""
    metrics = run.store.write(Table.METRICS, evaluation.model_metrics(training.scored))
    scores = metrics.first().asDict()
    row_counts = {
        name: scores.pop(name) for name in ("panel_rows", "train_size", "test_size")
    }
    document = {
        "model": "gradient-boosted trees",
        "n_features": scores.pop("n_features"),
        "features": training.model.features,
        "settings": asdict(training.model.settings),
        "trees_grown": training.model.trees_grown,
        "rows": row_counts,
        "scores": scores,
        "training_seconds": round(training.seconds, 1),
        "timestamp": datetime.datetime.now(datetime.UTC).isoformat(timespec="seconds"),
    }
    run.store.write_document(METRICS_DOCUMENT, document)
    return metrics


def store_baselines(run: Run, training: TrainingResult) -> DataFrame:
    """Store a comparison of model and baseline test errors."""
    return run.store.write(
        Table.BASELINES, evaluation.baseline_comparison(training.scored)
    )


def store_importance(run: Run, training: TrainingResult) -> DataFrame:
    """Store the model's features ranked by importance."""
    return run.store.write(
        Table.IMPORTANCE, training.model.importances(run.spark), ["rank"]
    )


def store_predictions(run: Run, training: TrainingResult) -> DataFrame:
    """Store next week's hourly predictions with their input features."""
    last_date = run.settings.last_known_date(training.history.counts)
    future_df = training.history.future_features(last_date, past=training.rows)
    return run.store.write(Table.PREDICTIONS, training.model.predict_counts(future_df))


def train_and_predict(run: Run) -> DataFrame:
    """Train and save a new model and store its predictions, skipping evaluation."""
    return store_predictions(run, train(run))


def store_seasonal_predictions(run: Run) -> DataFrame:
    """Store the seasonal forecast for all junctions as the decision stage's predictions table."""
    clean_df = run.store.read(Table.CLEAN)
    last_date = run.settings.last_known_date(clean_df)
    forecast = seasonal.seasonal_forecast(panel.hourly_panel(clean_df), last_date)
    return run.store.write(Table.PREDICTIONS, forecast)


def store_schedule(run: Run) -> DataFrame:
    """Store the officers needed per forecast hour at the busiest junctions."""
    predictions = run.store.read(Table.PREDICTIONS)
    clean_df = run.store.read(Table.CLEAN)
    return run.store.write(
        Table.SCHEDULE, staffing.deployment_schedule(predictions, clean_df)
    )


def evaluate_holdout_week(
    clean_df: DataFrame, store: TableStore, settings: BoostingSettings
) -> DataFrame:
    """Fit on all junctions, holding out the last week, and report its out-of-sample errors."""
    features_df = materialize(features.leak_free_features(clean_df), "features")
    model = Forecaster.fit(
        features_df.filter(F.col("split") == features.TRAIN), settings
    )
    model.save(store.spark, store.path("holdout_forecaster"))
    scored_df = model.score(features_df.filter(F.col("split") == features.TEST)).select(
        *panel.SLOT_KEYS,
        "violations",
        "junction_avg",
        "jh_avg",
        F.greatest("prediction", F.lit(0.0)).alias("prediction"),
    )
    scored_df = store.write("holdout_scores", scored_df)

    methods = {name: F.col(name) for name in ("prediction", "junction_avg", "jh_avg")}
    comparison_rows = evaluation.compare_methods(scored_df, methods).collect()
    errors = {row.method: row.asDict() for row in comparison_rows}
    log.info("Errors on the held-out week: %s", errors)
    store.write_document("holdout_errors.json", errors)
    return scored_df


def store_expected_rates(
    clean_df: DataFrame, store: TableStore, settings: RateSettings
) -> DataFrame:
    """Fit and save the rate model for all junctions, and store its forecast for next week."""
    hourly_counts = materialize(panel.hourly_panel(clean_df), "panel")
    model = RateModel.fit(hourly_counts, settings)
    model.save(store.spark, store.path("rate_model.json"))
    return store.write("forecast_all_junctions", model.forecast(hourly_counts))
