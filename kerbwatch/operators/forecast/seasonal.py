"""Seasonal baseline forecast: each junction's hourly mean scaled by a day-of-week factor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.times import day_name
from kerbwatch.operators.forecast.evaluation import compare_methods
from kerbwatch.operators.forecast.features import seasonal_features, seasonal_profiles
from kerbwatch.operators.forecast.panel import (
    SLOT_KEYS,
    expand_future_hours,
    latest_date,
)


def _seasonal_estimates() -> dict[str, Column]:
    """Return three increasingly granular estimates of a slot's count from its junction profile."""
    features = seasonal_features()
    junction_mean = F.col("junction_avg")
    return {
        "junction_mean": junction_mean,
        "hour_mean": features["jh_avg"],
        "seasonal": features["jh_avg"] * (features["jd_avg"] / junction_mean),
    }


def seasonal_forecast(
    panel: DataFrame, last_date: Column, horizon_days: int = 7
) -> DataFrame:
    """Predict hourly violations per junction for the ``horizon_days`` after ``last_date``."""
    return expand_future_hours(
        seasonal_profiles(panel), last_date, horizon_days
    ).select(
        *SLOT_KEYS,
        day_name(F.col("date")).alias("day_name"),
        F.rint(_seasonal_estimates()["seasonal"])
        .cast("long")
        .alias("predicted_violations"),
    )


def backtest(panel: DataFrame, num_folds: int = 4) -> DataFrame:
    """Compute each method's errors on the last weeks of a materialized panel, using only prior data.

    Each fold is one week, and fold 1 is the latest. All folds are computed together by adding the
    fold as a grouping key.
    """
    age_days = F.datediff(latest_date(panel), "date")
    panel_with_folds = panel.withColumns(
        {
            "fold": (age_days / 7).cast("int") + 1,
            "first_date": F.date_sub("date", 6 - age_days % 7),
        }
    )
    later_folds = F.sequence(F.lit(1), F.least(F.col("fold") - 1, F.lit(num_folds)))
    train_rows = panel_with_folds.filter(F.col("fold") > 1).withColumn(
        "fold", F.explode(later_folds)
    )
    keys = ["fold", "junction_name"]
    test_rows = panel_with_folds.filter(F.col("fold") <= num_folds).join(
        seasonal_profiles(train_rows, keys), keys
    )
    return compare_methods(
        test_rows, _seasonal_estimates(), ["fold", "first_date"]
    ).select("fold", "method", "first_date", "test_rows", "mae", "rmse", "r2", "mape")
