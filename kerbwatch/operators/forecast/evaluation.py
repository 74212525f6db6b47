"""Forecast error metrics and baseline comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import clamp, round_half_even
from kerbwatch.operators.forecast.features import FEATURES, TEST, TRAIN

# Maps each method to its prediction column. The moving average is based on daily totals but is
# evaluated against hourly counts, so it is a very weak baseline.
METHODS = {
    "Naive Average": "junction_avg",
    "Moving Average (7d)": "rolling_7d_avg",
    "Model": "prediction",
}


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return MAE, RMSE, R-squared and MAPE aggregates over rows with a non-null actual value.

    R-squared is null if all actuals are equal. MAPE excludes zero actuals and is 0 if none remain.
    """
    abs_error = F.abs(actual - predicted)
    mse = F.avg(abs_error * abs_error)
    return {
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(mse),
        "r2": F.when(
            F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ),
        "mape": F.coalesce(F.avg(F.try_divide(abs_error, actual)) * 100, F.lit(0.0)),
    }


def compare_methods(
    df: DataFrame, methods: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded error metrics against ``violations``, grouped by ``keys`` and ``method``."""
    predictions = F.map_from_arrays(F.lit(list(methods)), F.array(*methods.values()))
    metrics = error_metrics(F.col("violations"), F.col("predicted"))
    return (
        df.select(
            *keys, "violations", F.explode(predictions).alias("method", "predicted")
        )
        .groupBy(*keys, "method")
        .agg(
            F.count("*").alias("test_rows"),
            *[expr.alias(name) for name, expr in metrics.items()],
        )
    )


def _actuals_for_split(split: str) -> Column:
    return F.when(F.col("split") == split, F.col("violations"))


def model_metrics(scored_df: DataFrame) -> DataFrame:
    """Return one row with train and test metrics and the MAE reduction over the best baseline."""
    train = error_metrics(_actuals_for_split(TRAIN), F.col("prediction"))
    naive, moving_avg, test = (
        error_metrics(_actuals_for_split(TEST), F.col(c)) for c in METHODS.values()
    )
    best_baseline_mae = F.least(naive["mae"], moving_avg["mae"])
    mae_reduction_pct = (
        F.try_divide(best_baseline_mae - test["mae"], best_baseline_mae) * 100
    )
    test_mape = round_half_even(test["mape"], 1)
    return scored_df.agg(
        F.lit(len(FEATURES)).alias("n_features"),
        F.count("*").alias("panel_rows"),
        F.count(_actuals_for_split(TRAIN)).alias("train_size"),
        F.count(_actuals_for_split(TEST)).alias("test_size"),
        round_half_even(train["mae"], 4).alias("train_mae"),
        round_half_even(train["r2"], 4).alias("train_r2"),
        round_half_even(test["mae"], 4).alias("test_mae"),
        round_half_even(test["rmse"], 4).alias("test_rmse"),
        round_half_even(test["r2"], 4).alias("test_r2"),
        test_mape.alias("test_mape"),
        round_half_even(clamp(100 - test_mape, 0.0, 100.0), 1).alias("accuracy_pct"),
        round_half_even(naive["mae"], 4).alias("baseline_naive_mae"),
        round_half_even(moving_avg["mae"], 4).alias("baseline_ma_mae"),
        round_half_even(clamp(mae_reduction_pct, 0.0, 100.0), 1).alias(
            "mae_reduction_pct"
        ),
    )


def baseline_comparison(scored_df: DataFrame) -> DataFrame:
    """Return the test MAE of the model and both baselines: three rows, even with no test data."""
    actual = _actuals_for_split(TEST)
    errors = scored_df.agg(
        F.count(actual).alias("test_rows"),
        *[
            round_half_even(F.avg(F.abs(actual - F.col(c))), 2).alias(m)
            for m, c in METHODS.items()
        ],
    )
    mae_by_method = errors.unpivot("test_rows", list(METHODS), "method", "mae")
    return mae_by_method.select("method", "mae", "test_rows")
