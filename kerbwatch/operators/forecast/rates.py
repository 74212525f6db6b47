"""Forecast expected hourly violations per junction from time series that include zero-count hours.

A model trained only on hours with violations overestimates low-activity hours, so this Poisson
regression is trained on all hours. It uses each junction's long-run rate as a baseline and fits
coefficients for hourly seasonality, weekday seasonality and recent trend, each computed strictly
before the target week to avoid leakage.

Every historical week supplies labels. A week's exposure is based on its total feed volume, and
trends are normalised by feed volume too. Outages and outlier dates, which produce zero counts at
all junctions at once, therefore do not bias the model.
"""

from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbwatch.errors import MissingInputError
from kerbwatch.functions import times
from kerbwatch.functions.numeric import clamp
from kerbwatch.operators.forecast.panel import (
    SLOT_KEYS,
    expand_future_hours,
    latest_date,
    totals_by,
)
from kerbwatch.operators.ranking import global_aggregate
from kerbwatch.partitioning import spread
from kerbwatch.sources import files
from kerbwatch.sources.scratch import materialize

# Under eight days of data yields no training examples, so both seasonal features get unit weight.
_UNTRAINED_WEIGHTS = {"hour_pattern": 1.0, "weekday_pattern": 1.0}

# Quantisation step for log-ratio features; smaller than their noise at most junctions.
_FEATURE_STEP = 0.25

# Clamp limit that keeps the exponential finite and positive for any fitted coefficients.
_LARGEST_LOG_FACTOR = 30.0

# Index of the forecast week. Historical weeks run up to 0, which ends on the latest date.
_NEXT_WEEK = 1
_HOURS_PER_WEEK = 7 * 24


@dataclass(frozen=True)
class RateSettings:
    """Hyperparameters for the rate model.

    :param recent_weeks: lookback window that the trend feature compares with the full history.
    :param smoothing: pseudocount added to the seasonal and trend ratios to stabilise sparse data.
    """

    recent_weeks: int = 4
    smoothing: float = 12.0
    ridge: float = 1e-4
    iterations: int = 50


def _weekly_histories(panel: DataFrame, settings: RateSettings) -> DataFrame:
    """Return one row per junction and week after its first, with that week's hourly ``counts``.

    The other metrics are running sums over preceding weeks. The number of weeks bounds both the
    size of each window partition and the weekly feed totals, which are replicated to every junction.
    """
    week_index = -F.floor(F.datediff(latest_date(panel), "date") / 7)
    weekly_counts = panel.withColumn("week", week_index).groupBy(
        "junction_name", "week"
    )
    weekly_counts = weekly_counts.agg(
        F.sum("violations").alias("total"),
        totals_by("hour", 24).alias("by_hour"),
        totals_by("day_num", 7).alias("by_day"),
        F.map_from_entries(
            F.collect_list(F.struct(_hour_of_week(), "violations"))
        ).alias("counts"),
    )
    weekly_counts = materialize(weekly_counts, "weeks")
    feed_totals = weekly_counts.groupBy("week").agg(F.sum("total").alias("feed"))
    feed_totals = feed_totals.union(
        panel.sparkSession.range(1).select(F.lit(_NEXT_WEEK), F.lit(0))
    )
    junction_weeks = (
        weekly_counts.select("junction_name")
        .distinct()
        .withColumn(
            "weeks",
            global_aggregate(feed_totals, F.collect_list(F.struct("week", "feed"))),
        )
        .select("junction_name", F.inline("weeks"))
    )
    junction_window = Window.partitionBy("junction_name").orderBy("week")
    history_window = junction_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = junction_window.rangeBetween(-settings.recent_weeks, -1)

    def cumulative_array_sum(name: str, length: int) -> Column:
        return F.array(
            *[F.sum(F.col(name)[i]).over(history_window) for i in range(length)]
        )

    histories = junction_weeks.join(
        weekly_counts, ["junction_name", "week"], "left"
    ).withColumns(
        {
            "total": F.sum("total").over(history_window),
            "recent": F.coalesce(F.sum("total").over(recent_window), F.lit(0)),
            "feed_total": F.sum("feed").over(history_window),
            "feed_recent": F.coalesce(F.sum("feed").over(recent_window), F.lit(0)),
            "by_hour": cumulative_array_sum("by_hour", 24),
            "by_day": cumulative_array_sum("by_day", 7),
        }
    )
    return histories.filter(F.col("total") > 0)


def _hour_of_week() -> Column:
    return F.col("day_num") * 24 + F.col("hour")


def _feature_columns(settings: RateSettings) -> dict[str, Column]:
    """Build the slot features, deliberately quantised so that many slots share a feature vector."""
    total = F.col("total")
    pseudocount = settings.smoothing

    def log_ratio(observed: Column, expected: Column) -> Column:
        return (
            F.rint(
                F.log((observed + pseudocount) / (expected + pseudocount))
                / _FEATURE_STEP
            )
            * _FEATURE_STEP
        )

    hour_sin, hour_cos = times.cyclical_encoding(F.col("hour"), 24)
    return {
        "hour_pattern": log_ratio(F.get("by_hour", "hour") * 24, total),
        "weekday_pattern": log_ratio(F.get("by_day", "day_num") * 7, total),
        "trend": log_ratio(
            F.col("recent"), total / F.col("feed_total") * F.col("feed_recent")
        ),
        "hour_sin": hour_sin,
        "hour_cos": hour_cos,
        "is_peak_hour": times.is_peak(F.col("hour")).cast("double"),
    }


@dataclass(frozen=True)
class RateModel:
    """Log-linear model of a slot's rate relative to its junction's long-run rate."""

    intercept: float
    coefficients: dict[str, float]
    settings: RateSettings

    @classmethod
    def fit(cls, panel: DataFrame, settings: RateSettings) -> "RateModel":
        """Fit a single model across all junctions and weeks of a materialized panel.

        Poisson counts are additive, so slots with identical features are aggregated into one example
        without changing the fit. The training set therefore barely grows with the input size.
        Fitting weighted ratios instead of counts with an offset lets the solver converge at any scale.
        """
        features = _feature_columns(settings)
        slot_violations = F.coalesce(
            F.try_element_at("counts", _hour_of_week()), F.lit(0)
        )
        exposure = F.sum(
            F.col("total") / F.col("feed_total") * F.col("feed") / _HOURS_PER_WEEK
        )
        examples = (
            _weekly_histories(panel, settings)
            .filter(F.col("week") < _NEXT_WEEK)
            .transform(spread, "junction_name")
            .withColumn("day_num", F.explode(F.lit(list(range(7)))))
            .withColumn("hour", F.explode(F.lit(list(range(24)))))
            .withColumns(features)
            .groupBy(*features)
            .agg(
                (F.sum(slot_violations) / exposure).alias("label"),
                exposure.alias("exposure"),
            )
        )
        examples = materialize(examples, "rate-examples")
        if examples.isEmpty():
            return cls(0.0, _UNTRAINED_WEIGHTS, settings)
        regression = GeneralizedLinearRegression(
            family="poisson",
            weightCol="exposure",
            regParam=settings.ridge,
            maxIter=settings.iterations,
            tol=1e-2,
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = regression.fit(assembler.transform(examples))
        coefficients = dict(
            zip(features, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(model.intercept, coefficients, settings)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON document."""
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RateModel":
        """Load a model written by :meth:`save`."""
        payload = files.read_json(spark, path)
        if payload is None:
            raise MissingInputError(
                f"No rate model is saved at {path}; train one first"
            )
        return cls(
            payload["intercept"],
            payload["coefficients"],
            RateSettings(**payload["settings"]),
        )

    def forecast(self, panel: DataFrame) -> DataFrame:
        """Predict hourly ``expected_violations`` per junction for the week after a materialized panel.

        The output also includes ``history_rate``, the junction's mean over all hours of the panel.
        """
        features = _feature_columns(self.settings)
        terms = (features[name] * weight for name, weight in self.coefficients.items())
        log_factor = sum(terms, F.lit(self.intercept))
        factor = F.exp(clamp(log_factor, -_LARGEST_LOG_FACTOR, _LARGEST_LOG_FACTOR))
        history_days = global_aggregate(
            panel, F.datediff(F.max("date"), F.min("date")) + 1
        )
        histories = (
            _weekly_histories(panel, self.settings)
            .filter(F.col("week") == _NEXT_WEEK)
            .withColumn("history_rate", F.col("total") / (history_days * 24))
        )
        expected = (F.col("history_rate") * factor).alias("expected_violations")
        return expand_future_hours(histories, latest_date(panel)).select(
            *SLOT_KEYS, "history_rate", expected
        )
