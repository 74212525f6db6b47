"""Build the 23 model features for historical and future hourly slots."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.functions import times
from kerbwatch.functions.numeric import band, sample_std
from kerbwatch.operators.forecast.panel import (
    LAG_DAYS,
    SLOT_KEYS,
    as_panel,
    daily_lags,
    hourly_panel,
    expand_future_hours,
    latest_date,
)
from kerbwatch.operators.ranking import get_most_frequent_values, number_rows
from kerbwatch.sources.scratch import materialize

# Model inputs, in feature vector order. Count statistics are computed per junction, per junction
# and hour (jh), and per junction and day of week (jd).
FEATURES = (
    "hour",
    "day_num",
    "month",
    "is_weekend",
    "junction_id",
    "is_peak_hour",
    "time_bin",
    "hour_sin",
    "hour_cos",
    "day_sin",
    "day_cos",
    "junction_avg",
    "junction_std",
    "junction_median",
    "junction_max",
    "jh_avg",
    "jh_std",
    "jd_avg",
    "rolling_3d_avg",
    "rolling_7d_avg",
    "lag_1d",
    "peak_weekend",
    "hour_junction_interaction",
)

# Right-inclusive hour bin edges for night, morning, afternoon and evening.
TIME_BIN_EDGES = (-1, 6, 12, 18, 24)

TRAIN, TEST = "train", "test"


def seasonal_profiles(
    panel: DataFrame, keys: Sequence[str] = ("junction_name",)
) -> DataFrame:
    """Return one row of count statistics per junction: overall, ``by_hour`` and ``by_day``."""
    count = F.col("violations")
    grouping_sets = [[*keys], [*keys, "hour"], [*keys, "day_num"]]
    stats = panel.groupingSets(grouping_sets, *keys, "hour", "day_num").agg(
        F.avg(count).alias("avg"),
        sample_std(
            F.count(count), F.sum(count), F.sum(count.cast("double") * count)
        ).alias("std"),
        F.median(count).alias("median"),
        F.max(count).alias("max"),
    )

    def build_stats_map(key_col: str) -> Column:
        entry = F.when(
            F.col(key_col).isNotNull(), F.struct(key_col, F.struct("avg", "std"))
        )
        return F.map_from_entries(F.collect_list(entry))

    is_overall = F.col("hour").isNull() & F.col("day_num").isNull()
    return stats.groupBy(*keys).agg(
        *[
            F.max(F.when(is_overall, F.col(stat))).alias(f"junction_{stat}")
            for stat in ("avg", "std", "median", "max")
        ],
        build_stats_map("hour").alias("by_hour"),
        build_stats_map("day_num").alias("by_day"),
    )


def seasonal_features() -> dict[str, Column]:
    """Look up a slot's profile statistics. Unseen hours and weekdays use the junction mean."""
    hour_stats = F.try_element_at("by_hour", "hour")
    day_stats = F.try_element_at("by_day", "day_num")
    return {
        "jh_avg": F.coalesce(hour_stats["avg"], "junction_avg"),
        "jh_std": F.coalesce(hour_stats["std"], F.lit(0.0)),
        "jd_avg": F.coalesce(day_stats["avg"], "junction_avg"),
    }


def _with_features(slots: DataFrame) -> DataFrame:
    """Add feature columns to slots already joined with their junction profile and daily lags."""
    hour = F.col("hour")
    day_num = F.col("day_num")
    junction_id = F.col("junction_id")
    is_weekend = day_num.isin(*times.WEEKEND_DAYS).cast("int")
    is_peak = times.is_peak(hour).cast("int")
    hour_sin, hour_cos = times.cyclical_encoding(hour, 24)
    day_sin, day_cos = times.cyclical_encoding(day_num, 7)
    return slots.withColumns(
        {
            "month": F.month("date"),
            "is_weekend": is_weekend,
            "junction_id": junction_id.cast("int"),
            "is_peak_hour": is_peak,
            "time_bin": band(hour, TIME_BIN_EDGES, range(4)),
            "hour_sin": hour_sin,
            "hour_cos": hour_cos,
            "day_sin": day_sin,
            "day_cos": day_cos,
            **seasonal_features(),
            **{name: F.coalesce(name, "junction_avg") for name in LAG_DAYS},
            "peak_weekend": is_peak * is_weekend,
            "hour_junction_interaction": hour * junction_id,
        }
    )


@dataclass(frozen=True)
class History:
    """An hourly panel and its materialized junction profiles, each with a ``junction_id``.

    :param counts: the materialized counts of all tickets, from which the panel is derived. Tickets
        outside the panel's junctions or without a timestamp have null keys.
    """

    panel: DataFrame
    profiles: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, clean_df: DataFrame, junctions: int | None = 20) -> "History":
        """Build the history for the top ``junctions`` junctions by volume, or for all if None.

        The rest are grouped under a null name, so the date range bounds the materialized row count.
        """
        if junctions is not None:
            top_junctions = get_most_frequent_values(
                clean_df, "junction_name", junctions
            ).collect()
            junction_name = F.col("junction_name")
            is_top_junction = junction_name.isin(
                [row.junction_name for row in top_junctions]
            )
            clean_df = clean_df.withColumn(
                "junction_name", F.when(is_top_junction, junction_name)
            )
        counts = materialize(
            clean_df.groupBy(SLOT_KEYS).agg(F.count("*").alias("violations")), "counts"
        )
        panel = as_panel(counts.dropna())
        return cls(panel, _profiles_with_junction_id(panel), counts)

    def past_features(self) -> DataFrame:
        """Return the violation count and features of each panel row whose junction has a profile."""
        slots = self.panel.join(daily_lags(self.panel), ["junction_name", "date"])
        non_feature_cols = [name for name in self.panel.columns if name not in FEATURES]
        features = _with_features(slots.join(self.profiles, "junction_name"))
        return features.select(*non_feature_cols, *FEATURES)

    def future_features(
        self, last_date: Column, horizon_days: int = 7, past: DataFrame | None = None
    ) -> DataFrame:
        """Build features for every hour in the forecast horizon after ``last_date``.

        Lags are fixed at their values on each junction's latest date, so forecasts are not recursive.

        :param past: materialized :meth:`past_features` output to read the lags from, if available.
        """
        latest_lags = (
            (daily_lags(self.panel) if past is None else past)
            .groupBy("junction_name")
            .agg(*[F.max_by(name, "date").alias(name) for name in LAG_DAYS])
        )
        slots = expand_future_hours(
            self.profiles.join(latest_lags, "junction_name"), last_date, horizon_days
        )
        day_name = times.day_name(F.col("date")).alias("day_name")
        return _with_features(slots).select(
            "junction_name", "date", day_name, *FEATURES
        )


def _profiles_with_junction_id(panel: DataFrame) -> DataFrame:
    return number_rows(
        seasonal_profiles(panel), ["junction_name"], "junction_id", start=0
    )


def with_random_split(
    features: DataFrame, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add a train/test ``split`` by hashing the slot keys, so it is independent of row order.

    The features already incorporate the test counts, so target leakage makes the metrics
    optimistic. Use :func:`leak_free_features` for an unbiased evaluation.
    """
    hash_fraction = F.xxhash64(*SLOT_KEYS, F.lit(seed)) / 2.0**64 + 0.5
    return features.withColumn(
        "split", F.when(hash_fraction < test_fraction, TEST).otherwise(TRAIN)
    )


def leak_free_features(clean_df: DataFrame, test_days: int = 7) -> DataFrame:
    """Build features for all junctions, with the last ``test_days`` days as the test ``split``.

    Profiles use only training rows and lags use only earlier dates. Junctions with no training
    rows are dropped.
    """
    panel = materialize(hourly_panel(clean_df), "panel")
    is_test = F.datediff(latest_date(panel), "date") < test_days
    panel = panel.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))
    profiles = _profiles_with_junction_id(panel.filter(F.col("split") == TRAIN))
    return History(panel, profiles, panel).past_features()
