"""Station metrics: priority, staffing, enforcement lag, backlog, offences and distinct counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.functions.labels import UNKNOWN_LABEL, canonical_label
from kerbwatch.functions.numeric import (
    required_officers,
    percent_of_max,
    round_half_even,
    fraction_of_max,
    split_for_stable_sum,
)
from kerbwatch.functions.times import NIGHT_HOURS, UTC, WEEKEND_DAYS, local_date
from kerbwatch.operators.hotspots import UNKNOWN
from kerbwatch.operators.profiles import profile_groups
from kerbwatch.operators.quantiles import compute_exact_quantiles
from kerbwatch.operators.ranking import global_aggregate, rank_rows
from kerbwatch.sources.scratch import materialize

# Priority score weights for each max-normalized metric and for the weekend ratio.
PRIORITY_WEIGHTS = {
    "total_violations": 40,
    "violations_per_officer": 30,
    "unique_junctions": 20,
}
WEEKEND_WEIGHT = 10

# Recommend one officer for every LOAD_PER_OFFICER violations per current officer, up to the cap.
LOAD_PER_OFFICER, MOST_OFFICERS = 50, 10

# HyperLogLog (HLL) sketch names and their source columns. 2**14 registers give about 0.8% error.
_DISTINCT_COLUMNS = {
    "officers": "created_by_id",
    "junctions": "junction_name",
    "vehicles": "vehicle_number",
}
_SKETCH_BITS = 14


def _filter_non_null_stations(clean_df: DataFrame) -> DataFrame:
    return clean_df.filter(F.col("police_station").isNotNull())


def compute_station_metrics(clean_df: DataFrame) -> DataFrame:
    """Compute workload, closure, coverage and temporal metrics for each station.

    If the closure columns are missing, the unactioned count is zero and the lag is null.
    """
    lag = F.lit(None).cast("double")
    is_unactioned = F.lit(False)
    if "enforcement_lag_hours" in clean_df.columns:
        lag = F.col("enforcement_lag_hours")
    if "unactioned_violation" in clean_df.columns:
        is_unactioned = F.col("unactioned_violation")
    lag_coarse, lag_fine = split_for_stable_sum(lag)
    profiles = profile_groups(
        _filter_non_null_stations(clean_df),
        ["police_station"],
        totals={
            "total_violations": F.count("*"),
            "unactioned_count": F.count_if(is_unactioned),
            "timed_rows": F.count(lag),
            "lag_coarse": F.sum(lag_coarse),
            "lag_fine": F.sum(lag_fine),
            "weekend_rows": F.count_if(F.col("day_num").isin(*WEEKEND_DAYS)),
            "night_rows": F.count_if(F.col("hour").isin(*NIGHT_HOURS)),
        },
        modes={"peak_hour": "hour", "peak_day": "day_of_week"},
        distincts={
            "unique_officers": "created_by_id",
            "unique_junctions": "junction_name",
        },
    )
    total = F.col("total_violations")
    mean_lag = F.try_divide(F.col("lag_coarse") + F.col("lag_fine"), "timed_rows")
    return profiles.fillna({"peak_hour": 0, "peak_day": UNKNOWN}).select(
        "police_station",
        "total_violations",
        "unactioned_count",
        round_half_even(mean_lag, 1).alias("avg_lag_hours"),
        "unique_officers",
        "unique_junctions",
        "peak_hour",
        "peak_day",
        percent_of_max(F.col("unactioned_count"), total).alias("unactioned_pct"),
        round_half_even(F.try_divide(total, "unique_officers"), 1).alias(
            "violations_per_officer"
        ),
        round_half_even(F.col("weekend_rows") / total, 3).alias("weekend_ratio"),
        round_half_even(F.col("night_rows") / total, 3).alias("night_ratio"),
    )


def rank_stations_by_priority(clean_df: DataFrame) -> DataFrame:
    """Rank stations by relative priority score and recommend an officer count for each."""
    stations = materialize(compute_station_metrics(clean_df), "stations")
    weighted_sum = sum(
        fraction_of_max(F.col(metric), global_aggregate(stations, F.max(metric)))
        * weight
        for metric, weight in PRIORITY_WEIGHTS.items()
    )
    score = round_half_even(weighted_sum + F.col("weekend_ratio") * WEEKEND_WEIGHT, 1)
    ranked_df = rank_rows(
        stations.withColumn("priority_score", score),
        [F.desc("priority_score"), "police_station"],
        "priority_rank",
    )
    officers = required_officers(
        F.col("violations_per_officer"), LOAD_PER_OFFICER, MOST_OFFICERS
    )
    return ranked_df.withColumn("recommended_officers", officers)


def compute_lag_quantiles(clean_df: DataFrame) -> DataFrame:
    """Compute the exact median, p75, p90 and maximum enforcement lag for each station."""
    lag = F.col("enforcement_lag_hours")
    lags = materialize(
        _filter_non_null_stations(clean_df).select("police_station", lag), "lags"
    )
    totals = lags.groupBy("police_station").agg(
        F.count("*").alias("total_violations"),
        F.count(lag).alias("timed_rows"),
        F.count_if(lag < 0).alias("negative_lags"),
    )
    probabilities = {
        "median_hours": 0.5,
        "p75_hours": 0.75,
        "p90_hours": 0.9,
        "max_hours": 1.0,
    }
    quantiles = compute_exact_quantiles(
        lags, "police_station", "enforcement_lag_hours", probabilities
    )
    return totals.join(quantiles, "police_station", "left")


def estimate_monthly_lag_quantiles(
    clean_df: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate monthly enforcement lag quantiles with mergeable sketches, within ``rank_error``."""
    lag = F.col("enforcement_lag_hours")
    probabilities = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    estimates = F.percentile_approx(
        lag, list(probabilities.values()), round(1 / rank_error)
    )
    monthly_quantiles = clean_df.groupBy(
        F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count(lag).alias("timed_rows"),
        *[estimates[index].alias(name) for index, name in enumerate(probabilities)],
    )
    return monthly_quantiles.filter(F.col("timed_rows") > 0)


def compute_unactioned_backlog(clean_df: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Count tickets opened and closed per station and day, with the end-of-day backlog.

    A closure dated before its ticket is counted on the ticket's creation date. ``time_zone`` must
    match the time zone used to clean the table.
    """
    actioned_at = F.col("action_taken_timestamp")
    closing_date = F.when(
        actioned_at.isNotNull(), F.greatest(local_date(actioned_at, time_zone), "date")
    )
    event_dates = F.when(F.col("date").isNotNull(), F.array("date", closing_date))
    daily_counts = (
        _filter_non_null_stations(clean_df)
        .select("police_station", F.posexplode(event_dates).alias("is_closing", "date"))
        .dropna(subset="date")
        .groupBy("police_station", "date")
        .agg(
            F.sum(1 - F.col("is_closing")).alias("opened"),
            F.sum("is_closing").alias("closed"),
        )
    )
    running_window = Window.partitionBy("police_station").orderBy("date")
    return daily_counts.withColumn(
        "backlog", F.sum(F.col("opened") - F.col("closed")).over(running_window)
    )


def count_labels_by_station(clean_df: DataFrame) -> DataFrame:
    """Count tickets per station and offence label: in total, as primary, and with other labels."""
    raw_labels = F.col("violation_list")
    labels = F.when(
        F.size(raw_labels) > 0,
        F.array_distinct(F.transform(raw_labels, canonical_label)),
    )
    label_counts = (
        _filter_non_null_stations(clean_df)
        .select(
            "police_station", labels.otherwise(F.lit([UNKNOWN_LABEL])).alias("labels")
        )
        .select("*", F.posexplode_outer("labels").alias("position", "label"))
        .groupBy("police_station", "label")
        .agg(
            F.count("*").alias("violations"),
            F.count_if(F.col("position") == 0).alias("as_primary"),
            F.count_if(F.size("labels") > 1).alias("with_others"),
        )
    )
    label_counts = materialize(label_counts, "label-mix")
    # Every ticket has exactly one primary label, so this sum is the station's ticket count.
    ticket_counts = label_counts.groupBy("police_station").agg(
        F.sum("as_primary").alias("tickets")
    )
    station_pct = F.col("violations") / F.col("tickets") * 100
    return (
        label_counts.join(ticket_counts, "police_station")
        .withColumn("station_pct", station_pct)
        .drop("tickets")
    )


def build_daily_sketches(clean_df: DataFrame) -> DataFrame:
    """Build mergeable HLL sketches of officers, junctions and vehicles per station and date."""

    def build_sketch(column: str) -> Column:
        # Hash values first: HLL sketches ignore empty strings, which are valid values here.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    return (
        _filter_non_null_stations(clean_df)
        .groupBy("police_station", "date")
        .agg(
            F.count("*").alias("violations"),
            *[
                build_sketch(column).alias(name)
                for name, column in _DISTINCT_COLUMNS.items()
            ],
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct count estimates per station and overall (null station)."""
    aggregations = [
        F.coalesce(F.sum("violations"), F.lit(0)).alias("violations"),
        *[F.hll_union_agg(name).alias(name) for name in _DISTINCT_COLUMNS],
    ]
    stations = sketches.groupBy("police_station").agg(*aggregations)
    rollup_df = stations.unionByName(
        stations.agg(*aggregations), allowMissingColumns=True
    )
    return rollup_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in _DISTINCT_COLUMNS}
    )
