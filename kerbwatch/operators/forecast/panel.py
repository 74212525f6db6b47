"""Hourly panel data: violation counts per junction, date and hour."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.operators.ranking import global_aggregate
from kerbwatch.partitioning import spread

SLOT_KEYS = ["junction_name", "date", "hour"]

# Maps each lag feature to its window size, counted in preceding days with violations.
LAG_DAYS = {"rolling_3d_avg": 3, "rolling_7d_avg": 7, "lag_1d": 1}


def as_panel(counts: DataFrame) -> DataFrame:
    """Project per-slot ``violations`` to the panel schema, adding weekday and month columns."""
    calendar_cols = [F.weekday("date").alias("day_num"), F.month("date").alias("month")]
    return counts.select(*SLOT_KEYS, *calendar_cols, "violations")


def hourly_panel(clean_df: DataFrame) -> DataFrame:
    """Count tickets per junction name, date and hour. Hours with no tickets have no row."""
    tickets = clean_df.filter(F.col("junction_name").isNotNull())
    # Drop null dates via their zero count, since filtering on the date would parse it twice.
    counts = tickets.groupBy(SLOT_KEYS).agg(F.count("date").alias("violations"))
    return as_panel(counts.filter(F.col("violations") > 0))


def latest_date(df: DataFrame) -> Column:
    """Return the maximum ``date``, used as the forecast origin instead of the current date."""
    return global_aggregate(df, F.max("date"))


def expand_future_hours(
    df: DataFrame, last_date: Column, horizon_days: int = 7
) -> DataFrame:
    """Explode each junction's row into one row per hour of the horizon after ``last_date``."""
    hour_offset = F.col("slot")
    date = F.date_add(last_date, (hour_offset / 24).cast("int") + 1)
    return (
        spread(df, "junction_name")
        .withColumn(
            "slot", F.explode(F.sequence(F.lit(0), F.lit(horizon_days * 24 - 1)))
        )
        .withColumns({"date": date, "hour": hour_offset % 24})
        .withColumn("day_num", F.weekday("date"))
        .drop("slot")
    )


def totals_by(index_col: str, num_values: int) -> Column:
    """Aggregate violations into an array of totals indexed by hour or weekday number."""
    sum_exprs = (
        f"sum(if({index_col} = {value}, violations, 0))" for value in range(num_values)
    )
    return F.array(*map(F.expr, sum_exprs))


def daily_lags(panel: DataFrame) -> DataFrame:
    """Compute rolling means of each junction's daily totals over preceding dates with violations."""
    daily_totals = panel.groupBy("junction_name", "date").agg(
        F.sum("violations").alias("total")
    )
    window = Window.partitionBy("junction_name").orderBy("date")
    rolling_means = {
        name: F.avg("total").over(window.rowsBetween(-n, -1))
        for name, n in LAG_DAYS.items()
    }
    return daily_totals.withColumns(rolling_means).drop("total")


def zero_fill_panel(panel: DataFrame) -> DataFrame:
    """Zero-fill each junction over a materialized panel's full date range and add calendar lags.

    Gaps are filled and lags computed at daily grain. Rows are exploded to hourly grain only at
    the end, so the much larger hourly table is never shuffled.
    """
    date_range = global_aggregate(panel, F.sequence(F.min("date"), F.max("date")))
    panel = spread(panel, "junction_name")
    junction_dates = (
        panel.select("junction_name").distinct().withColumn("period", date_range)
    )
    daily_df = junction_dates.select(
        "junction_name", F.explode("period").alias("date")
    ).join(
        panel.groupBy("junction_name", "date").agg(
            totals_by("hour", 24).alias("counts")
        ),
        ["junction_name", "date"],
        "left",
    )
    hourly_counts = F.coalesce("counts", F.array_repeat(F.lit(0), 24))
    window = Window.partitionBy("junction_name").orderBy("date")
    lagged_df = daily_df.select(
        "junction_name",
        "date",
        hourly_counts.alias("today"),
        F.lag(hourly_counts, 1).over(window).alias("yesterday"),
        F.lag(hourly_counts, 7).over(window).alias("last_week"),
    )
    return lagged_df.select(
        "*", F.posexplode("today").alias("hour", "violations")
    ).select(
        *SLOT_KEYS,
        "violations",
        F.get("yesterday", "hour").alias("same_hour_yesterday"),
        F.get("last_week", "hour").alias("same_hour_last_week"),
    )


def compare_panels(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join two panels on the slot keys and set ``change_type`` where counts differ."""
    old_count = F.col("old_violations")
    new_count = F.col("new_violations")
    change_type = (
        F.when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
    )
    return (
        old_df.select(*SLOT_KEYS, F.col("violations").alias("old_violations"))
        .join(
            new_df.select(*SLOT_KEYS, F.col("violations").alias("new_violations")),
            SLOT_KEYS,
            "full",
        )
        .fillna(0, ["old_violations", "new_violations"])
        .withColumn("change_type", F.when(old_count != new_count, change_type))
    )
