"""Compute exact quantiles for groups of any size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbwatch.sources.scratch import materialize


def compute_exact_quantiles(
    df: DataFrame, key_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per ``key_col``, ignoring null keys and values.

    Spark's ``percentile`` keeps all of a group's values in one task. Here the distinct values are
    range-partitioned across tasks. Per-partition counts identify which partitions contain the
    target positions, and only those are then scanned, each independently.

    :param quantiles: maps output column names to quantiles between 0 and 1.
    """
    value_counts = (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col, value_col)
        .agg(F.count("*").alias("rows"))
    )
    partitioned_counts = materialize(
        value_counts.repartitionByRange(key_col, value_col).withColumn(
            "range", F.spark_partition_id()
        ),
        "value-ranges",
    )
    positions = {
        name: (F.col("total") - 1) * quantile for name, quantile in quantiles.items()
    }
    target_positions = F.array(
        *[round_fn(pos) for pos in positions.values() for round_fn in (F.floor, F.ceil)]
    )

    def contains_position(position: Column) -> Column:
        return (F.col("before") <= position) & (
            position < F.col("before") + F.col("rows")
        )

    def count_preceding_rows(window: WindowSpec) -> Column:
        return F.sum("rows").over(window) - F.col("rows")

    group_window = Window.partitionBy(key_col)
    target_ranges = (
        partitioned_counts.groupBy(key_col, "range")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("total", F.sum("rows").over(group_window))
        .withColumn("before", count_preceding_rows(group_window.orderBy("range")))
        .filter(F.exists(target_positions, contains_position))
        .drop("rows")
    )
    range_window = Window.partitionBy(key_col, "range").orderBy(value_col)
    value_offsets = partitioned_counts.join(
        target_ranges, [key_col, "range"]
    ).withColumn("before", F.col("before") + count_preceding_rows(range_window))

    def value_at(position: Column) -> Column:
        return F.max(F.when(contains_position(position), F.col(value_col)))

    def interpolate(position: Column) -> Column:
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    return value_offsets.groupBy(key_col).agg(
        *[interpolate(pos).alias(name) for name, pos in positions.items()]
    )
