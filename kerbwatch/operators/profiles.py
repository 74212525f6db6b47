"""Compute totals, modes and distinct counts per group in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_groups(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    modes: Mapping[str, str],
    distincts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate totals, modes and distinct counts, grouped by ``keys``.

    Spark's ``mode`` holds every distinct value of a group in one buffer. Here each value gets its
    own row instead: it is partially aggregated before the shuffle, partitioned by value, and only
    then reduced to the mode. Skewed keys therefore cost no more than any others.

    :param totals: maps output names to count or sum expressions over the group's rows.
    :param modes: maps output names to columns whose most frequent non-null value is returned.
        Ties resolve to the smallest value, and an all-null group returns null.
    :param distincts: maps output names to columns whose distinct non-null values are counted.
    """
    distincts = distincts or {}
    counted_cols = list(dict.fromkeys([*modes.values(), *distincts.values()]))
    col_index = F.col("_turn")
    value_aliases = {column: f"_value_{i}" for i, column in enumerate(counted_cols)}
    # Explode each row once per counted column. Only the first copy carries values for the totals.
    exploded = df.withColumn(
        "_turn", F.explode(F.lit(list(range(len(counted_cols)))))
    ).select(
        *keys,
        col_index,
        *[
            F.when(col_index == i, F.col(name)).alias(value_aliases[name])
            for i, name in enumerate(counted_cols)
        ],
        *[
            F.when(col_index == 0, F.col(name)).alias(name)
            for name in df.columns
            if name not in keys
        ],
    )
    value_counts = exploded.groupBy(*keys, col_index, *value_aliases.values()).agg(
        F.count("*").alias("_rows"),
        *[expr.alias(name) for name, expr in totals.items()],
    )

    def most_frequent_value(column: str) -> Column:
        value = F.col(value_aliases[column])
        candidate = F.struct(-F.col("_rows"), value.alias("value"))
        return F.min(F.when(value.isNotNull(), candidate))["value"]

    return value_counts.groupBy(*keys).agg(
        *[F.sum(F.when(col_index == 0, F.col(name))).alias(name) for name in totals],
        *[most_frequent_value(column).alias(name) for name, column in modes.items()],
        *[
            F.count(value_aliases[column]).alias(name)
            for name, column in distincts.items()
        ],
    )
