"""Global aggregates, top-k and ranking operators that avoid a full single-partition shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.sources.scratch import materialize

Ordering = Sequence[Column | str]

# monotonically_increasing_id stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1
_RANKS_PER_BLOCK = 100_000


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over the entire DataFrame as a scalar subquery."""
    return df.agg(aggregate).scalar()


def get_top_k_rows(
    df: DataFrame, order: Ordering, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows in the given order, ranked from 1.

    Each partition emits only its local top ``k``, and the window processes at most ``k`` rows.
    """
    top_k = df.orderBy(*order).limit(k)
    return top_k.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def get_most_frequent_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values with their ``violations`` and ``rank``."""
    grouped = df.filter(F.col(column).isNotNull()).groupBy(column)
    return get_top_k_rows(
        grouped.agg(F.count("*").alias("violations")), [F.desc("violations"), column], k
    )


def number_rows(df: DataFrame, order: Ordering, name: str, start: int = 1) -> DataFrame:
    """Assign consecutive row numbers. The ordering must have no ties.

    The input is sorted into range partitions and materialized to fix each row's offset within its
    partition. Only partition sizes are collected, to compute each partition's starting number.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
    }
    indexed = materialize(df.orderBy(*order).withColumns(position_cols), name)
    partition_start = F.lit(start)
    if len(indexed.inputFiles()) > 1:
        sizes = dict(indexed.groupBy("_range").count().collect())
        ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
        starts_csv = ",".join(map(str, accumulate(ordered_sizes, initial=start)))
        partition_start = F.get(
            F.split(F.lit(starts_csv), ",").cast("array<long>"), F.col("_range")
        )
    return indexed.withColumn(name, partition_start + F.col("_place")).drop(
        *position_cols
    )


def rank_rows(df: DataFrame, order: Ordering, name: str = "rank") -> DataFrame:
    """Rank all rows from 1. The ordering must have no ties."""
    return number_rows(df, order, name).withColumn(name, F.col(name).cast("int"))


def with_running_total(
    df: DataFrame, rank_col: str, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value``, ordered by ``rank_col``, to a materialized DataFrame.

    Blocks of ranks are summed independently, so only the block totals go through a single task.
    """
    bucketed = df.withColumn("_block", F.floor(F.col(rank_col) / _RANKS_PER_BLOCK))
    preceding_total = F.sum(F.sum(value)).over(Window.orderBy("_block")) - F.sum(value)
    offsets = bucketed.groupBy("_block").agg(preceding_total.alias("_before"))
    block_cumsum = F.sum(value).over(Window.partitionBy("_block").orderBy(rank_col))
    summed = bucketed.join(offsets, "_block").withColumn(
        name, F.col("_before") + block_cumsum
    )
    return summed.drop("_block", "_before")


def number_rows_by_month(
    df: DataFrame, order: Ordering, name: str, start: int = 1
) -> DataFrame:
    """Assign row numbers within each ``month_start``, scaling to months of any size.

    The offset table has only one row per calendar month, so it is safe to broadcast.
    """
    numbered = number_rows(df, ["month_start", *order], name)
    month_offsets = F.broadcast(
        numbered.groupBy("month_start").agg(F.min(name).alias("_first"))
    )
    row_number = F.col(name) - F.col("_first") + start
    return (
        numbered.join(month_offsets, "month_start")
        .withColumn(name, row_number)
        .drop("_first")
    )
