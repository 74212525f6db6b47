"""Deterministic sampling of an exact number of rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators.ranking import global_aggregate

# Duplicates of a row are numbered in chunks of this size to distribute the work across tasks.
_COPIES_PER_RUN = 100_000

# Samples up to this size use a broadcast join; larger ones are shuffled.
_LARGEST_BROADCAST_SAMPLE = 1_000_000


def sample_rows(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer.

    Each row gets a pseudorandom sort key by hashing its content and its index among duplicates,
    and the lowest keys are selected. Sampling is uniform, treats duplicates independently, and
    does not depend on row order or partitioning. Only hashes are shuffled; the sampled rows are
    fetched in a second scan.
    """
    columns = [df[name] for name in df.columns]
    # xxhash64 skips nulls, so add null flags to distinguish the same value in different columns.
    row_hash = F.xxhash64(*columns, *[column.isNull() for column in columns])
    hashed = df.select(row_hash.alias("content"), F.struct(*columns).alias("row"))

    # Drop keys above this threshold before sorting. The chance that too few remain is below 1e-20.
    threshold = F.try_divide(
        F.lit(size + 10 * math.sqrt(size) + 100), global_aggregate(df, F.count("*"))
    )

    def compute_sort_key(duplicate_index: Column) -> Column:
        return (
            F.xxhash64("content", duplicate_index.cast("long"), F.lit(seed)) / 2.0**64
            + 0.5
        )

    counts = hashed.groupBy("content").count()
    sampled_hashes = (
        _explode_duplicates(
            counts.filter(
                (F.col("count") > 1) | (compute_sort_key(F.lit(0)) <= threshold)
            )
        )
        .select("content", compute_sort_key(F.col("copy")).alias("lot"))
        .filter(F.col("lot") <= threshold)
        .orderBy("lot", "content")
        .limit(size)
        .groupBy("content")
        .agg(F.count("*").cast("int").alias("drawn"))
    )
    if size <= _LARGEST_BROADCAST_SAMPLE:
        sampled_hashes = F.broadcast(sampled_hashes)
    grouped = hashed.join(sampled_hashes, "content").groupBy("content", "drawn")
    return grouped.agg(F.min("row").alias("row")).select(
        F.inline(F.array_repeat("row", "drawn"))
    )


def _explode_duplicates(counts: DataFrame) -> DataFrame:
    """Explode each ``content`` hash into ``count`` rows, indexed by ``copy``."""
    starts = F.sequence(F.lit(0), F.col("count") - 1, F.lit(_COPIES_PER_RUN))
    chunks = counts.withColumn("start", F.explode(starts)).repartition(
        "content", "start"
    )
    end = F.least(F.col("start") + _COPIES_PER_RUN, F.col("count"))
    return chunks.select(
        "content", F.explode(F.sequence("start", end - 1)).alias("copy")
    )
