"""Helpers to control parallelism where adaptive query execution (AQE) estimates it poorly."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SHUFFLE_PARTITIONS_LOCK = threading.Lock()

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_TASKS = 32
_SCAN_TASKS_PER_CORE = 2
_BYTES_PER_SCAN_TASK = 8 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


@contextmanager
def shuffle_width(spark: SparkSession, num_partitions: int | None) -> Iterator[None]:
    """Temporarily set the shuffle partition count, if given. Streams started inside retain it."""
    with _SHUFFLE_PARTITIONS_LOCK:
        original_partitions = get_shuffle_partitions(spark)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions or original_partitions)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count before a step that multiplies rows.

    AQE coalesces partitions by input size, so that step would otherwise run on too few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def coalesce_scan(df: DataFrame, expected_bytes: int = 0) -> DataFrame:
    """Coalesce a scan to a partition count based on data size rather than file count.

    Spark adds a 4 MB open cost per file, so many small files would create too many tasks.
    """
    min_partitions = (
        _SCAN_TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.coalesce(max(min_partitions, expected_bytes // _BYTES_PER_SCAN_TASK))


def configure_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism to avoid one task per file, unless it is already configured.

    The setting is not restored, because a stream rereads it from this session for every batch.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_PARALLELISM_KEY, max(cores, _MIN_LISTING_TASKS))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits; otherwise leave it to shuffle.

    Rows are measured as JSON to approximate their in-memory size. On-disk size can be far smaller.
    """
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without a shuffle or any state.

    Streaming ``dropDuplicates`` has no map-side aggregation, so hot keys need this step first.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)
