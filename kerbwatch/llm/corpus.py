"""Shared helpers for document keys, duplicate detection and joining results to documents."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.partitioning import broadcast_if_small
from kerbwatch.session import default_settings
from kerbwatch.sources.scratch import Materializer, short_lived_tables

ResultColumnsFn = Callable[[Column], dict[str, Column]]

_MAX_ID = 2**63 - 1
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer for an operator's temporary tables in the shared checkpoint directory.

    A step's shuffle files are deleted once its table is written, and the tables when the context
    exits. Only one shuffle is on disk at a time, and losing an executor reruns at most one step.
    """
    with default_settings(spark, _LOW_RESOURCE_SETTINGS), short_lived_tables(
        spark
    ) as materialize:
        yield materialize


def document_key() -> Column:
    """Return a hash ``key`` that identifies documents even when ids are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key")


def document_rank() -> Column:
    """Return a ``rank`` that orders documents by id, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("rank")


def unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_result_columns(
    docs: DataFrame, value: Column, result_fn: ResultColumnsFn
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``result_fn`` derives from it."""
    value_col = unused_column_name(docs, "value")
    return (
        docs.withColumn(value_col, value)
        .withColumns(result_fn(F.col(value_col)))
        .drop(value_col)
    )


def join_findings(
    docs: DataFrame, findings: DataFrame, result_fn: ResultColumnsFn
) -> DataFrame:
    """Left join ``findings`` and add the columns ``result_fn`` derives from each match (or null).

    :param findings: at most one row per :func:`document_key`.
    """
    join_key = unused_column_name(docs, "key")
    finding_col = unused_column_name(docs, "finding")
    keyed_findings = findings.select(
        F.col("key").alias(join_key), F.struct("*").alias(finding_col)
    )
    joined = docs.withColumn(join_key, document_key()).join(
        keyed_findings, join_key, "left"
    )
    return joined.withColumns(result_fn(F.col(finding_col))).drop(join_key, finding_col)


def find_duplicate_occurrences(
    occurrences: DataFrame, materialize: Materializer
) -> DataFrame:
    """Return all but the first occurrence of each ``digest`` by ``rank``, ``key`` and ``position``.

    The first occurrence is found with map-side partial aggregation. That result is materialized so
    that adaptive query execution can split the join on a heavily skewed digest.
    """
    sort_key = F.struct("rank", "key", "position")
    duplicate_digests = (
        occurrences.groupBy("digest")
        .agg(F.min(sort_key).alias("earliest"), F.count("*").alias("times"))
        .filter(F.col("times") > 1)
        .drop("times")
    )
    earliest = materialize(duplicate_digests, "earliest")
    return (
        occurrences.join(earliest, "digest")
        .filter(sort_key > F.col("earliest"))
        .drop("earliest")
    )


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents with a ``quality`` of 1 in ``labels``."""
    trusted_ids = labels.filter(F.col("quality") == 1).select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")
