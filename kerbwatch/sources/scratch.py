"""Scratch storage under the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.errors import ConfigurationError
from kerbwatch.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame, str], DataFrame]

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TO_RELEASE: ContextVar[set[DataFrame]] = ContextVar("tables to release")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting it on the SparkContext if unset.

    Only a local session may omit the setting, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_SETTING} to a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kerbwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that all executors can access, kept until the application exits."""
    folder = files.join(
        get_checkpoint_folder(spark), f"kerbwatch-{purpose}-{uuid.uuid4().hex}"
    )
    files.make_temp_folder(spark, folder)
    return folder


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed only once.

    This truncates the lineage in a way that survives executor loss. It also enables column
    pruning downstream and gives Spark accurate size statistics for choosing a join strategy.
    """
    folder = make_scratch_folder(df.sparkSession, purpose)
    materialized_df = _materialize_to_parquet(folder, df, "rows")
    _FOLDERS[materialized_df] = folder
    _TO_RELEASE.get(set()).add(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Release the scratch storage of DataFrames returned by :func:`materialize`.

    Call this only after all dependent results have been written. Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            files.release_temp_folder(df.sparkSession, folder)


@contextmanager
def releasing_tables() -> Iterator[set[DataFrame]]:
    """Release every DataFrame materialized inside the block on exit.

    Intended for work that writes its result elsewhere. Remove a DataFrame from the yielded set
    to keep it after the block exits.
    """
    tracked_dfs: set[DataFrame] = set()
    token = _TO_RELEASE.set(tracked_dfs)
    try:
        yield tracked_dfs
    finally:
        _TO_RELEASE.reset(token)
        release(*tracked_dfs)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a :func:`materialize` variant for long-running jobs that frees its storage on exit."""
    folder = make_scratch_folder(spark, "batch")
    try:
        yield partial(_materialize_to_parquet, folder)
    finally:
        files.release_temp_folder(spark, folder)


def _materialize_to_parquet(folder: str, df: DataFrame, name: str) -> DataFrame:
    path = files.join(folder, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
