"""Streaming queries that replay a full stored table in batches, restarting the job between them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.operators.forecast.panel import hourly_panel
from kerbwatch.operators.junctions import compute_alert_thresholds
from kerbwatch.queries.common import (
    read_clean_tickets,
    open_store,
    read_raw_tickets,
    open_seeded_cache,
)
from kerbwatch.sources.scratch import make_scratch_folder
from kerbwatch.sources.tables import input_path, read_input
from kerbwatch.streaming import jobs
from kerbwatch.streaming.feeds import (
    Job,
    LiveTable,
    replay_exports,
    replay_stored_table,
)

_EVENT_TIME_COLUMNS = ("validation_status", "created_datetime")


def _replay_violations(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., LiveTable],
    columns: tuple[str, ...],
) -> DataFrame:
    """Replay only the columns a job uses; other columns in the source schema are read as null."""
    tickets_df = schemas.conform_violations(read_raw_tickets(spark, data_dir)).select(
        *columns
    )
    bound_job = partial(job, folder=make_scratch_folder(spark, "output"))
    return replay_stored_table(
        input_path(data_dir, "violations"), tickets_df, bound_job
    )


def _replay(spark: SparkSession, data_dir: str, name: str, job: Job) -> DataFrame:
    return replay_stored_table(
        input_path(data_dir, name), read_input(spark, data_dir, name), job
    )


def stream_clean_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the violation stream and return the resulting table."""
    columns = tuple(
        c for c in schemas.RAW_VIOLATIONS.names if c in schemas.CLEAN_VIOLATIONS.names
    )
    return _replay_violations(spark, data_dir, jobs.follow_violations, columns)


def stream_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean CSV exports as they arrive and aggregate the loaded records by date."""
    job = partial(jobs.follow_exports, folder=make_scratch_folder(spark, "output"))
    loaded_df = replay_exports(read_input(spark, data_dir, "export_files"), job)
    return loaded_df.groupBy("date").agg(
        F.count("*").alias("violations"),
        F.count_if("unactioned_violation").alias("unactioned"),
        F.countDistinct("source_file").alias("files"),
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per junction, including violations that arrive arbitrarily late."""
    columns = (*_EVENT_TIME_COLUMNS, "junction_name", "closed_date", "violation_type")
    return _replay_violations(spark, data_dir, jobs.follow_hourly_counts, columns)


def stream_named_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of named hotspots and their risk scores."""
    columns = (*_EVENT_TIME_COLUMNS, "junction_name", "latitude", "longitude")
    return _replay_violations(spark, data_dir, jobs.follow_named_hotspots, columns)


def stream_station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's daily load per active officer."""
    columns = (*_EVENT_TIME_COLUMNS, "police_station", "created_by_id", "closed_date")
    return _replay_violations(spark, data_dir, jobs.follow_station_load, columns)


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each hour in which a junction exceeds its median hourly count."""
    thresholds_df = compute_alert_thresholds(
        hourly_panel(read_clean_tickets(spark, data_dir))
    )
    job = partial(
        jobs.follow_surges,
        thresholds=open_store(spark, None).write("thresholds", thresholds_df),
    )
    return _replay_violations(
        spark, data_dir, job, (*_EVENT_TIME_COLUMNS, "junction_name")
    )


def stream_weekly_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a heatmap over a seven-day window that slides by one day."""
    columns = (*_EVENT_TIME_COLUMNS, "latitude", "longitude")
    return _replay_violations(spark, data_dir, jobs.follow_weekly_heat, columns)


def stream_violation_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest status of each updated violation, handling out-of-order updates."""
    job = partial(
        jobs.follow_violation_states, folder=make_scratch_folder(spark, "output")
    )
    return _replay(spark, data_dir, "violation_updates", job)


def stream_geo_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of map lookups into the road-attribute cache and return the cache."""
    cache = open_seeded_cache(open_store(spark, None), data_dir)
    job = partial(jobs.follow_lookups, folder=cache.folder)
    return _replay(spark, data_dir, "geo_lookups", job)
