"""The job that keeps hotspot IDs stable across runs."""

import datetime
import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.concurrency import run_concurrently
from kerbwatch.operators.hotspots import (
    DEFAULT_HOTSPOT_CONFIG,
    HotspotRules,
    find_cluster_members,
    detect_hotspots,
)
from kerbwatch.operators.tracking import Registry, assign_stable_ids, build_footprints
from kerbwatch.sources import files
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import TableStore

_REGISTRY_TABLES = ("identities", "ground")


def track_run(
    hotspots: DataFrame, members: DataFrame, folder: str, run_date: datetime.date
) -> DataFrame:
    """Register a run's hotspots under stable IDs and return that run's events.

    Each run writes its registry to its own folder and builds on the latest complete registry from
    an earlier date, so a rerun assigns the same IDs.
    """
    spark = hotspots.sparkSession
    previous_registry = _load_previous_registry(spark, folder, run_date)
    registry = assign_stable_ids(
        hotspots, build_footprints(hotspots, members), previous_registry
    )
    store = TableStore(spark, files.join(folder, run_date.isoformat()))
    writes = [
        partial(store.write, name, getattr(registry, name)) for name in _REGISTRY_TABLES
    ]
    identities, _ = run_concurrently(spark, writes)
    return identities.dropna(subset="event").select(
        F.lit(run_date).alias("run_date"), "*"
    )


def backfill_registry(
    clean: DataFrame,
    folder: str,
    num_runs: int = 3,
    config: HotspotRules = DEFAULT_HOTSPOT_CONFIG,
) -> DataFrame:
    """Backfill a registry by splitting historical data into equal periods, one per run.

    All periods are clustered in a single job; only ID assignment runs sequentially.
    """
    min_date, max_date = clean.agg(F.min("date"), F.max("date")).first()
    if max_date is None:
        min_date = max_date = datetime.date(1970, 1, 1)
    days_per_run = math.ceil(((max_date - min_date).days + 1) / num_runs)
    run_offset = F.floor(F.datediff(F.lit(max_date), "date") / days_per_run)
    tickets = clean.dropna(subset="date").withColumn("layer", run_offset)
    members = materialize(find_cluster_members(tickets, config), "members")

    def detect_for_period(offset: int) -> tuple[DataFrame, DataFrame]:
        in_period = F.col("layer") == offset
        period_members = members.filter(in_period)
        return (
            detect_hotspots(tickets.filter(in_period), config, period_members),
            period_members,
        )

    offsets = range((max_date - min_date).days // days_per_run, -1, -1)
    detections = run_concurrently(
        clean.sparkSession, [partial(detect_for_period, offset) for offset in offsets]
    )
    events = [
        track_run(
            *detection, folder, max_date - datetime.timedelta(offset * days_per_run)
        )
        for offset, detection in zip(offsets, detections, strict=True)
    ]
    return reduce(DataFrame.union, events)


def _load_previous_registry(
    spark: SparkSession, folder: str, run_date: datetime.date
) -> Registry:
    for name in files.iter_names_descending(spark, folder):
        store = TableStore(spark, files.join(folder, name))
        if name < run_date.isoformat() and all(map(store.has, _REGISTRY_TABLES)):
            return Registry(*map(store.read, _REGISTRY_TABLES))
    return Registry.empty(spark)
