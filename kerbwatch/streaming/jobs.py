"""Streaming jobs. Each consumes a feed and maintains an output table in its own folder.

Writes are idempotent, so a micro-batch retried after a restart never loses or duplicates rows.
Results do not depend on arrival order or micro-batch boundaries.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbwatch import schemas
from kerbwatch.concurrency import run_concurrently
from kerbwatch.functions.times import local_date, local_hour
from kerbwatch.operators import alerts, roads
from kerbwatch.operators.cleaning import clean_violations
from kerbwatch.operators.forecast.panel import SLOT_KEYS
from kerbwatch.operators.hotspots import with_risk_score
from kerbwatch.plans.upkeep import open_cache_table
from kerbwatch.sources import csv_exports, files
from kerbwatch.sources.keyed import KeyedTable
from kerbwatch.sources.scratch import short_lived_tables
from kerbwatch.sources.tables import empty_table, get_overwrite_writer
from kerbwatch.streaming import aggregates
from kerbwatch.streaming.feeds import Feed, LiveTable


def _read_clean_tickets(feed: Feed) -> DataFrame:
    return clean_violations(feed.read(schemas.RAW_VIOLATIONS))


def _start_update_query(
    feed: Feed, aggregated_df: DataFrame, process_batch: Callable[[DataFrame], None]
) -> StreamingQuery:
    """Start an update-mode query that passes each batch's changed rows to ``process_batch``."""
    writer = aggregated_df.writeStream.outputMode("update")
    return feed.start(
        writer.foreachBatch(lambda batch_df, _batch_id: process_batch(batch_df))
    )


def _start_upsert_job(
    feed: Feed, aggregated_df: DataFrame, folder: str, keys: Sequence[str]
) -> LiveTable:
    table = KeyedTable(feed.spark, folder, aggregated_df.schema, keys)
    return LiveTable(_start_update_query(feed, aggregated_df, table.upsert), table.read)


def follow_violations(feed: Feed, folder: str) -> LiveTable:
    """Clean raw tickets and write them to an append-only table."""
    clean_df = _read_clean_tickets(feed)
    query = feed.start(clean_df.writeStream.format("parquet").option("path", folder))
    return LiveTable(
        query, lambda: feed.spark.read.schema(clean_df.schema).parquet(folder)
    )


def follow_exports(feed: Feed, folder: str) -> LiveTable:
    """Ingest each CSV export once, using its own header, into ``clean`` and ``quarantine``."""
    spark = feed.spark
    clean_folder = files.join(folder, "clean")
    quarantine_folder = files.join(folder, "quarantine")

    def write_batch(df: DataFrame, table_folder: str, batch_id: int) -> None:
        get_overwrite_writer(df, files.join(table_folder, f"batch={batch_id}")).format(
            "parquet"
        ).save()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Persist instead of materializing to Parquet: each row holds an entire file, and the
        # Parquet reader would load thousands of rows at a time.
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            with short_lived_tables(spark) as materializer:
                exports = csv_exports.read_export_batch(batch_df, materializer)
                writes = [
                    partial(
                        write_batch,
                        clean_violations(exports.records),
                        clean_folder,
                        batch_id,
                    ),
                    partial(
                        write_batch, exports.quarantine, quarantine_folder, batch_id
                    ),
                ]
                run_concurrently(spark, writes)
        finally:
            batch_df.unpersist()

    files.make_folder(spark, clean_folder)
    # Zero-byte files never appear in a micro-batch, so list them again on every start.
    write_batch(
        csv_exports.find_empty_exports(spark, feed.folder),
        quarantine_folder,
        batch_id=-1,
    )
    file_stream_df = csv_exports.prepare_file_stream(
        feed.binary_files(), files.size(spark, feed.folder)
    )
    query = feed.start(file_stream_df.writeStream.foreachBatch(process_batch))
    return LiveTable(
        query, lambda: spark.read.schema(schemas.CLEAN_EXPORTS).parquet(clean_folder)
    )


def follow_hourly_counts(
    feed: Feed, folder: str, max_lateness: str | None = None
) -> LiveTable:
    """Maintain hourly violation counts per junction."""
    counts_df = aggregates.hourly_counts(_read_clean_tickets(feed), max_lateness)
    return _start_upsert_job(feed, counts_df, folder, ["junction_name", "hour_start"])


def follow_station_load(
    feed: Feed, folder: str, max_lateness: str | None = None
) -> LiveTable:
    """Maintain each station's daily workload per active officer."""
    workload_df = aggregates.station_load(_read_clean_tickets(feed), max_lateness)
    return _start_upsert_job(feed, workload_df, folder, ["police_station", "date"])


def follow_weekly_heat(
    feed: Feed, folder: str, max_lateness: str | None = None
) -> LiveTable:
    """Maintain the rolling seven-day heat map."""
    heatmap_df = aggregates.weekly_heat(_read_clean_tickets(feed), max_lateness)
    return _start_upsert_job(
        feed, heatmap_df, folder, ["window_start", "lat_cell", "lon_cell"]
    )


def follow_violation_states(feed: Feed, folder: str) -> LiveTable:
    """Maintain the latest status of each ticket from a feed of updates."""
    states_df = aggregates.violation_states(feed.read(schemas.VIOLATION_UPDATES))
    return _start_upsert_job(feed, states_df, folder, ["id"])


def follow_surges(
    feed: Feed, folder: str, thresholds: DataFrame, max_lateness: str | None = None
) -> LiveTable:
    """Maintain one alert for each hour in which a junction exceeds its ``alert_threshold``.

    Thresholds are joined to the changed hourly counts rather than to individual tickets. Counts
    only increase, so an alert may be updated but is never retracted.
    """
    hour_start = F.col("hour_start")
    counts_df = aggregates.hourly_counts(
        _read_clean_tickets(feed), max_lateness
    ).select(
        "junction_name",
        local_date(hour_start).alias("date"),
        local_hour(hour_start).alias("hour"),
        "violations",
    )
    alert_schema = alerts.surge_alerts(
        empty_table(feed.spark, counts_df.schema), thresholds
    ).schema
    table = KeyedTable(feed.spark, folder, alert_schema, SLOT_KEYS)

    def upsert_alerts(batch_df: DataFrame) -> None:
        table.upsert(alerts.surge_alerts(batch_df, thresholds))

    return LiveTable(_start_update_query(feed, counts_df, upsert_alerts), table.read)


def follow_named_hotspots(feed: Feed, folder: str) -> LiveTable:
    """Maintain the named ``hotspots`` and their risk scores from running ``totals`` per junction.

    Risk is relative to the busiest junction, so every micro-batch rescores all hotspots.
    """
    totals_df = aggregates.junction_totals(_read_clean_tickets(feed))
    keys = ["top_junction"]
    totals_table = KeyedTable(
        feed.spark, files.join(folder, "totals"), totals_df.schema, keys
    )
    hotspot_schema = with_risk_score(empty_table(feed.spark, totals_df.schema)).schema
    hotspots_table = KeyedTable(
        feed.spark, files.join(folder, "hotspots"), hotspot_schema, keys
    )

    def refresh_hotspots(batch_df: DataFrame) -> None:
        totals_table.upsert(batch_df)
        hotspots_table.replace(with_risk_score(totals_table.read()))

    return LiveTable(
        _start_update_query(feed, totals_df, refresh_hotspots), hotspots_table.read
    )


def follow_lookups(feed: Feed, folder: str) -> LiveTable:
    """Upsert a feed of map lookups into the road-attribute cache.

    The cache's initial entries are never modified. Every other location converges to its earliest
    successful lookup, even if that lookup arrives last.
    """
    cache = open_cache_table(feed.spark, folder)

    def upsert_lookups(batch_df: DataFrame) -> None:
        initial_entries_df = cache.read().filter(F.col("origin") == roads.FROM_CACHE)
        cache.upsert(batch_df.join(initial_entries_df, "geo_key", "left_anti"))

    lookups_df = roads.deduplicate_lookups(feed.read(schemas.GEO_LOOKUPS))
    return LiveTable(_start_update_query(feed, lookups_df, upsert_lookups), cache.read)
