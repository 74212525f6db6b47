"""Maintenance jobs for persistent tables. Each is idempotent and safe to interrupt."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.functions.times import UTC
from kerbwatch.operators import roads, updates, validation
from kerbwatch.operators.cleaning import clean_violations
from kerbwatch.operators.forecast.panel import as_panel, compare_panels, hourly_panel
from kerbwatch.sources.dated import DatedTable
from kerbwatch.sources.keyed import KeyedTable
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import TableStore

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "violation_quarantine"


def open_violation_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the raw ticket table that updates are merged into."""
    return KeyedTable(spark, folder, schemas.VERSIONED_VIOLATIONS, ["id"])


def open_cache_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the road-attribute cache table that lookups are merged into."""
    return KeyedTable(spark, folder, schemas.SOURCED_GEO_CACHE, ["geo_key"])


def open_panel_table(spark: SparkSession, folder: str) -> DatedTable:
    """Open the hourly panel table."""
    return DatedTable(spark, folder, schemas.HOURLY_PANEL, "junction_name")


def validate(raw: DataFrame, store: TableStore) -> DataFrame:
    """Quarantine raw rows that fail validation and return the failure count per rule."""
    invalid_rows = store.write(QUARANTINE_TABLE, validation.get_invalid_rows(raw))
    return validation.count_failures_by_rule(invalid_rows, raw)


def merge_updates(table: KeyedTable, ticket_updates: DataFrame) -> None:
    """Upsert newer ticket versions into the table, writing only changed rows."""
    latest_updates = materialize(
        updates.get_latest_updates(ticket_updates), "winning-updates"
    )
    table.upsert(updates.get_pending_changes(table.read(), latest_updates))


def merge_lookups(cache: KeyedTable, lookups: DataFrame) -> None:
    """Insert lookup results for uncached geo keys; existing entries are never overwritten."""
    cache.upsert(
        roads.deduplicate_lookups(lookups).join(cache.read(), "geo_key", "left_anti")
    )


def refresh_panel(
    table: DatedTable, raw: DataFrame, ticket_updates: DataFrame, zone: str = UTC
) -> DataFrame:
    """Apply ticket updates to the stored panel built from ``raw`` and return the changed slots.

    Every date that gains or loses a row is recomputed rather than adjusted by a delta, so a rerun
    is a no-op. Only dates with changed counts are rewritten. The lists collected to the driver
    are bounded by the number of distinct dates.
    """
    # Pass dates as strings, because date literals fail on mistyped years in the distant past.
    date_str = F.col("date").cast("string")
    latest_updates = materialize(
        updates.get_latest_updates(ticket_updates), "winning-updates"
    )
    affected_rows = clean_violations(
        updates.get_affected_rows(raw, latest_updates), zone
    )
    is_affected_date = date_str.isin(
        affected_rows.agg(F.collect_set(date_str)).first()[0]
    )

    current_tickets = clean_violations(updates.apply_updates(raw, latest_updates), zone)
    old_panel = table.read().filter(is_affected_date)
    new_panel = hourly_panel(current_tickets).filter(is_affected_date)
    panel_diff = materialize(compare_panels(old_panel, new_panel), "panel-changes")

    daily_stats = panel_diff.groupBy(date_str.alias("day")).agg(
        F.count("change_type").alias("changes"),
        F.sum("new_violations").alias("remaining"),
    )
    changed_dates = daily_stats.filter(F.col("changes") > 0).collect()
    if changed_dates:
        slots_to_rewrite = panel_diff.filter(
            date_str.isin([row.day for row in changed_dates])
        )
        counts = slots_to_rewrite.withColumnRenamed(
            "new_violations", "violations"
        ).filter("violations > 0")
        table.replace_dates(
            as_panel(counts), [row.day for row in changed_dates if not row.remaining]
        )
    log.info("Rewrote %d dates of the hourly panel", len(changed_dates))
    return panel_diff.dropna(subset="change_type")
