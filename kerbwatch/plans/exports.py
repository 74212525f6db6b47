"""Ingestion jobs for CSV exports of violations and JSON caches of road attributes."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.concurrency import run_concurrently
from kerbwatch.functions.times import UTC
from kerbwatch.operators.cleaning import clean_violations
from kerbwatch.plans.run import Table
from kerbwatch.sources.csv_exports import read_exports
from kerbwatch.sources.geo_json import read_cache_files
from kerbwatch.sources.listing import file_number, scan_files, list_scanned_files
from kerbwatch.sources.tables import TableStore

log = logging.getLogger(__name__)

RAW_TABLE = "raw_violations"
QUARANTINE_TABLE = "export_quarantine"
LEDGER_TABLE = "export_ledger"
CACHE_ENTRIES_TABLE = "geo_cache_entries"
CACHE_PROBLEMS_TABLE = "geo_cache_problems"


def _store_records_and_quarantine(
    input_path: str, store: TableStore
) -> list[DataFrame]:
    exports = read_exports(store.spark, input_path)
    outputs = {RAW_TABLE: exports.records, QUARANTINE_TABLE: exports.quarantine}
    return run_concurrently(
        store.spark, [partial(store.write, *output) for output in outputs.items()]
    )


def ingest_exports(input_path: str, store: TableStore) -> DataFrame:
    """Load CSV exports into the typed raw table and quarantine malformed input."""
    raw_df, _ = _store_records_and_quarantine(input_path, store)
    return raw_df


def clean_exports(
    input_path: str, store: TableStore, time_zone: str = UTC
) -> DataFrame:
    """Ingest CSV exports, store the clean table, and return a ledger with one row per file."""
    raw_df, quarantine_df = _store_records_and_quarantine(input_path, store)
    clean_df = store.write(Table.CLEAN, clean_violations(raw_df, time_zone))

    raw_stats = raw_df.groupBy("source_file").agg(F.count("*").alias("raw_rows"))
    quarantine_stats = quarantine_df.groupBy("source_file").agg(
        F.every(F.col("record_no").isNotNull()).alias("accepted"),
        F.count("record_no").alias("malformed_rows"),
    )
    clean_stats = clean_df.groupBy("source_file").agg(
        F.count("*").alias("clean_rows"),
        F.count_if("unactioned_violation").alias("unactioned_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    count_columns = ["raw_rows", "malformed_rows", "clean_rows", "unactioned_rows"]
    ledger = (
        list_scanned_files(scan_files(store.spark, input_path))
        .withColumn("file_id", file_number())
        .join(raw_stats, "source_file", "left")
        .join(quarantine_stats, "source_file", "left")
        .join(clean_stats, "source_file", "left")
        .fillna({"accepted": True, **dict.fromkeys(count_columns, 0)})
        .select(
            "source_file",
            "file_id",
            "accepted",
            *count_columns,
            "first_date",
            "last_date",
        )
    )
    return store.write(LEDGER_TABLE, ledger)


def load_cache_files(input_path: str, store: TableStore) -> DataFrame:
    """Read JSON caches into a typed table, and report their unreadable files and invalid keys."""
    caches = read_cache_files(store.spark, input_path)
    problems = store.write(CACHE_PROBLEMS_TABLE, caches.problems)
    if counts := dict(problems.groupBy("problem").count().collect()):
        log.warning(
            "Skipped in cache files: %s; see %s",
            counts,
            store.path(CACHE_PROBLEMS_TABLE),
        )
    return store.write(CACHE_ENTRIES_TABLE, caches.entries)
