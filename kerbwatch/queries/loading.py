"""Queries for data ingestion, validation and incremental table updates."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch import schemas
from kerbwatch.operators import updates
from kerbwatch.plans import exports, profiling, upkeep
from kerbwatch.queries.common import (
    read_clean_tickets,
    stage_csv_exports,
    open_run,
    open_store,
    read_raw_tickets,
    open_seeded_cache,
)
from kerbwatch.sources import csv_tables, landing
from kerbwatch.sources.geo_json import write_cache_files
from kerbwatch.sources.scratch import make_scratch_folder
from kerbwatch.sources.tables import read_input


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all CSV exports into one typed table, quarantining malformed records."""
    raw_df = exports.ingest_exports(
        stage_csv_exports(spark, data_dir), open_store(spark, output_dir)
    )
    return raw_df.drop("source_file")


def clean_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all CSV exports into the stored clean table and return a per-file load audit."""
    audit_df = exports.clean_exports(
        stage_csv_exports(spark, data_dir), open_store(spark, output_dir)
    )
    return audit_df.drop("source_file")


def clean_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return approved tickets with timestamps, date parts, enforcement lag, labels and severity."""
    return profiling.clean_and_report(open_run(spark, data_dir, output_dir))


def export_clean_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean table as CSV and read it back as a downstream stage would."""
    csv_dir = open_store(spark, output_dir).path("clean_violations_csv")
    clean_df = read_clean_tickets(spark, data_dir).select(
        schemas.CLEAN_VIOLATIONS.names
    )
    csv_tables.write_csv(clean_df, csv_dir)
    return csv_tables.read_csv(spark, csv_dir, schemas.CLEAN_VIOLATIONS)


def validate_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the raw rows that fail each data quality rule, and quarantine them."""
    return upkeep.validate(
        read_raw_tickets(spark, data_dir), open_store(spark, output_dir)
    )


def merge_violation_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert status changes, closures and corrections into the stored raw table and return it."""
    table = upkeep.open_violation_table(
        spark, open_store(spark, output_dir).path("violations")
    )
    if not table.exists():
        table.replace(updates.to_versioned(read_raw_tickets(spark, data_dir)))
    upkeep.merge_updates(table, read_input(spark, data_dir, "violation_updates"))
    return table.read().drop("exported_at")


def read_geo_cache_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON cache files saved by other offices into one typed table."""
    landing_dir = make_scratch_folder(spark, "landing")
    landing.unpack_geo_caches(
        read_input(spark, data_dir, "geo_cache_files"), landing_dir
    )
    return exports.load_cache_files(landing_dir, open_store(spark, output_dir))


def upsert_geo_cache(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new lookups into the road-attribute cache, export it as JSON and return it."""
    store = open_store(spark, output_dir)
    cache = open_seeded_cache(store, data_dir)
    upkeep.merge_lookups(cache, read_input(spark, data_dir, "geo_lookups"))
    merged_df = cache.read()
    write_cache_files(merged_df, store.path("geo_cache_json"))
    return merged_df
