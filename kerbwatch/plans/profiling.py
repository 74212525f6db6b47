"""Descriptive analytics stages: cleaning, hotspot detection, road enrichment and station ranking.

Each step reads its input tables, writes one output table, and returns the persisted result.
"""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.errors import MissingInputError
from kerbwatch.operators import cleaning, hotspots, junctions, roads, stations
from kerbwatch.operators.ranking import global_aggregate
from kerbwatch.plans.exports import ingest_exports
from kerbwatch.plans.run import Run, Settings, Table
from kerbwatch.plans.upkeep import open_cache_table, open_violation_table
from kerbwatch.sources.geo_json import read_cache_files
from kerbwatch.sources.tables import TableStore, read_geo_cache, read_parquet

log = logging.getLogger(__name__)

_HOTSPOT_CONFIG_DOCUMENT = "hotspot_rules.json"


def read_raw(run: Run) -> DataFrame:
    """Read the run's raw tickets. CSV exports are ingested first, quarantining malformed data."""
    path = run.inputs.violations
    if path is None:
        raise MissingInputError("The clean stage needs the path of the raw violations")
    if run.inputs.csv:
        return ingest_exports(path, run.store)
    if (violation_table := open_violation_table(run.spark, path)).exists():
        return violation_table.read().select(schemas.RAW_VIOLATIONS.names)
    return read_parquet(run.spark, path)


def read_road_cache(run: Run) -> DataFrame:
    """Read the run's road-attribute cache from a JSON file, keyed table or Parquet table."""
    path = run.inputs.geo_cache
    if path and path.endswith(".json"):
        return read_cache_files(run.spark, path).entries
    if path and (cache_table := open_cache_table(run.spark, path)).exists():
        return cache_table.read()
    return read_geo_cache(run.spark, path)


def store_clean(run: Run, raw: DataFrame) -> DataFrame:
    """Write the approved tickets with their derived columns."""
    clean = cleaning.clean_violations(
        raw, run.settings.zone, run.settings.closed_column
    )
    return run.store.write(Table.CLEAN, clean.select(*run.settings.clean_columns))


def clean_and_report(run: Run) -> DataFrame:
    """Write the clean table and a report of the raw and approved row counts and date range."""
    raw = read_raw(run)
    clean = store_clean(run, raw)
    stats = clean.agg(
        F.count("*").alias("approved_rows"),
        F.min("date").cast("string").alias("first_date"),
        F.max("date").cast("string").alias("last_date"),
    )
    report = (
        stats.select(global_aggregate(raw, F.count("*")).alias("raw_rows"), "*")
        .first()
        .asDict()
    )
    log.info(
        "Kept %(approved_rows)d of %(raw_rows)d rows, %(first_date)s to %(last_date)s",
        report,
    )
    run.store.write_document("cleaning_report.json", report)
    return clean


def find_hotspots(run: Run) -> tuple[DataFrame, DataFrame]:
    """Detect hotspots in the stored clean table and return them with their cluster members."""
    clean = run.store.read(Table.CLEAN)
    config = run.settings.hotspots
    tickets = clean
    if run.settings.cluster_sample:
        sample = hotspots.sample_unnamed(clean, run.settings.cluster_sample)
        tickets = run.store.write("unnamed_sample", sample)
    members = hotspots.find_cluster_members(tickets, config)
    return hotspots.detect_hotspots(clean, config, members), members


def store_hotspots(run: Run, found: DataFrame | None = None) -> DataFrame:
    """Write named junctions and density clusters by descending risk, plus the detection config."""
    found = find_hotspots(run)[0] if found is None else found
    config = {
        "rules": asdict(run.settings.hotspots),
        "sample": run.settings.cluster_sample,
    }
    run.store.write_document(_HOTSPOT_CONFIG_DOCUMENT, config)
    output = found.select(hotspots.HOTSPOT_COLUMNS)
    return run.store.write(Table.HOTSPOTS, output, hotspots.risk_sort_order())


def create_run_from_stored_config(store: TableStore) -> Run:
    """Create a run context from the saved config to reproduce the store's latest hotspots."""
    saved = store.read_document(_HOTSPOT_CONFIG_DOCUMENT) or {
        "rules": {},
        "sample": None,
    }
    config = hotspots.HotspotRules(**saved["rules"])
    return Run(
        store, settings=Settings(hotspots=config, cluster_sample=saved["sample"])
    )


def store_coverage(run: Run) -> DataFrame:
    """Write each hotspot's gap between violations and enforcement, most under-policed first."""
    coverage = hotspots.compute_coverage_divergence(run.store.read(Table.HOTSPOTS))
    return run.store.write(
        Table.COVERAGE, coverage, [F.desc("divergence"), "cluster_id"]
    )


def store_enriched(run: Run) -> DataFrame:
    """Write the hotspots enriched with road attributes."""
    enriched = roads.enrich_hotspots(
        run.store.read(Table.HOTSPOTS), read_road_cache(run)
    )
    return run.store.write(Table.ENRICHED, enriched)


def store_stations(run: Run) -> DataFrame:
    """Write the police stations ranked by priority."""
    ranking = stations.rank_stations_by_priority(run.store.read(Table.CLEAN))
    return run.store.write(Table.STATIONS, ranking, ["priority_rank"])


def store_junction_hours(run: Run) -> DataFrame:
    """Write the hour-of-day profiles of the busiest junctions."""
    profiles = junctions.build_top_junction_hourly_profiles(run.store.read(Table.CLEAN))
    return run.store.write(Table.JUNCTION_HOURS, profiles)
