"""Refresh a run's decision tables as new exports, ticket updates and map lookups arrive.

A refreshable run is a folder of numbered snapshots. Each holds its own incremental inputs and the
results rebuilt from the inputs of all snapshots so far. A snapshot becomes visible once committed
and is immutable afterwards, so an interrupted refresh leaves the previous results readable.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.concurrency import run_concurrently
from kerbwatch.errors import MissingInputError
from kerbwatch.operators import roads, updates
from kerbwatch.operators.tracking import Registry, assign_stable_ids, build_footprints
from kerbwatch.plans import deciding, profiling
from kerbwatch.plans.exports import QUARANTINE_TABLE
from kerbwatch.plans.run import Run, Settings, Table
from kerbwatch.sources import files
from kerbwatch.sources.csv_exports import read_exports
from kerbwatch.sources.scratch import materialize, release, releasing_tables
from kerbwatch.sources.tables import TableStore

CHANGES_TABLE = "hotspot_changes"

_TICKETS = "new_tickets"
_UPDATES = "new_updates"
_ROADS = "new_roads"
_FILES = "new_files"
_REGISTRY_TABLES = ("identities", "ground")
_COMMIT_MARKER = "edition.json"


@dataclass(frozen=True)
class Deliveries:
    """Inputs received since the last snapshot. Each is optional and may repeat loaded data.

    :param exports: a folder of CSV exports.
    """

    exports: str | None = None
    updates: DataFrame | None = None
    lookups: DataFrame | None = None


def list_snapshots(spark: SparkSession, folder: str) -> list[TableStore]:
    """List a run's committed snapshots, oldest first. The last one holds the current results."""
    stores = (
        TableStore(spark, files.join(folder, name))
        for name in files.list_names(spark, folder)
    )
    return [store for store in stores if store.read_document(_COMMIT_MARKER)]


def start_run(
    raw: DataFrame, road_cache: DataFrame, folder: str, settings: Settings = Settings()
) -> None:
    """Write a run's initial snapshot, unless the folder already has a committed one."""
    if list_snapshots(raw.sparkSession, folder):
        return
    store = _create_snapshot_store(raw.sparkSession, folder)
    with releasing_tables():
        tickets = schemas.conform_violations(raw).select(schemas.RAW_VIOLATIONS.names)
        _write_tables(
            store, {_TICKETS: tickets, _ROADS: roads.to_sourced_cache(road_cache)}
        )
        _rebuild_snapshot([store], settings)
    store.write_document(_COMMIT_MARKER, {"complete": True})


def refresh_run(
    spark: SparkSession,
    folder: str,
    inputs: Deliveries,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load incremental inputs into a new snapshot of a run and return the changes per hotspot.

    The refresh is idempotent: exports with an already loaded file ID are skipped, stored road
    attributes take precedence over new ones, and only the latest update per ticket is applied.
    """
    previous_snapshots = list_snapshots(spark, folder)
    if not previous_snapshots:
        raise MissingInputError(
            f"No complete run is stored in {folder}; start one first"
        )
    store = _create_snapshot_store(spark, folder)
    with releasing_tables():
        _store_incremental_inputs(store, inputs, previous_snapshots)
        _rebuild_snapshot([*previous_snapshots, store], settings)
        changes = store.write(
            CHANGES_TABLE, _diff_snapshots(previous_snapshots[-1], store)
        )
    store.write_document(_COMMIT_MARKER, {"complete": True})
    return changes


def _create_snapshot_store(spark: SparkSession, folder: str) -> TableStore:
    """Create a store in a new folder so partial output from a failed attempt is never read."""
    latest = next(
        files.iter_names_descending(spark, folder, "edition-[0-9]*"), "edition-0"
    )
    return TableStore(
        spark, files.join(folder, f"edition-{int(latest.split('-')[1]) + 1:06d}")
    )


def _write_tables(store: TableStore, tables: dict[str, DataFrame]) -> None:
    run_concurrently(
        store.spark, [partial(store.write, *item) for item in tables.items()]
    )


def _read_across_snapshots(
    snapshots: Sequence[TableStore], name: str
) -> DataFrame | None:
    dfs = [store.read(name) for store in snapshots if store.has(name)]
    return reduce(DataFrame.unionByName, dfs) if dfs else None


def _store_incremental_inputs(
    store: TableStore, inputs: Deliveries, earlier: list[TableStore]
) -> None:
    writes = []
    if inputs.exports:
        writes.append(partial(_store_new_exports, store, inputs.exports, earlier))
    if inputs.updates is not None:
        writes.append(
            partial(store.write, _UPDATES, updates.get_latest_updates(inputs.updates))
        )
    if inputs.lookups is not None:
        cache = _read_across_snapshots(earlier, _ROADS)
        new_entries = roads.deduplicate_lookups(inputs.lookups).join(
            cache, "geo_key", "left_anti"
        )
        writes.append(partial(store.write, _ROADS, new_entries.select(cache.columns)))
    run_concurrently(store.spark, writes)


def _store_new_exports(
    store: TableStore, folder: str, earlier: list[TableStore]
) -> None:
    """Write the records, quarantined rows and file keys of exports that are not yet loaded."""
    exports = read_exports(store.spark, folder)
    file_key = F.coalesce(F.col("file_id").cast("string"), "source_file")
    dfs = [
        df.withColumn("file", file_key) for df in (exports.records, exports.quarantine)
    ]
    if (loaded_files := _read_across_snapshots(earlier, _FILES)) is not None:
        dfs = [df.join(loaded_files, "file", "left_anti") for df in dfs]
    records, quarantine = dfs

    def write_records() -> None:
        parsed = materialize(records, "export-records")
        tickets = parsed.select(schemas.RAW_VIOLATIONS.names)
        _write_tables(
            store, {_TICKETS: tickets, _FILES: parsed.select("file").distinct()}
        )
        release(parsed)

    write_quarantine = partial(store.write, QUARANTINE_TABLE, quarantine.drop("file"))
    run_concurrently(store.spark, [write_records, write_quarantine])


def _read_current_tickets(snapshots: Sequence[TableStore]) -> DataFrame:
    """Read the tickets from all snapshots and apply the latest update to each."""
    tickets = _read_across_snapshots(snapshots, _TICKETS)
    latest_updates = _read_across_snapshots(snapshots, _UPDATES)
    if latest_updates is None:
        return tickets
    # Updates are deduplicated within each snapshot, so duplicates only occur across snapshots.
    if sum(store.has(_UPDATES) for store in snapshots) > 1:
        latest_updates = materialize(
            updates.get_latest_updates(latest_updates), "winning-updates"
        )
    return updates.apply_updates(tickets, latest_updates)


def _rebuild_snapshot(snapshots: Sequence[TableStore], settings: Settings) -> None:
    """Rebuild the last snapshot's results from all inputs and assign stable hotspot IDs."""
    *previous_snapshots, store = snapshots
    run = Run(store, settings=settings)
    profiling.store_clean(run, _read_current_tickets(snapshots))
    hotspots, members = profiling.find_hotspots(run)

    def write_decision_tables() -> None:
        stored_hotspots = profiling.store_hotspots(run, hotspots)
        store.write(
            Table.ENRICHED,
            roads.enrich_hotspots(
                stored_hotspots, _read_across_snapshots(snapshots, _ROADS)
            ),
        )
        deciding.store_congestion(run)
        deciding.store_modes(run)

    def write_registry() -> None:
        previous_registry = Registry.empty(run.spark)
        if previous_snapshots:
            previous_registry = Registry(
                *map(previous_snapshots[-1].read, _REGISTRY_TABLES)
            )
        registry = assign_stable_ids(
            hotspots, build_footprints(hotspots, members), previous_registry, first_id=0
        )
        _write_tables(
            store, {name: getattr(registry, name) for name in _REGISTRY_TABLES}
        )

    run_concurrently(run.spark, [write_decision_tables, write_registry])


def _diff_snapshots(old: TableStore, new: TableStore) -> DataFrame:
    """Return the event and the old and new metrics for each hotspot ID in either snapshot."""

    def read_metrics(store: TableStore, prefix: str) -> DataFrame:
        id_mapping = store.read("identities").select("hotspot_id", "cluster_id")
        modes = store.read(Table.MODES).select("cluster_id", "enforcement_mode")
        scores = store.read(Table.CONGESTION)
        joined = id_mapping.join(scores, "cluster_id").join(modes, "cluster_id")
        return joined.select(
            "hotspot_id",
            F.col("violation_count").alias(f"{prefix}_violations"),
            F.col("cii").alias(f"{prefix}_cii"),
            F.col("enforcement_mode").alias(f"{prefix}_mode"),
        )

    metrics = ("violations", "cii", "mode")
    metric_columns = [
        f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")
    ]
    junction_name = F.col("top_junction").alias("junction_name")
    return (
        new.read("identities")
        .dropna(subset="event")
        .join(read_metrics(old, "old"), "hotspot_id", "left")
        .join(read_metrics(new, "new"), "hotspot_id", "left")
        .select("hotspot_id", "event", "cluster_id", junction_name, *metric_columns)
    )
