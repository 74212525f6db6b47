"""Decision stages: congestion and priority indices, relief scores, alerts and enforcement modes.

Each step reads stored tables, writes one table, and returns the stored result. Road attributes and
predictions are optional; if they are missing, a step logs a warning and uses neutral defaults.
"""

import logging

from pyspark.sql import DataFrame

from kerbwatch import schemas
from kerbwatch.operators import alerts, congestion, modes, priority, relief
from kerbwatch.plans.run import Run, Table
from kerbwatch.sources.tables import empty_table

log = logging.getLogger(__name__)


def read_preferred_hotspots(run: Run) -> DataFrame:
    """Read the hotspots enriched with road attributes, falling back to the base table.

    All steps read hotspots through this function so ``cluster_id`` is consistent across tables.
    """
    enriched_df = run.store.read_optional(
        Table.ENRICHED, "using hotspots without road attributes"
    )
    return run.store.read(Table.HOTSPOTS) if enriched_df is None else enriched_df


def store_congestion(run: Run) -> DataFrame:
    """Store every hotspot's Congestion Impact Index."""
    clean_df = run.store.read(Table.CLEAN)
    hotspots = read_preferred_hotspots(run)
    scores = congestion.congestion_impact(clean_df, hotspots, run.settings.congestion)
    return run.store.write(Table.CONGESTION, scores)


def store_priority(run: Run) -> DataFrame:
    """Store the hotspots ranked by Enforcement Priority Index."""
    predictions = run.store.read_optional(
        Table.PREDICTIONS, "using a neutral forecast factor"
    )
    scores = run.store.read(Table.CONGESTION)
    hotspots = read_preferred_hotspots(run)
    ranking = priority.priority_index(scores, hotspots, predictions)
    return run.store.write(Table.PRIORITY, ranking, ["rank"])


def store_sensitivity(run: Run) -> DataFrame:
    """Store the weight sensitivity of the stored ranking's top ten, whichever forecast it used."""
    sensitivity = priority.weight_sensitivity(run.store.read(Table.PRIORITY))
    return run.store.write(Table.SENSITIVITY, sensitivity)


def store_relief(run: Run) -> DataFrame:
    """Store the hotspots ranked by expected congestion relief from enforcement."""
    scores = relief.compute_relief_scores(run.store.read(Table.CONGESTION))
    return run.store.write(Table.RELIEF, scores, ["rank"])


def store_speeds(run: Run) -> DataFrame:
    """Store estimated peak speeds for the hotspots with the highest congestion impact."""
    clean_df = run.store.read(Table.CLEAN)
    scores = run.store.read(Table.CONGESTION)
    speeds = relief.compute_peak_speed_scores(
        clean_df, scores, read_preferred_hotspots(run)
    )
    return run.store.write(Table.SPEEDS, speeds)


def store_alerts(run: Run) -> DataFrame:
    """Store alerts for forecast hours that breach historical thresholds, largest first."""
    predictions = run.store.read_optional(Table.PREDICTIONS, "raising no alerts")
    if predictions is None:
        predictions = empty_table(run.spark, schemas.PREDICTIONS)
    thresholds = alerts.historical_thresholds(run.store.read(Table.CLEAN))
    alerts_df = alerts.forecast_alerts(predictions, thresholds)
    return run.store.write(Table.ALERTS, alerts_df, alerts.alert_sort_order())


def store_modes(run: Run) -> DataFrame:
    """Store each hotspot's enforcement mode and report the hotspot count per mode."""
    classified_df = modes.classify_enforcement_modes(
        run.store.read(Table.CLEAN), run.store.read(Table.CONGESTION)
    )
    stored_df = run.store.write(Table.MODES, classified_df)
    counts = dict(sorted(modes.count_hotspots_by_mode(stored_df).collect()))
    log.info("Hotspots per mode: %s", counts)
    run.store.write_document("hotspots_per_mode.json", counts)
    return stored_df
