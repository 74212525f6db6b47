"""The report stage: export all stored results as one JSON document for the dashboard."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators import alerts, overview, staffing
from kerbwatch.operators.modes import MONITOR
from kerbwatch.plans.run import DASHBOARD_DOCUMENT, METRICS_DOCUMENT, Run, Table
from kerbwatch.sources.documents import Section, write_document
from kerbwatch.sources.tables import TableStore

log = logging.getLogger(__name__)

MAX_STATIONS_SHOWN = ALERTS_SHOWN = 20

# Maps decision table columns to dashboard field names.
_DASHBOARD_FIELD_NAMES = {
    "junction_name": "junction",
    "cii": "CII",
    "cii_band": "CII_band",
    "epi": "EPI",
    "reason_string": "enforcement_reason",
    "is_estimated_metric": "is_estimated",
}

_NO_LIST = Section(brackets="[]")
_NO_OBJECT = Section(brackets="{}")


def write_dashboard(run: Run) -> str:
    """Write the dashboard document from the available tables and return its path."""
    path = run.store.path(DASHBOARD_DOCUMENT)
    write_document(run.spark, path, build_dashboard_sections(run.store))
    return path


def build_dashboard_sections(store: TableStore) -> dict[str, Section]:
    """Build the 18 dashboard sections. A missing table yields a warning and an empty section."""
    tables = {
        name: store.read_optional(name, "the report goes without it") for name in Table
    }
    hotspots = tables[Table.HOTSPOTS]
    scores = tables[Table.CONGESTION]
    schedule = tables[Table.SCHEDULE]
    modes = tables[Table.MODES]

    def build_section(
        name: Table, builder: Callable[[DataFrame], Section], default=_NO_LIST
    ) -> Section:
        return default if tables[name] is None else builder(tables[name])

    def build_list(name: Table, *order_by: Column | str) -> Section:
        return build_section(name, lambda df: Section.listing(df, order_by))

    def build_renamed_list(name: Table, *order_by: Column | str) -> Section:
        return build_section(name, lambda df: _build_renamed_section(df, *order_by))

    return {
        "meta": build_section(
            Table.CLEAN, partial(_build_meta_section, hotspots=hotspots), _NO_OBJECT
        ),
        "hotspots": build_section(Table.ENRICHED, _build_hotspots_section),
        "enforcement_priority": build_section(Table.STATIONS, _build_stations_section),
        "hourly_pattern": build_list(Table.JUNCTION_HOURS, "junction_name", "hour"),
        "predictions": build_section(
            Table.PREDICTIONS, partial(_build_predictions_section, schedule=schedule)
        ),
        "vehicle_breakdown": build_section(
            Table.CLEAN, _build_vehicles_section, _NO_OBJECT
        ),
        "daily_trend": build_section(Table.CLEAN, _build_trend_section),
        "cii_scores": build_section(
            Table.CONGESTION, partial(_build_congestion_section, modes=modes)
        ),
        "epi_rankings": build_renamed_list(Table.PRIORITY, "rank"),
        "roi_simulation": build_renamed_list(Table.RELIEF, "rank"),
        "before_after_simulation": build_section(
            Table.SPEEDS, partial(_build_speeds_section, scores=scores)
        ),
        "predictive_alerts": build_section(Table.ALERTS, _build_alerts_section),
        "deployment_schedule": build_section(
            Table.SCHEDULE, _build_deployments_section
        ),
        "model_metrics": _build_metrics_section(store),
        "feature_importance": build_list(Table.IMPORTANCE, "rank"),
        "center_validation": build_list(
            Table.COVERAGE, F.desc("divergence"), "cluster_id"
        ),
        "sensitivity_analysis": build_list(
            Table.SENSITIVITY, "perturbed_feature", "new_weight"
        ),
        "baseline_comparison": build_list(Table.BASELINES, F.desc("mae"), "method"),
    }


def _build_renamed_section(df: DataFrame, *order_by: Column | str) -> Section:
    fields = [
        F.col(name).alias(_DASHBOARD_FIELD_NAMES.get(name, name)) for name in df.columns
    ]
    return Section.listing(df, order_by, fields)


def _build_meta_section(clean: DataFrame, hotspots: DataFrame | None) -> Section:
    date_range = F.struct(
        F.col("first_date").alias("start"), F.col("last_date").alias("end")
    )
    summary = overview.summarise_dataset(clean, hotspots).withColumn(
        "date_range", date_range
    )
    return Section.single(summary.drop("first_date", "last_date"))


def _build_hotspots_section(enriched: DataFrame) -> Section:
    return Section.listing(overview.get_riskiest_hotspots(enriched), ["id"])


def _build_stations_section(ranking: DataFrame) -> Section:
    top_stations = ranking.filter(F.col("priority_rank") <= MAX_STATIONS_SHOWN)
    return Section.listing(top_stations, ["priority_rank"])


def _build_predictions_section(
    predictions: DataFrame, schedule: DataFrame | None
) -> Section:
    if schedule is None:
        return _NO_LIST
    scheduled = predictions.join(schedule, "junction_name", "left_semi")
    return Section.listing(
        scheduled, ["junction_name", "date", "hour"], staffing.PREDICTION_COLUMNS
    )


def _build_vehicles_section(clean: DataFrame) -> Section:
    return Section.mapping(
        overview.get_top_vehicle_types(clean), ["rank"], "vehicle_type", "violations"
    )


def _build_trend_section(clean: DataFrame) -> Section:
    return Section.listing(overview.daily_trend(clean), ["date"])


def _build_congestion_section(scores: DataFrame, modes: DataFrame | None) -> Section:
    defaults = {"enforcement_mode": MONITOR, "reason_string": ""}
    if modes is None:
        scores = scores.withColumns(
            {name: F.lit(value) for name, value in defaults.items()}
        )
    else:
        cluster_modes = modes.select("cluster_id", *defaults)
        scores = scores.join(cluster_modes, "cluster_id", "left").fillna(defaults)
    return _build_renamed_section(scores, F.desc("density_score"), "cluster_id")


def _build_speeds_section(speeds: DataFrame, scores: DataFrame | None) -> Section:
    if scores is None:
        return _build_renamed_section(speeds, "cluster_id")
    speeds_with_cii = speeds.join(
        scores.select("cluster_id", "cii"), "cluster_id", "left"
    )
    return _build_renamed_section(speeds_with_cii, F.desc("cii"), "cluster_id")


def _build_alerts_section(all_alerts: DataFrame) -> Section:
    top_alerts = all_alerts.orderBy(*alerts.alert_sort_order()).limit(ALERTS_SHOWN)
    return _build_renamed_section(top_alerts, *alerts.alert_sort_order())


def _build_deployments_section(schedule: DataFrame) -> Section:
    order_by = ["date", "hour", F.desc("officers_needed"), "junction_name"]
    return Section.listing(staffing.filter_active_deployments(schedule), order_by)


def _build_metrics_section(store: TableStore) -> Section:
    document = store.read_document(METRICS_DOCUMENT)
    if document is None:
        log.warning(
            "%s is missing from %s; the report goes without it",
            METRICS_DOCUMENT,
            store.folder,
        )
        return _NO_OBJECT
    return Section.literal(store.spark, document)
