"""Inputs, settings and output tables for a pipeline run."""

import datetime
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.functions.times import UTC
from kerbwatch.operators.congestion import CongestionWeights
from kerbwatch.operators.forecast.boosting import BoostingSettings
from kerbwatch.operators.forecast.panel import latest_date
from kerbwatch.operators.hotspots import HotspotRules
from kerbwatch.sources.tables import TableStore

MODEL_FOLDER = "forecaster"
METRICS_DOCUMENT = "forecast_metrics.json"
DASHBOARD_DOCUMENT = "dashboard.json"


class Table(StrEnum):
    """Names of the tables written by the pipeline stages."""

    CLEAN = "clean_violations"
    HOTSPOTS = "detect_hotspots"
    COVERAGE = "coverage_divergence"
    ENRICHED = "enrich_hotspots"
    STATIONS = "station_priority"
    JUNCTION_HOURS = "top_junction_hours"
    METRICS = "forecast_metrics"
    BASELINES = "baseline_comparison"
    IMPORTANCE = "feature_importance"
    PREDICTIONS = "forecast_next_week"
    SCHEDULE = "deployment_schedule"
    CONGESTION = "congestion_impact"
    PRIORITY = "priority_index"
    RELIEF = "relief_scores"
    SPEEDS = "peak_speed_scores"
    ALERTS = "predictive_alerts"
    SENSITIVITY = "weight_sensitivity"
    MODES = "enforcement_mode"


@dataclass(frozen=True)
class Inputs:
    """Input paths for a run.

    :param violations: path to the raw tickets: a Parquet table, the keyed table that updates are
        merged into, or export files if ``csv`` is set.
    :param geo_cache: optional path to the road attributes: a Parquet table, the cache that lookups
        are merged into, or a single ``.json`` file.
    """

    violations: str | None = None
    geo_cache: str | None = None
    csv: bool = False


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    :param zone: the time zone used to derive hours and dates.
    :param clean_columns: the columns to write to the clean table; defaults to all.
    :param cluster_sample: the number of unnamed tickets to sample for clustering; defaults to all.
    :param forecast_junctions: how many of the busiest junctions the model covers; None for all.
    :param as_of: the day before the first forecast day; defaults to the latest date in the data.
    """

    zone: str = UTC
    closed_column: str = "closed_date"
    clean_columns: tuple[str, ...] = ("*",)
    hotspots: HotspotRules = HotspotRules()
    cluster_sample: int | None = None
    forecast_junctions: int | None = 20
    as_of: datetime.date | None = None
    boosting: BoostingSettings = BoostingSettings()
    congestion: CongestionWeights = CongestionWeights()

    def last_known_date(self, clean: DataFrame) -> Column:
        """Return the forecast origin: ``as_of`` if set, otherwise the latest date in the data."""
        return F.lit(self.as_of) if self.as_of else latest_date(clean)


@dataclass(frozen=True)
class Run:
    """The table store, inputs and settings passed to each stage."""

    store: TableStore
    inputs: Inputs = Inputs()
    settings: Settings = Settings()

    @property
    def spark(self) -> SparkSession:
        """The Spark session for this run."""
        return self.store.spark
