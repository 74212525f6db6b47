"""Input readers and run setup helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbwatch.operators import cleaning, roads
from kerbwatch.operators.forecast.boosting import BoostingSettings
from kerbwatch.plans import profiling, upkeep
from kerbwatch.plans.run import Inputs, Run, Settings
from kerbwatch.plans.stages import Step
from kerbwatch.sources.keyed import KeyedTable
from kerbwatch.sources.landing import unpack_exports
from kerbwatch.sources.scratch import materialize, releasing_tables, make_scratch_folder
from kerbwatch.sources.tables import TableStore, input_path, read_geo_cache, read_input

# Clean table columns required by the time series and hotspot queries.
SERIES_COLUMNS = ("junction_name", "date", "hour")
PLACE_COLUMNS = (
    *SERIES_COLUMNS,
    "latitude",
    "longitude",
    "police_station",
    "vehicle_type",
    "center_count",
    "day_of_week",
    "primary_violation",
)
SCORING_COLUMNS = (*PLACE_COLUMNS, "violation_severity_score")


def read_raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw violations from the data folder."""
    return read_input(spark, data_dir, "violations")


def read_approved_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the approved violations, for queries that need no derived columns."""
    return cleaning.filter_approved(read_raw_tickets(spark, data_dir))


def read_clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the violations without materializing, for queries that scan them once."""
    return cleaning.clean_violations(read_raw_tickets(spark, data_dir))


def materialize_clean_tickets(
    spark: SparkSession, data_dir: str, columns: tuple[str, ...]
) -> DataFrame:
    """Materialize the given columns of the clean violations to avoid reparsing on each scan."""
    return materialize(read_clean_tickets(spark, data_dir).select(*columns), "clean")


def stage_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the received exports as CSV files into a new landing folder and return its path."""
    landing_dir = make_scratch_folder(spark, "landing")
    unpack_exports(read_input(spark, data_dir, "export_files"), landing_dir)
    return landing_dir


def open_store(spark: SparkSession, output_dir: str | None) -> TableStore:
    """Open a table store in ``output_dir``, or in a new scratch folder if none is given."""
    return TableStore(spark, output_dir or make_scratch_folder(spark, "output"))


def open_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    columns: tuple[str, ...] = ("*",),
    boosting: BoostingSettings = BoostingSettings(),
) -> Run:
    """Create a run context for a data folder without running any stages."""
    inputs = Inputs(
        input_path(data_dir, "violations"), input_path(data_dir, "geo_cache")
    )
    settings = Settings(clean_columns=columns, boosting=boosting)
    return Run(open_store(spark, output_dir), inputs, settings)


def prepare_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    columns: tuple[str, ...],
    *steps: Step,
    boosting: BoostingSettings = BoostingSettings(),
) -> Run:
    """Create a run context, write the clean table with the given columns, then run the steps."""
    run = open_run(spark, data_dir, output_dir, columns, boosting)
    with releasing_tables():
        profiling.store_clean(run, profiling.read_raw(run))
        for step in steps:
            step(run)
    return run


def load_road_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the data folder's road attributes, or an empty DataFrame if it has no cache."""
    return read_geo_cache(spark, input_path(data_dir, "geo_cache"))


def open_seeded_cache(store: TableStore, data_dir: str) -> KeyedTable:
    """Open the store's road-attribute cache table, seeding it from the data folder if missing."""
    cache = upkeep.open_cache_table(store.spark, store.path("geo_cache"))
    if not cache.exists():
        cache.replace(roads.to_sourced_cache(load_road_cache(store.spark, data_dir)))
    return cache
