"""A recovery drill that verifies an interrupted run resumes correctly on a given file system."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from kerbwatch.errors import KerbwatchError
from kerbwatch.plans import deciding, profiling
from kerbwatch.plans.run import Run, Table
from kerbwatch.plans.stages import Stage, run_stages
from kerbwatch.sources import files
from kerbwatch.sources.tables import TableStore, get_overwrite_writer

# Stages that don't require a model, each reduced to its main table and run sequentially.
RECOVERY_DRILL_STAGES = (
    Stage("clean", profiling.clean_and_report, (Table.CLEAN,), source="violations"),
    Stage("hotspots", profiling.store_hotspots, (Table.HOTSPOTS,), ("clean",)),
    Stage(
        "geo",
        profiling.store_enriched,
        (Table.ENRICHED,),
        ("hotspots",),
        source="geo_cache",
    ),
    Stage("stations", profiling.store_stations, (Table.STATIONS,), ("geo",)),
    Stage("decisions", deciding.store_congestion, (Table.CONGESTION,), ("stations",)),
    Stage("mode", deciding.store_modes, (Table.MODES,), ("decisions",)),
)


class SimulatedCrashError(KerbwatchError):
    """Raised to simulate a crash during the recovery drill."""


class FaultInjectingStore(TableStore):
    """A store that writes one table without a success marker, then simulates a crash."""

    def __init__(self, spark: SparkSession, folder: str, stop_at: str):
        super().__init__(spark, folder)
        self.stop_at = stop_at

    def write(
        self, name: str, table: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        if name != self.stop_at:
            return super().write(name, table, order_by)
        no_marker_options = dict.fromkeys(files.SUCCESS_MARKER_OPTIONS, "false")
        get_overwrite_writer(table, self.path(name)).format("parquet").save(
            **no_marker_options
        )
        raise SimulatedCrashError(f"Stopped while writing {name}")


def simulate_crash_and_resume(
    run: Run, stop_at: Table, stages: Sequence[Stage] = RECOVERY_DRILL_STAGES
) -> dict[str, str]:
    """Simulate a crash while writing ``stop_at``, resume the run, and return stage statuses."""
    with suppress(SimulatedCrashError):
        run_stages(
            replace(
                run, store=FaultInjectingStore(run.spark, run.store.folder, stop_at)
            ),
            stages,
        )
    return run_stages(run, stages, resume=True)
