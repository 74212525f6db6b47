"""Define, run and resume the pipeline stages, from raw violations to the dashboard."""

import logging
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from kerbwatch.concurrency import run_concurrently
from kerbwatch.errors import ConfigurationError
from kerbwatch.plans import deciding, forecasting, profiling, report
from kerbwatch.plans.run import (
    DASHBOARD_DOCUMENT,
    METRICS_DOCUMENT,
    MODEL_FOLDER,
    Run,
    Table,
)
from kerbwatch.sources import files
from kerbwatch.sources.scratch import releasing_tables

log = logging.getLogger(__name__)

COMPUTED, REUSED = "computed", "reused"

Step = Callable[[Run], object]


@dataclass(frozen=True)
class Stage:
    """A unit of work that is marked complete and reused as a whole.

    :param needs: the upstream stages whose outputs it reads.
    :param source: the ``Inputs`` field that it reads, if any.
    :param tuned_by: the ``Settings`` fields that its outputs depend on.
    """

    name: str
    compute: Step
    tables: tuple[Table, ...] = ()
    needs: tuple[str, ...] = ()
    source: str | None = None
    tuned_by: tuple[str, ...] = ()
    documents: tuple[str, ...] = ()


def chain_steps(*steps: Step) -> Step:
    """Combine steps into one that runs them in order, so each can read the previous output."""
    return lambda run: [step(run) for step in steps]


def parallelize_steps(*steps: Step) -> Step:
    """Combine independent steps into one that runs them concurrently."""
    return lambda run: run_concurrently(
        run.spark, [partial(step, run) for step in steps]
    )


def _run_forecast_stage(run: Run) -> None:
    training = forecasting.train(run)
    predict = partial(forecasting.store_predictions, training=training)
    parallelize_steps(
        chain_steps(predict, forecasting.store_schedule),
        partial(forecasting.store_metrics, training=training),
        partial(forecasting.store_baselines, training=training),
        partial(forecasting.store_importance, training=training),
    )(run)


def _run_decision_stage(run: Run) -> None:
    deciding.store_congestion(run)
    parallelize_steps(
        chain_steps(deciding.store_priority, deciding.store_sensitivity),
        deciding.store_relief,
        deciding.store_speeds,
        deciding.store_alerts,
    )(run)


STAGES = (
    Stage(
        "clean",
        profiling.clean_and_report,
        (Table.CLEAN,),
        source="violations",
        tuned_by=("zone", "closed_column", "clean_columns"),
    ),
    Stage(
        "hotspots",
        chain_steps(profiling.store_hotspots, profiling.store_coverage),
        (Table.HOTSPOTS, Table.COVERAGE),
        needs=("clean",),
        tuned_by=("hotspots", "cluster_sample"),
    ),
    Stage(
        "geo",
        profiling.store_enriched,
        (Table.ENRICHED,),
        ("hotspots",),
        source="geo_cache",
    ),
    Stage(
        "stations",
        parallelize_steps(profiling.store_stations, profiling.store_junction_hours),
        (Table.STATIONS, Table.JUNCTION_HOURS),
        needs=("clean",),
    ),
    Stage(
        "forecast",
        _run_forecast_stage,
        (
            Table.METRICS,
            Table.BASELINES,
            Table.IMPORTANCE,
            Table.PREDICTIONS,
            Table.SCHEDULE,
        ),
        needs=("clean",),
        tuned_by=("forecast_junctions", "as_of", "boosting"),
        documents=(MODEL_FOLDER, METRICS_DOCUMENT),
    ),
    Stage(
        "decisions",
        _run_decision_stage,
        (
            Table.CONGESTION,
            Table.PRIORITY,
            Table.RELIEF,
            Table.SPEEDS,
            Table.ALERTS,
            Table.SENSITIVITY,
        ),
        needs=("clean", "hotspots", "geo", "forecast"),
        tuned_by=("congestion",),
    ),
    Stage("mode", deciding.store_modes, (Table.MODES,), needs=("clean", "decisions")),
    Stage(
        "report",
        report.write_dashboard,
        needs=("clean", "hotspots", "geo", "stations", "forecast", "decisions", "mode"),
        documents=(DASHBOARD_DOCUMENT,),
    ),
)


def select_stages(names: Iterable[str]) -> list[Stage]:
    """Return the named stages in execution order."""
    requested = set(names)
    available = [stage.name for stage in STAGES]
    if unknown := requested.difference(available):
        raise ConfigurationError(
            f"Unknown stages {sorted(unknown)}; choose from {available}"
        )
    return [stage for stage in STAGES if stage.name in requested]


def run_stages(
    run: Run, stages: Sequence[Stage] = STAGES, resume: bool = False
) -> dict[str, str]:
    """Run the stages, concurrently where possible, and return whether each was computed or reused.

    Omitted upstream stages must already have written their outputs. With ``resume``, a stage is
    reused if it completed with the same input, settings and upstream results, and all its outputs
    are intact. Otherwise it is recomputed and its outputs are overwritten.
    """
    statuses: dict[str, str] = {}
    while pending := {
        stage.name: stage for stage in stages if stage.name not in statuses
    }:
        ready = [
            stage
            for stage in pending.values()
            if pending.keys().isdisjoint(stage.needs)
        ]
        if not ready:
            raise ConfigurationError(f"The stages {list(pending)} wait for each other")
        branches = [
            partial(_run_branch, run, stage, pending, resume) for stage in ready
        ]
        for branch_statuses in run_concurrently(run.spark, branches):
            statuses.update(branch_statuses)
    return {stage.name: statuses[stage.name] for stage in stages}


def _run_branch(
    run: Run, first: Stage, pending: dict[str, Stage], resume: bool
) -> dict[str, str]:
    """Run a stage, then the stages blocked only by it, without waiting for other branches."""
    downstream: dict[str, Stage] = {}
    for stage in pending.values():
        pending_deps = pending.keys() & stage.needs
        if pending_deps and pending_deps <= {first.name, *downstream}:
            downstream[stage.name] = stage
    statuses = {first.name: _run_stage(run, first, resume)}
    return statuses | run_stages(run, list(downstream.values()), resume)


def _stage_record_path(stage_name: str) -> str:
    return f"_stages/{stage_name}.json"


def _read_stage_record(run: Run, stage_name: str) -> dict:
    return run.store.read_document(_stage_record_path(stage_name)) or {}


def _run_stage(run: Run, stage: Stage, resume: bool) -> str:
    source_path = getattr(run.inputs, stage.source) if stage.source else None
    cache_key = {
        "input": source_path and files.compute_fingerprint(run.spark, source_path),
        "settings": {
            name: repr(getattr(run.settings, name)) for name in stage.tuned_by
        },
        "upstream": {
            name: _read_stage_record(run, name).get("result_id") for name in stage.needs
        },
    }
    record = _read_stage_record(run, stage.name)
    if (
        resume
        and record.get("complete")
        and record["basis"] == cache_key
        and _has_all_outputs(run, stage)
    ):
        log.info("Stage %s is up to date", stage.name)
        return REUSED

    log.info("Running stage %s", stage.name)
    run.store.write_document(_stage_record_path(stage.name), {"complete": False})
    with releasing_tables():
        stage.compute(run)
    completion_record = {
        "complete": True,
        "result_id": uuid.uuid4().hex,
        "basis": cache_key,
    }
    run.store.write_document(_stage_record_path(stage.name), completion_record)
    return COMPUTED


def _has_all_outputs(run: Run, stage: Stage) -> bool:
    documents_exist = (
        files.exists(run.spark, run.store.path(name)) for name in stage.documents
    )
    return all(map(run.store.has, stage.tables)) and all(documents_exist)
