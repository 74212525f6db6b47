"""Tests for dependency-based scheduling of pipeline stages."""

import threading

from kerbwatch.plans.run import Run
from kerbwatch.plans.stages import COMPUTED, Stage, run_stages
from kerbwatch.sources.tables import TableStore


def test_stage_waits_for_dependencies_but_not_for_slow_independent_stage(
    spark, tmp_path
):
    completion_order, geo_done = [], threading.Event()

    def make_stage(name: str, *dependencies: str) -> Stage:
        def compute(_: Run) -> None:
            if name == "forecast":
                geo_done.wait(20)
            completion_order.append(name)
            if name == "geo":
                geo_done.set()

        return Stage(name, compute, needs=dependencies)

    stages = [
        make_stage("clean"),
        make_stage("hotspots", "clean"),
        make_stage("geo", "hotspots"),
        make_stage("forecast", "clean"),
        make_stage("decisions", "geo", "forecast"),
    ]

    outcomes = run_stages(Run(TableStore(spark, tmp_path)), stages)

    assert completion_order == ["clean", "hotspots", "geo", "forecast", "decisions"]
    assert outcomes == dict.fromkeys(completion_order, COMPUTED)
