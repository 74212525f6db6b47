"""Test hotspot ID tracking across successive runs on synthetic data."""

import datetime
from collections import Counter

from kerbwatch.operators.tracking import FOOTPRINT_CELLS_PER_DEGREE
from kerbwatch.plans.tracking import track_run
from kerbwatch.queries import places
from tests.support import rows, make_df

HOTSPOTS = (
    "cluster_id long, top_junction string, violation_count long, anchor long,"
    " centroid_lat double, centroid_lon double"
)
MEMBERS_SCHEMA = "anchor long, junction_name string, latitude double, longitude double"


def record_run(spark, folder, day: int, *hotspot_specs: str | list[int]):
    """Track a run whose hotspots are junction names or grid cell lists (one ticket per cell)."""
    hotspots, members = [], []
    for cluster_id, spec in enumerate(hotspot_specs):
        if isinstance(spec, str):
            hotspots.append((cluster_id, spec, 100, None, 0.0, 0.0))
            continue
        hotspots.append(
            (cluster_id, "Cluster near North", len(spec), cluster_id, 0.0, 0.0)
        )
        latitudes = [(cell + 0.5) / FOOTPRINT_CELLS_PER_DEGREE for cell in spec]
        members += [
            (cluster_id, "No Junction", latitude, 1.0) for latitude in latitudes
        ]
    input_dfs = make_df(spark, hotspots, HOTSPOTS), make_df(
        spark, members, MEMBERS_SCHEMA
    )
    events_df = track_run(*input_dfs, str(folder), datetime.date(2025, 1, day))
    return rows(events_df, "hotspot_id", "event", "related_id", "cluster_id")


def test_ids_are_stable_across_drift_splits_merges_and_inactivity(spark, tmp_path):
    first_events = record_run(
        spark, tmp_path, 1, "Mill", [1, 2], [10, 11, 12, 13], [20, 21], [23], [30]
    )
    assert first_events == [(n + 1, "new", None, n) for n in range(6)]

    second_specs = "Abbey", "Mill", [2, 3], [10], [12, 13], [20, 21, 22, 23]
    second_events = record_run(spark, tmp_path, 2, *second_specs)
    assert second_events == [
        (1, "continued", None, 1),
        (2, "continued", None, 2),
        (3, "continued", None, 4),
        (4, "continued", None, 5),
        (5, "merged", 4, None),
        (6, "faded", None, None),
        (7, "new", None, 0),
        (8, "split", 3, 3),
    ]

    third_events = record_run(spark, tmp_path, 3, [3, 4], [30, 31], [50])
    active_events = [row for row in third_events if row[1] != "faded"]
    assert active_events == [
        (2, "continued", None, 0),
        (6, "returned", None, 1),
        (9, "new", None, 2),
    ]
    assert [row[0] for row in third_events if row[1] == "faded"] == [1, 3, 4, 7, 8]

    assert record_run(spark, tmp_path, 2, *second_specs) == second_events


def test_history_keeps_one_id_per_junction_and_tracks_previous_rank(spark, data_dir):
    history = places.track_hotspot_identity(spark, data_dir).collect()

    run_dates = sorted({row.run_date for row in history})
    ranks = {
        (run_dates.index(row.run_date), row.hotspot_id): row.rank for row in history
    }
    assert len(run_dates) == 3
    assert len(ranks) == len(history)
    for row in history:
        assert row.previous_rank == ranks.get(
            (run_dates.index(row.run_date) - 1, row.hotspot_id)
        )

    clusters = [row for row in history if row.top_junction.startswith("Cluster near")]
    named_hotspots = {
        (row.top_junction, row.hotspot_id) for row in set(history) - set(clusters)
    }
    assert set(Counter(name for name, _ in named_hotspots).values()) == {1}
    assert any(row.event == "continued" for row in clusters)
