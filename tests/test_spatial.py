"""Compare grid-based spatial searches with brute-force results on synthetic points worldwide."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbwatch.errors import ConfigurationError
from kerbwatch.operators.spatial import blocks
from kerbwatch.operators.spatial.boxes import COMPARISON_BUDGET
from kerbwatch.operators.spatial.components import connected_components
from kerbwatch.operators.spatial.dbscan import dbscan
from kerbwatch.operators.spatial.neighbours import (
    find_min_key_within_radius,
    find_nearest_within_radius,
    compute_neighbour_totals,
)
from tests import brute_force
from tests.support import METRES_PER_DEGREE, distances_m, rows, make_df

POINTS_SCHEMA = "latitude double, longitude double, weight long"
CANDIDATES_SCHEMA = "latitude double, longitude double, key int"

# The small budget forces several rounds of bounding-box subdivision.
BUDGETS = [COMPARISON_BUDGET, 30]


def generate_scattered_points(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate dense and sparse groups of weighted points at the equator, antimeridian and poles."""
    rng = np.random.default_rng(seed)
    point_groups = [
        np.array([[90, 0], [90, 77], [-90, 10], [0, 180], [0, -180], [0, 0]])
    ]
    for origin in ((0, 0), (-17.2, 66.5), (0, 180), (64, -179.999), (89.9, 20)):
        degrees_per_metre = (
            np.array([1, 1 / np.cos(np.radians(origin[0]))]) / METRES_PER_DEGREE
        )
        point_groups.append(
            origin + rng.uniform(-3000, 3000, (90, 2)) * degrees_per_metre
        )
        for stddev_m in (2, 10, 40, 40, 90, 90, 200):
            centre = rng.uniform(-1500, 1500, 2)
            point_groups.append(
                origin + rng.normal(centre, stddev_m, (30, 2)) * degrees_per_metre
            )
    for pole in (-1, 1):
        polar_cap = [pole * (90 - rng.uniform(0, 0.02, 90)), rng.uniform(-180, 180, 90)]
        point_groups.append(np.column_stack(polar_cap))
    coords = np.concatenate(point_groups)
    out_of_range = np.abs(coords[:, 1]) > 180
    coords[out_of_range, 1] = (coords[out_of_range, 1] + 180) % 360 - 180
    return coords, rng.choice([1, 1, 1, 1, 2, 3], len(coords))


def make_points_df(spark, coords, weights):
    return make_df(
        spark,
        [(*p, w) for p, w in zip(coords.tolist(), weights, strict=True)],
        POINTS_SCHEMA,
    )


def make_meridian_points_df(spark, offsets_and_weights):
    points = [
        (offset_m / METRES_PER_DEGREE, 5.0, weight)
        for offset_m, weight in offsets_and_weights
    ]
    return make_df(spark, points, POINTS_SCHEMA)


def assert_clusters_match_brute_force(
    spark, coords, weights, radius_m, min_weight, budget
):
    roles, labels = brute_force.dbscan(coords, weights, radius_m, min_weight)

    clustering = dbscan(
        make_points_df(spark, coords, weights), radius_m, min_weight, budget
    )

    anchors = {label: row[0] for label, row in enumerate(rows(clustering.anchors))} | {
        -1: None
    }
    expected = [
        (*p, role, anchors[label])
        for p, role, label in zip(coords, roles, labels, strict=True)
    ]
    assert rows(clustering.labelled_points().drop("weight")) == sorted(expected)
    return roles, labels


@pytest.mark.parametrize(
    ("seed", "radius_m", "min_weight", "budget"),
    [
        (1, 500, 10, COMPARISON_BUDGET),
        (2, 500, 10, 30),
        (3, 120, 25, 30),
        (4, 400, 1, 30),
    ],
)
def test_dbscan_matches_brute_force(spark, seed, radius_m, min_weight, budget):
    roles, labels = assert_clusters_match_brute_force(
        spark, *generate_scattered_points(seed), radius_m, min_weight, budget
    )

    assert labels.max() > 5
    assert len(set(roles)) == (3 if min_weight > 1 else 1)


@pytest.mark.parametrize("budget", BUDGETS)
def test_dense_diagonal_lines_merge_only_when_a_pair_is_within_radius(spark, budget):
    # Two pairs of parallel lines 502 m apart. In the second pair, one point is shifted 4 m closer.
    direction = np.array([1, 1]) / np.sqrt(2)
    normal = np.array([1, -1]) / np.sqrt(2)
    line = np.arange(0, 900, 6)[:, None] * direction
    perturbed_line = line.copy()
    perturbed_line[70] += 4 * normal
    lines_m = [
        line,
        line + 502 * normal,
        perturbed_line + 9000,
        line + 502 * normal + 9000,
    ]
    coords = np.concatenate(lines_m) / METRES_PER_DEGREE

    _, labels = assert_clusters_match_brute_force(
        spark, coords, np.ones(len(coords), int), 500, 10, budget
    )

    assert labels.max() + 1 == 3


def test_border_point_joins_first_cluster_without_merging_clusters(spark):
    offsets_and_weights = [(0, 9), (400, 1), (880, 1), (1360, 1), (1760, 9), (9000, 9)]

    points_df = dbscan(
        make_meridian_points_df(spark, offsets_and_weights), 500, 10
    ).labelled_points()

    _, roles, anchors = zip(*rows(points_df, "latitude", "role", "anchor"), strict=True)
    assert roles == ("core", "core", "border", "core", "core", "noise")
    assert anchors[0] == anchors[1] == anchors[2] < anchors[3] == anchors[4]
    assert anchors[5] is None


def test_sparse_core_points_link_to_each_other_and_dense_cell_without_duplicates(
    spark, monkeypatch
):
    captured_edges = []

    def spy_connected_components(edges):
        captured_edges.extend(rows(edges))
        return connected_components(edges)

    monkeypatch.setattr(
        f"{dbscan.__module__}.connected_components", spy_connected_components
    )

    clustering = dbscan(
        make_meridian_points_df(spark, [(0, 10), (480, 1), (490, 1)]), 500, 10
    )

    assert len(captured_edges) == len(set(map(frozenset, captured_edges))) == 6
    assert rows(clustering.labelled_points(), "role") == [("core",)] * 3
    assert clustering.anchors.count() == 1


def test_long_chain_forms_one_cluster_unless_spacing_exceeds_radius(spark):
    connected_df = make_meridian_points_df(
        spark, [(490 * step, 10) for step in range(2000)]
    )
    isolated_df = make_meridian_points_df(
        spark, [(510 * step, 10) for step in range(40)]
    )
    layered_df = connected_df.withColumn("layer", F.lit(0)).union(
        isolated_df.withColumn("layer", F.lit(262_143))
    )

    points_df = dbscan(layered_df, 500, 10).labelled_points()
    cluster_counts_df = points_df.groupBy("layer").agg(F.countDistinct("anchor"))

    assert rows(cluster_counts_df) == [(0, 1), (262_143, 40)]


@pytest.mark.parametrize("budget", BUDGETS)
def test_neighbour_totals_match_brute_force(spark, budget):
    coords, weights = generate_scattered_points(5)
    within_radius = distances_m(coords, coords) <= 500
    expected = zip(
        *coords.T,
        weights,
        within_radius.sum(axis=1),
        within_radius @ weights,
        strict=True,
    )

    totals_df = compute_neighbour_totals(
        make_points_df(spark, coords, weights), 500, budget
    )

    assert rows(totals_df) == sorted(expected)


def test_neighbour_totals_match_brute_force_when_tasks_split_a_dense_region(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "POINTS_PER_BLOCK", 700)
    rng = np.random.default_rng(9)
    coords = (-17.2, 66.5) + rng.uniform(-300, 300, (3000, 2)) / METRES_PER_DEGREE
    weights = rng.integers(1, 5, len(coords))
    within_radius = distances_m(coords, coords) <= 500

    totals_df = compute_neighbour_totals(make_points_df(spark, coords, weights), 500)

    expected = zip(
        *coords.T,
        weights,
        within_radius.sum(axis=1),
        within_radius @ weights,
        strict=True,
    )
    assert rows(totals_df) == sorted(expected)


def test_min_key_within_radius_matches_brute_force(spark):
    (coords, weights), candidate_coords = (
        generate_scattered_points(6),
        generate_scattered_points(7)[0],
    )
    candidates_df = make_df(
        spark,
        [(*point, key) for key, point in enumerate(candidate_coords.tolist())],
        CANDIDATES_SCHEMA,
    )
    within_radius = distances_m(coords, candidate_coords) <= 500

    min_keys_df = find_min_key_within_radius(
        make_points_df(spark, coords, weights), candidates_df, "key", 500
    )

    expected_keys = [row.argmax() if row.any() else None for row in within_radius]
    assert rows(min_keys_df, "latitude", "longitude", "key") == sorted(
        zip(*coords.T, expected_keys, strict=True)
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_nearest_candidate_matches_brute_force(spark, budget):
    coords, weights = generate_scattered_points(6)
    candidate_coords = generate_scattered_points(7)[0][6:]
    # Duplicate every candidate location to check that ties are broken by the smaller key.
    candidate_rows = [
        (*point, key)
        for key, point in enumerate(
            [*candidate_coords.tolist(), *candidate_coords.tolist()]
        )
    ]
    distances = distances_m(coords, candidate_coords)
    expected = sorted(
        (
            *point,
            *(
                (row.argmin(), pytest.approx(row.min()))
                if row.min() <= 500
                else (None, None)
            ),
        )
        for point, row in zip(coords, distances, strict=True)
    )

    candidates_df = make_df(
        spark, candidate_rows, "latitude double, longitude double, key int"
    )
    nearest_df = find_nearest_within_radius(
        make_points_df(spark, coords, weights), candidates_df, "key", 500, budget
    )

    assert rows(nearest_df, "latitude", "longitude", "key", "distance_m") == expected


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], POINTS_SCHEMA)

    assert dbscan(empty_df, 500, 10).labelled_points().isEmpty()
    assert compute_neighbour_totals(empty_df, 500).isEmpty()


def test_rejects_radius_too_small_for_grid(spark):
    with pytest.raises(ConfigurationError, match="radius"):
        dbscan(make_df(spark, [], POINTS_SCHEMA), 0.5, 10)


@pytest.mark.parametrize("edges_per_task", [100_000, 150])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = np.random.default_rng(8)
    shuffled_nodes = (rng.permutation(400) + 1000).tolist()
    edges = [
        *((node, node + 1) for node in range(600)),
        *zip(shuffled_nodes, shuffled_nodes[1:], strict=False),
        *((2999, leaf) for leaf in range(2000, 2400)),
        *map(tuple, rng.integers(5000, 5600, (300, 2)).tolist()),
        (9000, 9000),
    ]

    components_df = connected_components(
        make_df(spark, edges, "one long, other long"), edges_per_task
    )

    assert rows(components_df) == sorted(brute_force.components(edges).items())
