"""Tests for hotspots and cluster analyses, using hand-computed cases and brute-force references."""

from collections import Counter

import numpy as np
import pytest

from kerbwatch.operators import cleaning, clusters, hotspots, maps
from kerbwatch.queries import common, places, sql
from tests import brute_force
from tests.support import (
    METRES_PER_DEGREE,
    assert_same_table,
    export_timestamp,
    make_clean_df,
    distances_m,
    make_raw_df,
    rows,
    make_df,
    ticket,
)


def make_tickets_without_junction(
    metres_north: float, count: int, **fields
) -> list[dict]:
    location = {
        "junction_name": "No Junction",
        "latitude": metres_north / METRES_PER_DEGREE,
    }
    return [ticket(**location, **fields)] * count


def assign_clusters(tickets, radius_m=500):
    """Add each location's brute-force DBSCAN role and cluster to a pandas DataFrame of tickets."""
    points = tickets.groupby(["latitude", "longitude"], as_index=False).size()
    coordinates = points[["latitude", "longitude"]].to_numpy()
    weights = points["size"].to_numpy()
    points["role"], points["cluster"] = brute_force.dbscan(
        coordinates, weights, radius_m, 10
    )
    return tickets.merge(points)


@pytest.fixture(scope="module")
def located(duck):
    violations = duck.sql(sql.build_statement("located_violations"))
    return violations.select("latitude, longitude, junction_name, date").df()


@pytest.fixture(scope="module")
def given_unnamed(located):
    return located[located.junction_name == "No Junction"]


def test_hotspot_ids_order_named_junctions_first_then_clusters_south_to_north(spark):
    null_fields = {
        "created_datetime": None,
        "police_station": None,
        "vehicle_type": None,
    }
    tickets = [
        *[
            ticket(
                junction_name="b",
                created_datetime=export_timestamp(6, 9),
                center_count=1.0,
            )
        ]
        * 10,
        *[ticket(junction_name="b", created_datetime=export_timestamp(10, 3))] * 10,
        *[ticket(junction_name="B", latitude=0.0, longitude=0.0, **null_fields)] * 10,
        *[ticket(junction_name="nine located")] * 9,
        ticket(junction_name="nine located", longitude=181.0),
        *[ticket(junction_name=None)] * 50,
        *make_tickets_without_junction(9000, 40),
        *make_tickets_without_junction(0, 6),
        *make_tickets_without_junction(450, 6),
        *make_tickets_without_junction(5000, 9),
    ]

    hotspots_df = hotspots.detect_hotspots(make_clean_df(spark, tickets))

    columns = (
        "cluster_id",
        "top_junction",
        "risk_score",
        "center_count_mean",
        "peak_hour",
        "peak_day",
    )
    assert rows(hotspots_df, *columns) == [
        (0, "B", 25.0, 0.0, 0, "Unknown"),
        (1, "b", 50.0, 1.0, 3, "Friday"),
        (2, "Cluster near North", 30.0, 0.0, 12, "Monday"),
        (3, "Cluster near North", 100.0, 0.0, 12, "Monday"),
    ]


def test_cluster_below_min_size_after_border_assignment_is_dropped(spark):
    # The core point at 1,380 m needs the five rows at 900 m, which also border the first cluster.
    tickets = [
        *make_tickets_without_junction(0, 9),
        *make_tickets_without_junction(420, 1),
        *make_tickets_without_junction(900, 5),
        *make_tickets_without_junction(1380, 1),
    ]
    clean_df = make_clean_df(
        spark,
        [
            *tickets,
            *make_tickets_without_junction(1800, 4),
            *make_tickets_without_junction(9000, 10),
        ],
    )

    assert rows(
        clusters.monthly_clusters(clean_df), "cluster_no", "violation_count"
    ) == [(0, 15), (2, 10)]


def test_sampling_does_not_affect_named_hotspots(spark):
    unnamed_tickets = [
        row for metres in range(100) for row in make_tickets_without_junction(metres, 1)
    ]
    clean_df = make_clean_df(spark, [*[ticket()] * 60, *unnamed_tickets])

    members_df = hotspots.find_cluster_members(
        hotspots.sample_unnamed(clean_df, size=30)
    )

    hotspots_df = hotspots.detect_hotspots(clean_df, members=members_df)
    assert rows(hotspots_df, "cluster_id", "violation_count", "risk_score") == [
        (0, 60, 100),
        (1, 30, 50),
    ]


def test_coverage_divergence_is_normalised_by_max_violations_and_max_coverage(spark):
    schema = "cluster_id long, top_junction string, violation_count long, center_count_mean double"
    hotspot_rows = [(0, "a", 100, 5.0), (1, "a", 20, 0.0), (2, "b", 50, 10.0)]

    statuses = rows(
        hotspots.compute_coverage_divergence(make_df(spark, hotspot_rows, schema)),
        "cluster_id",
        "status",
    )
    zero_coverage_df = hotspots.compute_coverage_divergence(
        make_df(spark, hotspot_rows[1:2], schema)
    )

    assert statuses == [
        (0, "Under-policed Hotspot"),
        (1, "Balanced"),
        (2, "Over-policed Easy Spot"),
    ]
    assert rows(zero_coverage_df, "center_norm") == [(0.0,)]


def test_radius_sweep_matches_brute_force(spark, data_dir, given_unnamed):
    expected = []
    for radius_m in clusters.SWEEP_RADII_M:
        tickets = assign_clusters(given_unnamed, radius_m)
        sizes = Counter(tickets.cluster[tickets.cluster >= 0])
        roles = Counter(tickets.role)
        role_counts = roles["core"], roles["border"], roles["noise"]
        expected.append((radius_m, len(sizes), *role_counts, max(sizes.values())))

    assert rows(places.cluster_radius_sweep(spark, data_dir)) == expected


def test_radius_sweep_returns_every_radius_without_points(spark):
    sweep_df = clusters.radius_sweep(make_raw_df(spark, [ticket()]), radii_m=(50, 70))

    assert rows(sweep_df) == [(50, 0, 0, 0, 0, 0), (70, 0, 0, 0, 0, 0)]


def test_monthly_clusters_match_brute_force(spark, data_dir, given_unnamed):
    expected = []
    for month, tickets in given_unnamed.groupby(given_unnamed.date.dt.to_period("M")):
        for cluster_no, members in assign_clusters(tickets).groupby("cluster"):
            if cluster_no >= 0 and len(members) >= 10:
                centroid = [
                    pytest.approx(members[axis].mean(), abs=1e-9)
                    for axis in members.columns[:2]
                ]
                month_start = month.start_time.date()
                expected.append(
                    (
                        month_start,
                        cluster_no,
                        len(members),
                        *centroid,
                        members.date.nunique(),
                    )
                )

    assert rows(places.monthly_clusters(spark, data_dir)) == expected


def test_sample_containing_all_rows_yields_all_hotspots(
    spark, duck, data_dir, given_unnamed
):
    if len(given_unnamed) > 15_000:
        pytest.skip("these tables have more unnamed rows than the sample takes")
    expected = duck.sql(sql.build_statement("detect_hotspots")).to_arrow_table()

    assert places.sample_unnamed_rows(spark, data_dir).count() == len(given_unnamed)
    assert_same_table(places.sampled_hotspots(spark, data_dir), expected)


def assert_density_within_bounds(density_df, coordinates):
    cells = rows(density_df)
    assert sum(violations for _, _, violations, _ in cells) == len(coordinates)
    for lat_cell, lon_cell, _, nearby_count in cells:
        distances = distances_m(
            (np.array([[lat_cell, lon_cell]]) + 0.5) / 1000, coordinates
        )
        assert (distances <= 400).sum() <= nearby_count <= (distances <= 600).sum()


def test_local_density_is_bounded_by_counts_within_400_and_600_metres(
    spark, data_dir, located
):
    coordinates = located[["latitude", "longitude"]].to_numpy()

    assert_density_within_bounds(
        places.approx_local_density(spark, data_dir), coordinates
    )


def test_local_density_handles_poles_and_antimeridian(spark):
    coordinates = [
        (90, 0),
        (90, 180),
        (89.999, -100),
        (-90, 3),
        (0, 180),
        (0, -180),
        (0.002, 179.998),
    ]
    tickets_df = make_raw_df(
        spark, [ticket(latitude=lat, longitude=lon) for lat, lon in coordinates]
    )

    assert_density_within_bounds(
        maps.estimate_local_density(tickets_df), np.array(coordinates)
    )


def test_sample_has_exact_size_preserves_station_shares_and_ignores_row_order(
    spark, data_root, tmp_path
):
    input_dir = str(data_root / "sf0.1")
    tickets_df = common.read_raw_tickets(spark, input_dir)
    tickets_df.repartition(5).write.parquet(str(tmp_path / "violations.parquet"))
    eligible_df = cleaning.filter_unnamed_locations(
        cleaning.filter_approved(tickets_df)
    ).select("police_station")

    sample_df, reordered_sample_df = (
        places.sample_unnamed_rows(spark, path) for path in (input_dir, str(tmp_path))
    )
    hotspots_df, reordered_hotspots_df = (
        places.sampled_hotspots(spark, path) for path in (input_dir, str(tmp_path))
    )

    assert eligible_df.count() > 3 * sample_df.count() == 45_000
    assert rows(sample_df) == rows(reordered_sample_df)
    sample_shares, population_shares = (
        df.toPandas().police_station.value_counts(normalize=True, dropna=False)
        for df in (sample_df, eligible_df)
    )
    assert sample_shares.sub(population_shares, fill_value=0).abs().max() < 0.02
    assert rows(hotspots_df) == rows(reordered_hotspots_df)
    sizes = rows(
        hotspots_df.where("top_junction LIKE 'Cluster near %'"), "violation_count"
    )
    assert min(sizes)[0] >= 10
    assert sum(size for (size,) in sizes) <= 15_000
