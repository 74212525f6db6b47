"""Compare every query expressible in plain SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from kerbwatch.queries import sql
from kerbwatch.queries.catalog import QUERIES
from tests import awkward_tables
from tests.support import assert_same_table, connect_to_tables

# The relation each streaming job's final output must match. Other queries use their own name.
STREAMING_RELATIONS = {
    "stream_clean_violations": "clean_violations",
    "stream_geo_cache_upsert": "upsert_geo_cache",
    "stream_hourly_counts": "hourly_counts",
    "stream_named_hotspots": "named_hotspot_risk",
    "stream_station_load": "station_load",
    "stream_surge_alerts": "surge_alerts",
    "stream_violation_state": "violation_states",
    "stream_weekly_heat": "weekly_heat",
}
RELATIONS = {
    name: name for name in QUERIES if (files(sql) / f"{name}.sql").is_file()
} | STREAMING_RELATIONS


@pytest.fixture(scope="module", params=["given", "awkward"])
def folder(request, data_dir, tmp_path_factory) -> str:
    if request.param == "given":
        return data_dir
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_tables(edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Submit the selected queries concurrently, since a single query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(QUERIES[name], spark, folder) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RELATIONS)
def test_query_matches_reference_sql(results, folder, name):
    with connect_to_tables(folder) as connection:
        expected = connection.sql(sql.build_statement(RELATIONS[name])).to_arrow_table()

    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
