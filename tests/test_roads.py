"""Tests for road-attribute cache JSON I/O, merges and enrichment. All entries are synthetic."""

import json
import math
import re

from kerbwatch import schemas
from kerbwatch.operators import roads
from kerbwatch.plans import upkeep
from kerbwatch.queries import loading
from kerbwatch.sources.geo_json import read_cache_files, write_cache_files
from kerbwatch.sources.tables import read_geo_cache
from tests.support import make_lookup, rows, make_df

CENTROIDS_SCHEMA = "cluster_id long, centroid_lat double, centroid_lon double"


def test_cache_file_parsing_matches_stdlib_json(spark, duck, data_dir):
    expected = []
    for file_id, body in duck.sql(
        "SELECT cache_file_id, body FROM geo_cache_files"
    ).fetchall():
        try:
            entries = json.loads(body or "")
        except ValueError:
            continue
        expected += [
            (
                file_id,
                key,
                *map(float, key.split("_")),
                *map(entry.get, roads.DEFAULT_ROAD_ATTRIBUTES),
            )
            for key, entry in entries.items()
            if re.fullmatch(r"-?\d+\.\d+_-?\d+\.\d+", key)
        ]

    assert rows(loading.read_geo_cache_files(spark, data_dir)) == sorted(expected)


def test_malformed_cache_files_are_reported_and_skipped(spark, tmp_path):
    entry = '"1.0_2.0": {"road_class": "local"}'
    bodies = [
        f"""{{{entry},
            "1.0_2.0": {{"road_class": 7, "nearby_poi_type": "5", "poi_distance_m": -1, "x": []}},
            "3.0_4.0": {{"road_class": "", "nearby_poi_type": {{}}, "poi_distance_m": "12"}},
            "5.0_6.0": "{{}}", "7.0_8.0": {{}}, "7.0_8.0": null, "1,0_2,0": {{}}}}""",
        '{"1.0_2.0": {"road_class": "first", "road_class": "last", "poi_distance_m": 1.5e1}}',
        " {} ",
        f'{{{entry}, "3.0',
        f"{{{entry}}} {{}}",
        f"[{{{entry}}}]",
        f"{{{entry}}}".replace('"', "'"),
        "",
    ]
    for file_id, body in enumerate(bodies):
        (tmp_path / f"cache_{file_id}.json").write_text(body)

    result = read_cache_files(spark, str(tmp_path))

    assert rows(result.entries) == [
        (0, "1.0_2.0", 1.0, 2.0, None, "5", -1.0),
        (0, "3.0_4.0", 3.0, 4.0, "", None, None),
        (1, "1.0_2.0", 1.0, 2.0, "last", None, 15.0),
    ]
    assert rows(result.problems, "cache_file_id", "geo_key", "problem") == [
        (0, "1,0_2,0", "invalid key"),
        (0, "5.0_6.0", "entry is no object"),
        (0, "7.0_8.0", "entry is no object"),
        *[(file_id, None, "unreadable file") for file_id in range(3, 8)],
    ]


def test_missing_cache_is_read_as_empty(spark, tmp_path):
    assert read_cache_files(spark, str(tmp_path / "nowhere")).entries.isEmpty()
    assert read_geo_cache(spark, str(tmp_path / "nowhere")).isEmpty()


def test_cache_round_trips_through_multiple_json_files(spark, tmp_path):
    entries = [
        (f"{n}.5_-2.25", 'côte "A"' if n % 2 else None, "none", n / 7)
        for n in range(40)
    ]
    cache_df = make_df(spark, entries, schemas.GEO_CACHE)

    write_cache_files(cache_df, str(tmp_path / "json"), per_file=10)

    json_objects = [
        json.loads(part.read_bytes() or "{}") for part in tmp_path.glob("json/part-*")
    ]
    assert sum(map(bool, json_objects)) == 4
    reloaded_df = read_cache_files(spark, str(tmp_path / "json")).entries
    assert rows(reloaded_df, *schemas.GEO_CACHE.names) == rows(cache_df)


def test_merge_inserts_earliest_valid_lookup_and_preserves_existing_entries(
    spark, tmp_path
):
    cache_table = upkeep.open_cache_table(spark, str(tmp_path))
    first_batch = [
        make_lookup(1, 0, 1.0, None),
        make_lookup(4, 5, 1.00004, "winner"),
        make_lookup(4, 5, 1.00004, "winner"),
        make_lookup(5, 5, 1.0, "larger id"),
        make_lookup(2, 9, 1.0, "later"),
        make_lookup(6, 0, 91.0, "off the globe"),
        make_lookup(7, 0, None, "nowhere"),
    ]
    second_batch = [
        make_lookup(8, 0, 1.0, "earlier, but the key is taken"),
        make_lookup(9, 0, 3.0, "new"),
    ]

    for batch in (first_batch, second_batch, second_batch):
        upkeep.merge_lookups(cache_table, make_df(spark, batch, schemas.GEO_LOOKUPS))

    actual = rows(cache_table.read(), "geo_key", "road_class", "lookup_id")
    assert actual == [("1.0_2.0", "winner", 4), ("3.0_2.0", "new", 9)]


def test_hotspots_are_enriched_with_cached_attributes_or_defaults(spark):
    hotspots_df = make_df(
        spark, [(n, n + 0.00001, 2.0) for n in range(5)], CENTROIDS_SCHEMA
    )
    entries = [
        ("0.0_2.0", "arterial", "metro_station", 9.0),
        ("1.0_2.0", "Local", None, 99.0),
        ("2.0_2.0", None, "none", -1.0),
        ("3.0_2.0", "collector", "none", math.nan),
        ("4.00_2.0", "arterial", "metro_station", 1.0),
    ]

    enriched_df = roads.enrich_hotspots(
        hotspots_df, make_df(spark, entries, schemas.GEO_CACHE)
    )

    assert rows(enriched_df.drop("centroid_lat", "centroid_lon", "geo_key")) == [
        (0, True, "arterial", 0.3, "metro_station", 1.0),
        (1, True, "Local", 0.5, None, 0.082),
        (2, True, None, 0.5, "none", 0.0),
        (3, True, "collector", 0.6, "none", 0.0),
        (4, False, "local", 0.9, "none", 0.0),
    ]


def test_proximity_score_is_zero_when_all_distances_are_equal(spark):
    hotspots_df = make_df(spark, [(0, 1.0, 2.0), (1, 3.0, 4.0)], CENTROIDS_SCHEMA)

    enriched_df = roads.enrich_hotspots(hotspots_df, read_geo_cache(spark, None))

    assert rows(enriched_df, "choke_proximity_score") == [(0.0,), (0.0,)]
