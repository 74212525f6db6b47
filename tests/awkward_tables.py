"""Synthetic input tables with far more dirty values and ties than real data."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from kerbwatch import schemas
from tests.support import make_timestamp

TOWN_CENTRES = [
    (0.0, 0.0),
    (-17.25, 66.3),
    (48.0, 179.99),
    (48.0, -179.99),
    (89.98, 40.0),
]
NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "É",
    "Ａ",
    "🚗",
    "Unknown",
    "no junction",
    "Cluster near a",
]
COORDINATES = [None, math.nan, math.inf, -0.0, 90.0, -180.0, 180.0, 181.0]
TIMESTAMP_SUFFIXES = ["+00", "", "Z", ".999999999+00", "+05:30", "-11"]
INVALID_TIMESTAMPS = [None, "", "2025-02-30 10:00:00", "2025-01-01", "12:00:00"]
LABEL_LISTS = [
    '["WRONG PARKING"]',
    '["wrong parking\\t", "WRONG PARKING", "é"]',
    "['PARKING AT CORNER', 7]",
    '["a, [b]", ""]',
    '"DOUBLE PARKING"',
    '["cut',
    "[]",
    None,
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.dice = random.Random(seed)
        self.pick = self.dice.choice
        self.sites = [self.near(town, 0.009) for town in TOWN_CENTRES for _ in range(7)]

    def near(
        self, point: tuple[float, float], max_offset_deg: float
    ) -> tuple[float, float]:
        lat_offset, lon_offset = (
            self.dice.uniform(-max_offset_deg, max_offset_deg) for _ in range(2)
        )
        return point[0] + lat_offset, point[1] + lon_offset

    def mostly(self, typical_value, edge_cases):
        return typical_value if self.dice.random() < 0.9 else self.pick(edge_cases)

    def time(self) -> str | None:
        date_str = f"{self.pick(['2024-10', '2024-12', '2025-01'])}-{self.dice.randint(1, 31):02d}"
        time_str = (
            f"{self.pick([0, 6, 8, 12, 18, 23]):02d}:{self.pick(['00', '59'])}:59"
        )
        return self.mostly(
            f"{date_str}{self.pick(' T')}{time_str}{self.pick(TIMESTAMP_SUFFIXES)}",
            INVALID_TIMESTAMPS,
        )

    def ticket(self) -> dict:
        site_index = self.dice.randrange(len(self.sites))
        latitude, longitude = self.near(
            self.sites[site_index], self.pick([0.0, 0.00002, 0.004])
        )
        junction_name = NAMES[site_index // 3] if site_index % 3 == 2 else "No Junction"
        return {
            "id": self.mostly(f"T{self.dice.randrange(2000)}", [None, "", "hot"]),
            "latitude": self.mostly(latitude, COORDINATES),
            "longitude": self.mostly(longitude, COORDINATES),
            "location": self.pick([None, "", "NULL", ' "a",\r\nb\\']),
            "vehicle_type": self.pick([None, "CAR", "MAXI-CAB", *NAMES]),
            "violation_type": self.pick(LABEL_LISTS),
            "created_datetime": None if junction_name == "É" else self.time(),
            "validation_status": self.mostly("approved", [None, "Approved"]),
            "junction_name": self.mostly(
                junction_name, [None, f"once {self.dice.random()}"]
            ),
            "police_station": self.mostly(NAMES[site_index % 4], [None, *NAMES]),
            "created_by_id": self.pick([None, "", "OF1"]) if site_index % 4 else None,
            "closed_date": self.time() if site_index % 2 else None,
            "center_count": self.pick([None, math.nan, -3.0, 0.0, 8.0]),
        }

    def road(self) -> dict:
        return {
            "road_class": self.pick([None, "", "local", "Local", "arterial"]),
            "nearby_poi_type": self.pick([None, "none", "metro_station"]),
            "poi_distance_m": self.pick([None, math.nan, -1.0, 0.0, 35.5]),
        }

    def stamp(self, id_column: str, time_column: str, record_id: int) -> dict:
        return {
            id_column: record_id,
            time_column: make_timestamp(self.dice.randrange(3)),
        }


def write_tables(folder: Path, seed: int = 1) -> None:
    """Write violations, their updates, a road-attribute cache and map lookups into a folder."""
    generator = _RowGenerator(seed)
    tickets = [generator.ticket() for _ in range(2500)]
    updates = [
        generator.ticket() | generator.stamp("update_id", "exported_at", n)
        for n in range(-5, 500)
    ]
    points = [
        *generator.sites,
        *(generator.near(generator.pick(generator.sites), 0.001) for _ in range(1500)),
    ]
    geo_keys = sorted(
        {f"{lat:.4f}_{lon:.4f}" for lat, lon in points} | {"", "91.0_0.0", "0.0_0.0"}
    )
    lookups = [
        generator.ticket()
        | generator.stamp("lookup_id", "fetched_at", n)
        | {"answer": generator.mostly(generator.road(), [None])}
        for n in range(400)
    ]
    datasets = {
        "violations": (tickets + tickets[:100], schemas.RAW_VIOLATIONS),
        "violation_updates": (updates + updates[:50], schemas.VIOLATION_UPDATES),
        "geo_cache": (
            [{"geo_key": key} | generator.road() for key in geo_keys],
            schemas.GEO_CACHE,
        ),
        "geo_lookups": (lookups + lookups[:50], schemas.GEO_LOOKUPS),
    }
    for name, (records, schema) in datasets.items():
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(arrow_table, folder / f"{name}.parquet")
