"""Helpers for building test DataFrames and comparing results. All tickets are synthetic."""

import datetime
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbwatch import schemas
from kerbwatch.operators.cleaning import clean_violations

METRES_PER_DEGREE = 6_371_000 * np.pi / 180

EXPORT_HEADER = ",".join(["id", *schemas.REQUIRED_COLUMNS, "location"])

_DEFAULT_TICKET = {
    "id": "T1",
    "latitude": -17.0,
    "longitude": 66.0,
    "vehicle_type": "CAR",
    "violation_type": '["NO PARKING"]',
    "created_datetime": "2025-01-06 12:00:00+00",
    "validation_status": "approved",
    "junction_name": "Mill Cross",
    "police_station": "North",
    "created_by_id": "OF1",
}


def ticket(**overrides) -> dict:
    """Build a ticket, by default approved and created at noon on Monday, 6 January 2025."""
    return _DEFAULT_TICKET | overrides


def update(update_id: int, minute: int, **overrides) -> dict:
    """Build an update to a :func:`ticket`, exported at the given minute of a fixed hour."""
    return ticket(update_id=update_id, exported_at=make_timestamp(minute), **overrides)


def make_lookup(
    lookup_id: int, minute: int, latitude: float | None, road_class: str | None
) -> tuple:
    """Build a map lookup row at longitude 2. A null road class represents a failed lookup."""
    return (
        lookup_id,
        make_timestamp(minute),
        latitude,
        2.0,
        road_class and {"road_class": road_class},
    )


def make_export_line(
    ticket_id: str, location: str = "High Street", latitude: str = "-17.5"
) -> str:
    """Build a CSV record for an approved ticket, matching ``EXPORT_HEADER``."""
    return f'{ticket_id},{latitude},66,CAR,"[""NO PARKING""]",{export_timestamp(6)},approved,Mill,North,OF1,{location}'


def make_timestamp(minute: int) -> datetime.datetime:
    return datetime.datetime(2025, 2, 1, 12, minute, tzinfo=datetime.UTC)


def export_timestamp(day: int, hour: int = 12) -> str:
    """Return a January 2025 timestamp string in the export format."""
    return f"2025-01-{day:02d} {hour:02d}:00:00+00"


def make_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Fields missing from a dict become null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_raw_df(spark: SparkSession, tickets: list[dict]) -> DataFrame:
    return make_df(spark, tickets, schemas.RAW_VIOLATIONS)


def make_clean_df(spark: SparkSession, tickets: list[dict]) -> DataFrame:
    return clean_violations(make_raw_df(spark, tickets))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    collected = df.select(*columns or "*").collect()
    return sorted(
        map(tuple, collected), key=lambda row: [(v is not None, v) for v in row]
    )


def connect_to_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def get_file_mtimes(folder: Path, pattern: str) -> dict[Path, int]:
    """Return the modification time of each matching file. At least one file must match."""
    mtimes = {path: path.stat().st_mtime_ns for path in folder.glob(pattern)}
    assert mtimes
    return mtimes


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc, task_counts = spark.sparkContext, []

    def run_marker_stage() -> int:
        marker_rdd = sc.parallelize([0], 1).map(lambda _: TaskContext.get().stageId())
        return marker_rdd.collect()[0]

    start_stage_id = run_marker_stage()
    yield task_counts
    end_stage_id = run_marker_stage()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stages = map(
        sc.statusTracker().getStageInfo, range(start_stage_id + 1, end_stage_id)
    )
    task_counts += [stage.numTasks for stage in stages if stage]


def distances_m(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Return pairwise haversine distances in metres between two (latitude, longitude) arrays."""
    a = np.radians(points_a)[:, None, :]
    b = np.radians(points_b)[None, :, :]
    sin_sq = np.sin((a - b) / 2) ** 2
    haversine = sin_sq[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * sin_sq[..., 1]
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def assert_same_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    actual = _normalize_for_comparison(df.toArrow())
    expected = _normalize_for_comparison(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    def normalize_column(column: pa.ChunkedArray):
        if pa.types.is_timestamp(column.type):
            return pc.cast(column, pa.int64())
        if pa.types.is_list(column.type):
            return pa.array(map(repr, column.to_pylist()), pa.string())
        return column

    normalized = pa.table(
        {name: normalize_column(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])
