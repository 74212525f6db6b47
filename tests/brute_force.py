"""Brute-force reference implementations of operators that cannot be expressed in SQL."""

import csv
import io
import re

import numpy as np
from pyspark.sql.types import DoubleType, StructField

from kerbwatch import schemas
from tests.support import distances_m


def dbscan(points: np.ndarray, weights: np.ndarray, radius_m: float, min_weight: int):
    """Return each point's DBSCAN role and cluster label, using the full distance matrix."""
    adjacency = distances_m(points, points) <= radius_m
    is_core = adjacency @ weights >= min_weight
    labels = np.full(len(points), -1)
    for seed in np.lexsort((points[:, 1], points[:, 0])):
        if is_core[seed] and labels[seed] < 0:
            cluster_id, frontier = labels.max() + 1, [seed]
            while len(frontier):
                reached = adjacency[frontier].any(axis=0) & (labels < 0)
                labels[reached] = cluster_id
                frontier = np.flatnonzero(reached & is_core)
    return np.where(is_core, "core", np.where(labels >= 0, "border", "noise")), labels


def components(edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def read_export(content: bytes) -> tuple[list[dict], int] | None:
    """Return a CSV export's typed records and malformed row count, or None if it is rejected."""
    csv.field_size_limit(len(content) + 10)
    # The sentinel line parses as a separate record unless the file ends inside a quoted field.
    reader = csv.reader(io.StringIO(content.decode("latin-1") + "\nEND", newline=""))
    *rows, last_row = [fields for fields in reader if fields]
    if not rows or not set(schemas.REQUIRED_COLUMNS) <= set(rows[0]):
        return None
    header, *data_rows = rows
    valid_rows = [
        dict(zip(header, fields, strict=True))
        for fields in data_rows
        if len(fields) == len(header)
    ]
    records = [
        {c.name: _parse_value(r.get(c.name, ""), c) for c in schemas.RAW_VIOLATIONS}
        for r in valid_rows
    ]
    return records, len(data_rows) - len(valid_rows) + (last_row != ["END"])


def _parse_value(text: str, field: StructField) -> str | float | None:
    if field.dataType == DoubleType():
        return float(text) if re.fullmatch(r"-?\d+(\.\d+)?", text) else None
    return (
        None
        if text in ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None")
        else text
    )
