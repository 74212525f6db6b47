"""Count neighbours for box pairs that could not be resolved from their summaries alone.

The points of each box are shuffled in blocks of bounded size. A task sorts two blocks by their
projection onto the axis between their centroids. Projected distance approximates true distance
within a narrow margin, so each thin strip of one block gets most of its totals from a prefix sum
over the other, and only the points in the margin need exact distance checks.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.operators.spatial.boxes import BoxPairs
from kerbwatch.operators.spatial.sphere import SLACK_M
from kerbwatch.partitioning import spread

POINTS_PER_BLOCK = 4096

_MAX_DIRECT_COMPARISONS = 1 << 15
_POINTS_PER_STRIP = 128

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_totals_within_radius(boxes: BoxPairs, pairs: DataFrame) -> DataFrame:
    """Return partial neighbour counts and weights within the radius of each left point.

    Sum ``points`` and ``weight`` by ``point`` to get the final totals.
    """
    target_blocks_df = pairs.select("a_cell", "a_box", "b_cell", "b_box", "reach").join(
        _build_point_blocks(boxes.right, pairs, "b", "q"), ["b_cell", "b_box"]
    )
    block_pairs_df = spread(target_blocks_df, "a_cell", "a_box").join(
        _build_point_blocks(boxes.left, pairs, "a", "p"), ["a_cell", "a_box"]
    )
    input_df = block_pairs_df.select("p_ids", "p_values", "q_values", "reach")
    return input_df.mapInArrow(_count_pairs, "point long, points long, weight long")


def _build_point_blocks(
    points: DataFrame, pairs: DataFrame, side: str, prefix: str
) -> DataFrame:
    """Group the paired boxes' points into blocks of ids and flattened (x, y, z, weight) values."""
    join_keys = [f"{side}_cell", f"{side}_box"]
    box_sizes_df = pairs.select(*join_keys, f"{side}_points").distinct()
    block_id = F.col(f"{prefix}_point") % F.ceil(
        F.col(f"{side}_points") / POINTS_PER_BLOCK
    )
    values = F.array(*[f"{prefix}_{name}" for name in ("x", "y", "z", "weight")]).alias(
        "values"
    )
    block_points = F.collect_list(
        F.struct(F.col(f"{prefix}_point").alias("id"), values)
    )
    return (
        points.join(box_sizes_df, join_keys)
        .groupBy(*join_keys, block_id.alias(f"{side}_block"))
        .agg(
            block_points["id"].alias(f"{prefix}_ids"),
            F.flatten(block_points["values"]).alias(f"{prefix}_values"),
        )
    )


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def unpack(blocks: pa.ListArray) -> list[np.ndarray]:
        end_offsets = np.cumsum(blocks.value_lengths().to_numpy()) // 4
        return np.split(blocks.flatten().to_numpy().reshape(-1, 4), end_offsets[:-1])

    for batch in batches:
        pairs = (
            unpack(batch["p_values"]),
            unpack(batch["q_values"]),
            batch["reach"].to_pylist(),
        )
        sums = np.vstack(
            [_sum_neighbours(p[:, :3], q, r) for p, q, r in zip(*pairs, strict=True)]
        )
        ids, group_indices = np.unique(
            batch["p_ids"].flatten().to_numpy(), return_inverse=True
        )
        totals = [
            np.bincount(group_indices, metric).astype(np.int64) for metric in sums.T
        ]
        yield pa.record_batch([ids, *totals], names=["point", "points", "weight"])


def _sum_neighbours(
    query_points: np.ndarray, targets: np.ndarray, reach: float
) -> np.ndarray:
    """Return each query point's neighbour count and weight sum within chord distance ``reach``."""
    # Centre the coordinates so squared norms are small enough to subtract without losing precision.
    centroid = np.ones(len(query_points)) @ query_points / len(query_points)
    p, q = query_points - centroid, targets[:, :3] - centroid
    metrics = np.column_stack([np.ones(len(q)), targets[:, 3]])
    if len(p) * len(q) <= _MAX_DIRECT_COMPARISONS:
        return _within_radius_mask(p, q, reach) @ metrics

    axis = np.ones(len(q)) @ q
    axis /= np.linalg.norm(axis) or 1
    p_proj, q_proj = p @ axis, q @ axis
    perp_bound = sum(
        math.sqrt(_squared_norms(x - np.outer(x @ axis, axis)).max()) for x in (p, q)
    )
    inner_reach = math.sqrt(max(reach**2 - perp_bound**2, 0)) - SLACK_M

    order = np.argsort(q_proj)
    q, q_proj, metrics = q[order], q_proj[order], metrics[order]
    prefix_sums = np.vstack([np.zeros(2), metrics.cumsum(axis=0)])
    totals = np.empty((len(p), 2))
    for strip in np.array_split(
        np.argsort(p_proj), math.ceil(len(p) / _POINTS_PER_STRIP)
    ):
        p_min, p_max = p_proj[strip[0]], p_proj[strip[-1]]
        low = (
            q_proj.searchsorted(p_min + inner_reach)
            if p_max - q_proj[0] <= inner_reach
            else 0
        )
        margin = slice(low, q_proj.searchsorted(p_max + reach + SLACK_M))
        totals[strip] = (
            prefix_sums[low]
            + _within_radius_mask(p[strip], q[margin], reach) @ metrics[margin]
        )
    return totals


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _within_radius_mask(p: np.ndarray, q: np.ndarray, reach: float) -> np.ndarray:
    return _squared_norms(q) - 2 * p @ q.T <= reach**2 - _squared_norms(p)[:, None]
