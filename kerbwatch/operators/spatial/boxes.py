"""Bounding-box spatial join between two point sets, used by every radius search.

Points are first aggregated per grid cell, and only the summaries of nearby cells are joined. The
caller's pruning rule resolves or discards pairs from those summaries where possible. Unresolved
pairs that exceed the comparison budget are subdivided and the rule is applied again. Individual
points are compared only for the remaining unresolved pairs, each within a fixed budget. This
spreads dense areas over many join keys to limit skew while keeping results exact.

Column prefixes identify the join side: a left point ``p`` lies in box ``a``, and a right point
``q`` in box ``b``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.concurrency import run_concurrently
from kerbwatch.operators.spatial import grid, sphere
from kerbwatch.operators.spatial.sphere import Bounds
from kerbwatch.partitioning import spread
from kerbwatch.sources.scratch import materialize

# Maximum point-to-point comparisons per box pair before it is subdivided.
COMPARISON_BUDGET = 1_000_000

# Takes box pairs and their level; returns the pairs to keep, with resolved ones flagged ``settled``.
# Any other column it adds is inherited by the child pairs after subdivision.
PruningRule = Callable[[DataFrame, int], DataFrame]

# Aggregates materialized for each box in a pair.
_SUMMARY_AGGREGATES = {
    "points": "count(*)",
    "weight": "sum(weight)",
    "south": "min(latitude)",
    "north": "max(latitude)",
    "west": "min(longitude)",
    "east": "max(longitude)",
}

# Extra aggregates for pruning rules: the radius, minimum point id and extreme point on each edge.
_DETAIL_AGGREGATES = {
    "radius_m": "max(radius_m)",
    "first": "min(point)",
    "south_at": "min_by(longitude, latitude)",
    "north_at": "max_by(longitude, latitude)",
    "west_at": "min_by(latitude, longitude)",
    "east_at": "max_by(latitude, longitude)",
}


@dataclass(frozen=True)
class BoxPairs:
    """Box pairs that together cover each point pair within the radius at most once.

    ``pairs`` holds the summaries of ``a`` and ``b``, the radius as the chord length ``reach``, and
    the ``settled`` flag. ``left`` and ``right`` hold the points, keyed by box id.
    """

    left: DataFrame
    right: DataFrame
    pairs: DataFrame

    def probes(self, pairs: DataFrame) -> DataFrame:
        """Join each point ``p`` in ``pairs`` to the boxes ``b`` that may be within its radius."""
        min_distance = sphere.shortest_chord(Bounds.of_point("p"), Bounds.of_box("b"))
        return self.left.join(pairs, ["a_cell", "a_box"]).filter(
            min_distance <= F.col("reach")
        )

    def matches(self, probes: DataFrame) -> DataFrame:
        """Join each probe to the points ``q`` in its box and filter by exact distance."""
        candidates = probes.join(self.right, ["b_cell", "b_box"])
        return candidates.filter(sphere.chord("p", "q") <= F.col("reach"))


def store_points(points: DataFrame, radius_m: float | Column) -> DataFrame:
    """Materialize distinct, weighted points with their grid cells for :func:`pair_boxes`.

    Points are sorted from south to north, which colocates each cell's points in a few partitions,
    and assigned a ``point`` id that increases with latitude, then longitude.
    """
    sort_cols = [
        name for name in ("layer", "latitude", "longitude") if name in points.columns
    ]
    numbered = points.orderBy(sort_cols).withColumn(
        "point", F.monotonically_increasing_id()
    )
    indexed = grid.assign_grid_cells(numbered, radius_m)
    position = sphere.position(F.col("latitude"), F.col("longitude"))
    return materialize(indexed.withColumns(position), "points")


def pair_boxes(
    left: DataFrame,
    right: DataFrame,
    rule: PruningRule,
    budget: int = COMPARISON_BUDGET,
) -> BoxPairs:
    """Pair the boxes of two :func:`store_points` outputs built with the same radius."""
    needs_split = ~F.col("settled") & (
        F.col("a_points").cast("double") * F.col("b_points") > budget
    )
    within_radius = sphere.shortest_chord(
        Bounds.of_box("a"), Bounds.of_box("b")
    ) <= F.col("reach")

    candidates = _join_nearby_cells(left, right)
    left_dfs, right_dfs, pair_dfs = [], [], []
    for level in range(grid.MAX_LEVEL + 1):
        pruned = rule(candidates.filter(within_radius), level)
        pairs = materialize(
            pruned.drop(*_pair_column_names(*_DETAIL_AGGREGATES)), "box-pairs"
        )
        left_dfs.append(_with_box_id(left, level, "a", "p"))
        right_dfs.append(_with_box_id(right, level, "b", "q"))
        to_split = pairs.filter(needs_split)
        if level == grid.MAX_LEVEL or to_split.isEmpty():
            pair_dfs.append(pairs)
            break
        pair_dfs.append(pairs.filter(~needs_split))
        sides = ((left, "a"), (right, "b"))
        left, right = run_concurrently(
            pairs.sparkSession,
            [
                partial(_filter_points_in_boxes, *side, to_split, level)
                for side in sides
            ],
        )
        candidates = _subdivide_pairs(to_split, left, right, level + 1)
    return BoxPairs(
        *(reduce(DataFrame.unionByName, dfs) for dfs in (left_dfs, right_dfs, pair_dfs))
    )


def _pair_column_names(*names: str) -> list[str]:
    return [f"{box}_{name}" for box in "ab" for name in names]


def _box_id(box: str, level: int) -> list[Column]:
    return [
        F.col("cell").alias(f"{box}_cell"),
        grid.box_id_at_level(level).alias(f"{box}_box"),
    ]


def _with_box_id(
    points: DataFrame, level: int, box: str, point_prefix: str
) -> DataFrame:
    prefixed = {name: f"{point_prefix}_{name}" for name in points.columns}
    return points.select(*_box_id(box, level), "*").withColumnsRenamed(prefixed)


def _summarise_boxes(points: DataFrame, level: int, box: str) -> DataFrame:
    parent = [grid.box_id_at_level(level - 1).alias(f"{box}_parent")] if level else []
    aggregates = [
        F.expr(f"{expr} AS {box}_{name}")
        for name, expr in (_SUMMARY_AGGREGATES | _DETAIL_AGGREGATES).items()
    ]
    return (
        points.filter("cell IS NOT NULL")
        .groupBy(*_box_id(box, level), *parent)
        .agg(*aggregates)
    )


def _join_nearby_cells(left: DataFrame, right: DataFrame) -> DataFrame:
    cells = _summarise_boxes(left, 0, "a")
    radius_m = F.col("a_radius_m")
    query_cells = cells.withColumn("reach", sphere.chord_of_arc(radius_m))
    candidates = grid.explode_neighbour_cells(
        query_cells, F.col("a_cell"), Bounds.of_box("a"), radius_m, "b_cell"
    )
    return candidates.join(_summarise_boxes(right, 0, "b"), "b_cell")


def _filter_points_in_boxes(
    points: DataFrame, box: str, pairs: DataFrame, level: int
) -> DataFrame:
    boxes = pairs.select(f"{box}_cell", f"{box}_box").toDF("cell", "box")
    # Materialize the keys so Spark can broadcast them if small, or split skewed partitions if not.
    box_keys = materialize(boxes.distinct(), "crowded-boxes")
    filtered = points.withColumn("box", grid.box_id_at_level(level)).join(
        box_keys, ["cell", "box"], "left_semi"
    )
    return materialize(filtered.select(points.columns), "crowded-points")


def _subdivide_pairs(
    pairs: DataFrame, left: DataFrame, right: DataFrame, level: int
) -> DataFrame:
    """Replace both boxes of each pair with their non-empty child boxes."""
    parents = pairs.drop("settled", *_pair_column_names(*_SUMMARY_AGGREGATES))
    parents = parents.withColumnsRenamed({"a_box": "a_parent", "b_box": "b_parent"})
    left_subdivided = parents.join(
        _summarise_boxes(left, level, "a"), ["a_cell", "a_parent"]
    )
    return (
        spread(left_subdivided, "b_cell", "b_parent")
        .join(_summarise_boxes(right, level, "b"), ["b_cell", "b_parent"])
        .drop("a_parent", "b_parent")
    )
