"""Exact grid-based DBSCAN on weighted points, following Gan and Tao, "DBSCAN Revisited" (2015).

All points in a grid cell are neighbours. A *dense* cell, one that meets the minimum weight by
itself, therefore contains only core points and is treated as a single graph node, or *unit*. Two
dense cells are connected if any pair of their points is within the radius. Neighbours are counted
only for the few points in *sparse* cells, each of which is its own unit. A unit is identified by
its minimum point id, and clusters are the connected components of the core units.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.operators.spatial import grid, sphere
from kerbwatch.operators.spatial.boxes import (
    COMPARISON_BUDGET,
    BoxPairs,
    pair_boxes,
    store_points,
)
from kerbwatch.operators.spatial.components import connected_components
from kerbwatch.sources.scratch import materialize, release

CORE, BORDER, NOISE = "core", "border", "noise"

# Edges that may face each other between a cell and a later one, which never starts further south.
_FACING_EDGES = (("north", "south"), ("east", "west"), ("west", "east"))


@dataclass(frozen=True)
class ClusteringResult:
    """The result of :func:`dbscan`.

    :param anchors: the ``anchor`` (representative id) of each cluster.
    :param labels: one row per dense cell and per sparse point that belongs to a cluster.
    """

    points: DataFrame
    anchors: DataFrame
    labels: DataFrame
    radius_m: float | Column

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``role`` and ``anchor`` to the clustered points or any rows at their coordinates."""
        same_coordinates = (F.col("latitude") == F.col("unit_latitude")) & (
            F.col("longitude") == F.col("unit_longitude")
        )
        in_unit = (F.col("cell") == F.col("unit_cell")) & (
            F.isnull("unit_latitude") | same_coordinates
        )
        role = F.when(F.col("core"), CORE).when(~F.col("core"), BORDER).otherwise(NOISE)
        labelled = grid.assign_grid_cells(df, self.radius_m).join(
            self.labels, in_unit, "left"
        )
        return labelled.select(
            *[df[name] for name in df.columns], role.alias("role"), "anchor"
        )

    def labelled_points(self) -> DataFrame:
        """Return the clustered points with their ``role`` and ``anchor``."""
        return self.label(self.points)


def dbscan(
    points: DataFrame,
    radius_m: float | Column,
    min_weight: int,
    budget: int = COMPARISON_BUDGET,
) -> ClusteringResult:
    """Cluster distinct, weighted points by density.

    A point is core if the total weight within the radius, including its own, is at least
    ``min_weight``. Transitively connected core points form a cluster. Its ``anchor`` is an id that
    sorts like its smallest core point, by latitude and then longitude. Border points take the
    smallest anchor among the core points within their radius, and noise points have a null anchor.
    The clusters and their order do not depend on input row order.

    :param points: ``latitude``, ``longitude`` and ``weight``, and optionally a ``layer`` to
        cluster several point sets independently in one job.
    """
    indexed = store_points(points, radius_m)
    boxes = pair_boxes(
        indexed, indexed, partial(_link_dense_cells, min_weight=min_weight), budget
    )
    units = materialize(_build_neighbourhoods(boxes, min_weight), "units")

    core_units = units.filter("core")
    candidate_edges = core_units.select(
        F.col("unit").alias("one"), F.explode("others").alias("other")
    )
    # Edges between sparse points appear in both directions, so keep only one.
    keep_edge = F.isnull("unit_latitude") | (F.col("one") <= F.col("other"))
    edges = candidate_edges.join(
        core_units, (F.col("other") == F.col("unit")) & keep_edge, "left_semi"
    )
    edges = materialize(edges, "links")
    components = connected_components(edges)
    release(edges)

    candidate_nodes = F.when(F.col("core"), F.array("unit")).otherwise(F.col("others"))
    labels = (
        units.withColumn("node", F.explode(candidate_nodes))
        .join(components, "node")
        .groupBy("unit_cell", "unit_latitude", "unit_longitude", "core")
        .agg(F.min("component").alias("anchor"))
    )
    anchors = components.filter("node = component").select(
        F.col("component").alias("anchor")
    )
    return ClusteringResult(indexed.select(points.columns), anchors, labels, radius_m)


def _boundary_point(box: str, edge: str) -> tuple[Column, Column]:
    """Return the latitude and longitude of a point on the given edge of a box."""
    edge_coord = F.col(f"{box}_{edge}")
    along_edge = F.col(f"{box}_{edge}_at")
    return (
        (edge_coord, along_edge)
        if edge in ("north", "south")
        else (along_edge, edge_coord)
    )


def _link_dense_cells(pairs: DataFrame, level: int, min_weight: int) -> DataFrame:
    """Mark dense cell pairs as ``settled`` when their boundary points prove they are connected.

    Sparse cells keep all their pairs. A dense cell keeps only pairs with dense cells of equal or
    higher id, because the reversed pairs cover the rest. Once any two boxes connect a pair of
    cells, its unresolved box pairs are pruned.
    """
    if level == 0:
        for box in "ab":
            is_dense = F.col(f"{box}_weight") >= min_weight
            pairs = pairs.withColumn(
                f"{box}_unit", F.when(is_dense, F.col(f"{box}_first"))
            )
    a_unit, b_unit = F.col("a_unit"), F.col("b_unit")
    boundary_checks = [
        sphere.chord_between(*_boundary_point("a", a), *_boundary_point("b", b))
        <= F.col("reach")
        for a, b in _FACING_EDGES
    ]
    pruned = pairs.filter(a_unit.isNull() | (a_unit <= b_unit)).withColumn(
        "settled", a_unit.isNotNull() & reduce(or_, boundary_checks, a_unit == b_unit)
    )
    if level == 0:
        return pruned
    is_linked = F.max("settled").over(Window.partitionBy("a_cell", "b_cell"))
    return (
        pruned.withColumn("linked", is_linked)
        .filter("settled OR NOT linked")
        .drop("linked")
    )


def _build_neighbourhoods(boxes: BoxPairs, min_weight: int) -> DataFrame:
    """Return each ``unit`` with its ``core`` flag and its adjacency list, ``others``.

    The grid bounds the list size: about twenty cells, each with fewer units than the minimum
    weight. Dense units have null coordinates.
    """
    point_pairs = boxes.matches(
        boxes.probes(boxes.pairs.filter("NOT settled"))
    ).selectExpr(
        "coalesce(a_unit, p_point) AS unit",
        "a_cell AS unit_cell",
        "if(a_unit IS NULL, p_latitude, NULL) AS unit_latitude",
        "if(a_unit IS NULL, p_longitude, NULL) AS unit_longitude",
        "coalesce(b_unit, q_point) AS other",
        "q_weight AS weight",
    )
    resolved_pairs = boxes.pairs.filter("settled").selectExpr(
        "a_unit AS unit", "a_cell AS unit_cell", "b_unit AS other"
    )
    is_core = F.isnull("unit_latitude") | (F.sum("weight") >= min_weight)
    unit_keys = ["unit", "unit_cell", "unit_latitude", "unit_longitude"]
    # Pre-aggregate point pairs into unit pairs, because the collect_set aggregation sorts its input.
    return (
        point_pairs.groupBy(*unit_keys, "other")
        .agg(F.sum("weight").alias("weight"))
        .unionByName(resolved_pairs, allowMissingColumns=True)
        .groupBy(unit_keys)
        .agg(is_core.alias("core"), F.collect_set("other").alias("others"))
    )
