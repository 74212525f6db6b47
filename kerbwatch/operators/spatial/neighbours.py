"""Exact neighbour counts and nearest-neighbour lookups within a radius."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbwatch.concurrency import run_concurrently
from kerbwatch.operators.spatial import blocks, sphere
from kerbwatch.operators.spatial.boxes import (
    COMPARISON_BUDGET,
    pair_boxes,
    store_points,
)
from kerbwatch.operators.spatial.sphere import Bounds

COORDINATES = ["latitude", "longitude"]

# Counting tasks split box pairs further locally, so they allow a much larger budget than joins.
COUNT_BUDGET = blocks.POINTS_PER_BLOCK**2

_BOX_A = ["a_cell", "a_box"]
_BOX_B = ["b_cell", "b_box"]


def to_weighted_points(df: DataFrame) -> DataFrame:
    """Group geolocated rows into distinct points weighted by row count, per ``layer`` if present."""
    keys = [name for name in ("layer", *COORDINATES) if name in df.columns]
    return df.groupBy(keys).agg(F.count("*").alias("weight"))


def compute_neighbour_totals(
    points: DataFrame, radius_m: float, budget: int = COUNT_BUDGET
) -> DataFrame:
    """Compute ``neighbour_points`` and ``neighbour_weight`` within each distinct point's radius.

    A point is its own neighbour. Boxes entirely within the radius of another are aggregated once
    for that box. The remaining pairs are counted in blocks to avoid one row per point pair.
    """
    indexed = store_points(points, radius_m)
    boxes = pair_boxes(indexed, indexed, _resolve_enclosed_pairs, budget)
    enclosed = boxes.pairs.filter("settled").groupBy(_BOX_A).sum("b_points", "b_weight")
    enclosed_totals = boxes.left.join(enclosed, _BOX_A).select(
        "p_point", *enclosed.columns[2:]
    )
    subtotals = enclosed_totals.union(
        blocks.compute_totals_within_radius(boxes, boxes.pairs.filter("NOT settled"))
    )
    total_cols = ["neighbour_points", "neighbour_weight"]
    totals = (
        subtotals.toDF("point", *total_cols)
        .groupBy("point")
        .agg(*[F.sum(c).alias(c) for c in total_cols])
    )
    return indexed.join(totals, "point").select(*points.columns, *total_cols)


def find_nearest_within_radius(
    points: DataFrame,
    candidates: DataFrame,
    key: str,
    radius_m: float,
    budget: int = COMPARISON_BUDGET,
) -> DataFrame:
    """Return the ``key`` and ``distance_m`` of the nearest candidate for each distinct point.

    Ties are broken by the smallest key. Both columns are null if no candidate is within the radius.
    """
    queries, targets = _materialize_join_sides(points, candidates, key, radius_m)
    boxes = pair_boxes(queries, targets, _tighten_search_radius, budget)

    closest = F.min(
        F.struct(sphere.chord("p", "q").alias("chord"), F.col(f"q_{key}").alias(key))
    )
    nearest = (
        boxes.matches(boxes.probes(boxes.pairs))
        .groupBy(F.col("p_point").alias("point"))
        .agg(
            closest[key].alias(key),
            sphere.arc_of_chord(closest["chord"]).alias("distance_m"),
        )
    )
    return queries.join(nearest, "point", "left").select(
        *points.columns, key, "distance_m"
    )


def find_min_key_within_radius(
    points: DataFrame, candidates: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Return the minimum candidate ``key`` within each distinct point's radius, or null if none."""
    queries, targets = _materialize_join_sides(points, candidates, key, radius_m)
    boxes = pair_boxes(queries, targets, _resolve_enclosed_pairs)
    candidate_key = F.col(f"q_{key}").alias(key)
    min_key = F.min(key).alias(key)
    box_min_keys = (
        boxes.right.select(*_BOX_B, candidate_key).groupBy(_BOX_B).agg(min_key)
    )
    enclosed = (
        boxes.pairs.filter("settled")
        .join(box_min_keys, _BOX_B)
        .groupBy(_BOX_A)
        .agg(min_key)
    )
    point_pairs = boxes.matches(boxes.probes(boxes.pairs.filter("NOT settled")))
    point_min_keys = (
        boxes.left.join(enclosed, _BOX_A)
        .select("p_point", key)
        .union(
            point_pairs.select("p_point", candidate_key).groupBy("p_point").agg(min_key)
        )
        .groupBy(F.col("p_point").alias("point"))
        .agg(min_key)
    )
    return queries.join(point_min_keys, "point", "left").select(*points.columns, key)


def _materialize_join_sides(
    points: DataFrame, candidates: DataFrame, key: str, radius_m: float
) -> list[DataFrame]:
    targets = candidates.groupBy(COORDINATES).agg(
        F.min(key).alias(key), F.count("*").alias("weight")
    )
    return run_concurrently(
        points.sparkSession,
        [partial(store_points, side, radius_m) for side in (points, targets)],
    )


def _resolve_enclosed_pairs(pairs: DataFrame, _level: int) -> DataFrame:
    """Mark box pairs as ``settled`` when all their point pairs are within the radius."""
    max_distance = sphere.longest_chord(Bounds.of_box("a"), Bounds.of_box("b"))
    return pairs.withColumn("settled", max_distance <= F.col("reach"))


def _tighten_search_radius(pairs: DataFrame, _level: int) -> DataFrame:
    """Cap each box's ``reach`` at an upper bound on nearest-neighbour distance and prune by it."""
    a_bounds = Bounds.of_box("a")
    b_bounds = Bounds.of_box("b")
    upper_bound = F.min(sphere.longest_chord(a_bounds, b_bounds)).over(
        Window.partitionBy("a_cell", "a_box")
    )
    tightened = pairs.withColumns(
        {"reach": F.least("reach", upper_bound), "settled": F.lit(False)}
    )
    return tightened.filter(sphere.shortest_chord(a_bounds, b_bounds) <= F.col("reach"))
