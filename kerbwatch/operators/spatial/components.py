"""Connected components by recursive, partition-local graph contraction.

Each pass range-partitions the edges into partitions of bounded size and finds the components
within each. Nodes that appear in several partitions link those local components, forming a much
smaller graph for the next pass. Neighbouring points have close ids, so a chain of any length
mostly collapses in the first pass, whereas label propagation would need one job per hop.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` of an undirected graph with the smallest node id in its ``component``.

    :param edges: edge list with long columns ``one`` and ``other``. It is read more than once, so
        it should be materialized. Isolated nodes need a self-loop.
    """
    num_partitions = math.ceil(edges.count() / edges_per_task)
    normalized_edges = edges.select(
        F.greatest("one", "other").alias("high"), F.least("one", "other").alias("low")
    )
    partitioned = normalized_edges.repartitionByRange(
        max(num_partitions, 1), "high", "low"
    )
    merged = materialize(
        partitioned.mapInArrow(_find_local_components, "node long, component long"),
        "components",
    )
    if num_partitions <= 1:
        return merged

    leaders = merged.groupBy("node").agg(F.min("component").alias("leader"))
    cross_edges = (
        merged.join(leaders, "node")
        .filter(F.col("component") != F.col("leader"))
        .select(F.col("component").alias("one"), F.col("leader").alias("other"))
        .distinct()
    )
    leader_components = connected_components(
        materialize(cross_edges, "component-ties"), edges_per_task
    )
    labelled = leaders.join(
        leader_components.withColumnRenamed("node", "leader"), "leader", "left"
    )
    component = F.coalesce("component", "leader").alias("component")
    return materialize(labelled.select("node", component), "components")


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the connected components within one partition."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, indices = np.unique(np.concatenate(edge_arrays, axis=1), return_inverse=True)
    roots = find_component_roots(len(nodes), indices.reshape(2, -1))
    yield pa.record_batch([nodes, nodes[roots]], names=["node", "component"])


def find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``num_nodes`` - 1 of an in-memory graph.

    Each root is attached to its smallest neighbour until both endpoints of every edge share a root.
    """
    roots = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
