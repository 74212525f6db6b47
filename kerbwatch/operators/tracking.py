"""Assign hotspot ids that are stable across runs.

A ``cluster_id`` is only a position in one run's table. A ``hotspot_id`` is tied to a footprint:
a junction name, or the grid cells that a cluster covers. Each hotspot is matched to the id whose
footprint it overlaps most. If several match the same id, the one with the most violations in the
overlap inherits it. Ids are never reused, and an inactive hotspot regains its id if it reappears.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbwatch.functions.geo import grid_cell_index
from kerbwatch.operators.ranking import number_rows, global_aggregate, rank_rows
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import empty_table

# Cells of about 220 m: coarse enough that a drifting cluster still overlaps its previous footprint.
FOOTPRINT_CELLS_PER_DEGREE = 500

NEW = "new"
CONTINUED = "continued"
RETURNED = "returned"
SPLIT = "split"
MERGED, FADED = "merged", "faded"

_LOCATION_KEYS = ["junction_name", "lat_cell", "lon_cell"]


@dataclass(frozen=True)
class Registry:
    """Hotspot tracking state carried between runs.

    :param identities: every ``hotspot_id`` ever assigned, with this run's ``event`` and ``rank``.
    :param ground: each location with the ``hotspot_id`` that most recently covered it.
    """

    identities: DataFrame
    ground: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "Registry":
        """Create an empty registry for the first run."""
        identities_ddl = "hotspot_id long, top_junction string, rank int"
        locations_ddl = (
            "junction_name string, lat_cell long, lon_cell long, hotspot_id long"
        )
        return cls(
            *(
                empty_table(spark, StructType.fromDDL(ddl))
                for ddl in (identities_ddl, locations_ddl)
            )
        )


def build_footprints(hotspots: DataFrame, members: DataFrame) -> DataFrame:
    """Count ``rows`` per ``cluster_id`` and location, treating a junction as a single location."""
    cell_counts = members.groupBy(
        "anchor",
        "junction_name",
        grid_cell_index(F.col("latitude"), FOOTPRINT_CELLS_PER_DEGREE).alias(
            "lat_cell"
        ),
        grid_cell_index(F.col("longitude"), FOOTPRINT_CELLS_PER_DEGREE).alias(
            "lon_cell"
        ),
    ).agg(F.count("*").alias("rows"))
    clusters = cell_counts.join(hotspots, "anchor").select(
        "cluster_id", *_LOCATION_KEYS, "rows"
    )
    junctions = hotspots.filter(F.col("anchor").isNull()).select(
        "cluster_id", "top_junction", F.lit(0), F.lit(0), "violation_count"
    )
    return clusters.union(junctions)


def assign_stable_ids(
    hotspots: DataFrame,
    footprints: DataFrame,
    previous_registry: Registry,
    first_id: int = 1,
) -> Registry:
    """Assign stable ids to this run's hotspots and record lifecycle events since the previous run.

    A hotspot that inherits an id is ``continued`` or ``returned``. One with a new id is ``new``,
    or ``split`` from its ``related_id``. An id from the previous run that is not inherited is
    ``merged`` into its ``related_id``, or ``faded``. Ids that remain inactive have a null event.

    :param footprints: the output of :func:`build_footprints` for these hotspots.
    :param first_id: the starting id for an empty registry; ids follow ``cluster_id`` order.
    """
    footprints = materialize(
        footprints.join(previous_registry.ground, _LOCATION_KEYS, "left"), "footprints"
    )
    overlaps = (
        footprints.dropna(subset="hotspot_id")
        .groupBy("cluster_id", "hotspot_id")
        .agg(F.sum("rows").alias("rows"))
    )
    current_df = _assign_ids(hotspots, overlaps, previous_registry, first_id)
    owner_lookup = current_df.select("cluster_id", F.col("hotspot_id").alias("owner"))

    def get_dominant_owner(row_counts: DataFrame, keys: list[str]) -> DataFrame:
        top_clusters = row_counts.groupBy(keys).agg(_id_with_most_rows("cluster_id"))
        return top_clusters.join(owner_lookup, "cluster_id").drop("cluster_id")

    predecessors = previous_registry.identities.join(
        get_dominant_owner(overlaps, ["hotspot_id"]), "hotspot_id", "left"
    )
    locations = get_dominant_owner(footprints, _LOCATION_KEYS).join(
        previous_registry.ground, _LOCATION_KEYS, "full"
    )
    return Registry(
        identities=_with_lifecycle_events(current_df, predecessors),
        ground=locations.select(
            *_LOCATION_KEYS, F.coalesce("owner", "hotspot_id").alias("hotspot_id")
        ),
    )


def _id_with_most_rows(column: str) -> Column:
    """Aggregate to the id with the most ``rows``, breaking ties by smallest id."""
    return F.min(F.struct(-F.col("rows"), column))[column].alias(column)


def _assign_ids(
    hotspots: DataFrame, overlaps: DataFrame, previous_registry: Registry, first_id: int
) -> DataFrame:
    """Rank hotspots and assign an inherited or new ``hotspot_id``, plus a ``parent`` for splits."""
    best_matches = overlaps.groupBy("cluster_id").agg(
        _id_with_most_rows("hotspot_id"), F.max("rows").alias("rows")
    )
    successors = best_matches.groupBy("hotspot_id").agg(
        _id_with_most_rows("cluster_id").alias("heir")
    )
    ranked_df = rank_rows(hotspots, [F.desc("violation_count"), "cluster_id"])
    candidates = ranked_df.join(
        best_matches.join(successors, "hotspot_id"), "cluster_id", "left"
    )

    inherits_id = F.col("cluster_id").eqNullSafe(F.col("heir"))
    numbered_df = number_rows(candidates, [inherits_id, "cluster_id"], "serial")
    max_id = global_aggregate(
        previous_registry.identities,
        F.coalesce(F.max("hotspot_id"), F.lit(first_id - 1)),
    )
    matched_id = F.col("hotspot_id")
    id_columns = {
        "hotspot_id": F.when(inherits_id, matched_id).otherwise(
            max_id + F.col("serial")
        ),
        "parent": F.when(~inherits_id, matched_id),
    }
    return materialize(numbered_df.withColumns(id_columns), "identities")


def _with_lifecycle_events(current_df: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Label old and new ids with their event; ``owner`` is the id now covering an old footprint."""
    previous_df = predecessors.selectExpr(
        "hotspot_id", "owner", "top_junction AS earlier_name", "rank AS previous_rank"
    )
    is_active = F.col("cluster_id").isNotNull()
    was_active = F.col("previous_rank").isNotNull()
    event = (
        F.when(is_active & was_active, CONTINUED)
        .when(is_active & F.col("earlier_name").isNotNull(), RETURNED)
        .when(is_active & F.col("parent").isNotNull(), SPLIT)
        .when(is_active, NEW)
        .when(was_active & F.col("owner").isNotNull(), MERGED)
        .when(was_active, FADED)
    )
    related_id = F.when(event == MERGED, F.col("owner")).otherwise(F.col("parent"))
    return current_df.join(previous_df, "hotspot_id", "full").select(
        "hotspot_id",
        event.alias("event"),
        related_id.alias("related_id"),
        "cluster_id",
        F.coalesce("top_junction", "earlier_name").alias("top_junction"),
        "centroid_lat",
        "centroid_lon",
        "violation_count",
        "rank",
        "previous_rank",
    )
