"""Build the road attribute cache from map lookups and use it to enrich locations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.functions.geo import (
    GEO_KEY_PLACES,
    geo_key,
    has_valid_coordinates,
    parse_geo_key,
)
from kerbwatch.functions.numeric import (
    nan_to_null,
    round_half_even,
    fraction_of_max,
    to_tenths,
    category_weight,
)
from kerbwatch.functions.times import is_peak
from kerbwatch.operators.hotspots import DEFAULT_HOTSPOT_CONFIG
from kerbwatch.operators.ranking import global_aggregate
from kerbwatch.operators.spatial.neighbours import (
    COORDINATES,
    find_nearest_within_radius,
    to_weighted_points,
)
from kerbwatch.sources.scratch import materialize

# Fraction of road capacity lost to a parked vehicle, by road class, with a fallback for others.
CAPACITY_LOSS = {"local": 0.9, "collector": 0.6, "sub_arterial": 0.45, "arterial": 0.3}
OTHER_CAPACITY_LOSS = 0.5

# Default values used on a cache miss.
DEFAULT_ROAD_ATTRIBUTES = {
    "road_class": "local",
    "nearby_poi_type": "none",
    "poi_distance_m": 500.0,
}

FROM_CACHE, FROM_LOOKUP = "cache", "lookup"


def to_sourced_cache(cache: DataFrame) -> DataFrame:
    """Convert an existing cache to the schema that includes provenance columns."""
    return cache.select(
        *schemas.GEO_CACHE.names,
        F.lit(FROM_CACHE).alias("origin"),
        F.lit(None).cast("long").alias("lookup_id"),
    )


def deduplicate_lookups(lookups: DataFrame) -> DataFrame:
    """Return the earliest successful lookup per ``geo_key`` as a cache entry. Supports streaming."""
    conformed = schemas.conform_to_schema(
        lookups, schemas.GEO_LOOKUPS, schemas.GEO_LOOKUPS.names
    )
    return (
        conformed.filter(F.col("answer").isNotNull() & has_valid_coordinates())
        .groupBy(geo_key(F.col("latitude"), F.col("longitude")).alias("geo_key"))
        .agg(F.min(F.struct("fetched_at", "lookup_id", "answer")).alias("first"))
        .select(
            "geo_key",
            "first.answer.*",
            F.lit(FROM_LOOKUP).alias("origin"),
            "first.lookup_id",
        )
    )


def with_road_attributes(locations: DataFrame, cache: DataFrame) -> DataFrame:
    """Left join cached road attributes on ``geo_key``.

    Matched rows keep the cached values, including nulls; the rest get ``DEFAULT_ROAD_ATTRIBUTES``.
    """
    entries = cache.select("geo_key", F.struct(*DEFAULT_ROAD_ATTRIBUTES).alias("entry"))
    is_matched = F.col("entry").isNotNull()
    attributes = {
        name: F.when(is_matched, F.col("entry")[name]).otherwise(default)
        for name, default in DEFAULT_ROAD_ATTRIBUTES.items()
    }
    joined = locations.join(entries, "geo_key", "left")
    return joined.withColumns({"geo_matched": is_matched, **attributes}).drop("entry")


def _proximity_score(distance_m: Column) -> Column:
    valid_distance = F.when(nan_to_null(distance_m) >= 0, distance_m)
    return 1 / (1 + valid_distance.otherwise(DEFAULT_ROAD_ATTRIBUTES["poi_distance_m"]))


def enrich_hotspots(
    hotspots: DataFrame,
    cache: DataFrame,
    capacity_loss: Mapping[str, float] = CAPACITY_LOSS,
) -> DataFrame:
    """Add each hotspot's road class, capacity loss factor and choke point proximity score.

    Proximity is min-max scaled from 0 for the hotspot farthest from a point of interest to 1 for
    the nearest. All scores are 0 if the distances are all equal.
    """
    keyed = hotspots.withColumn(
        "geo_key", geo_key(F.col("centroid_lat"), F.col("centroid_lon"))
    )
    roads = materialize(with_road_attributes(keyed, cache), "hotspot-roads")
    proximity = _proximity_score(F.col("poi_distance_m"))
    min_score = global_aggregate(roads, F.min(proximity))
    max_score = global_aggregate(roads, F.max(proximity))
    loss_factor = category_weight(
        F.col("road_class"), capacity_loss, OTHER_CAPACITY_LOSS
    )
    return roads.select(
        *keyed.columns,
        "geo_matched",
        "road_class",
        loss_factor.alias("road_capacity_loss_factor"),
        "nearby_poi_type",
        round_half_even(
            fraction_of_max(proximity - min_score, max_score - min_score), 3
        ).alias("choke_proximity_score"),
    )


def find_nearest_road_attributes(
    hotspots: DataFrame,
    cache: DataFrame,
    radius_m: float = DEFAULT_HOTSPOT_CONFIG.radius_m,
) -> DataFrame:
    """Return the cache entry nearest each hotspot's exact centre, and its distance ``offset_m``."""
    candidates = cache.withColumns(parse_geo_key(F.col("geo_key"))).filter(
        has_valid_coordinates()
    )
    nearest = find_nearest_within_radius(
        to_weighted_points(hotspots), candidates, "geo_key", radius_m
    )
    return with_road_attributes(hotspots.join(nearest, COORDINATES), cache).select(
        "cluster_id",
        "top_junction",
        "geo_key",
        F.rint("distance_m").cast("int").alias("offset_m"),
        *DEFAULT_ROAD_ATTRIBUTES,
    )


def aggregate_violations_by_road_class(
    violations: DataFrame, cache: DataFrame
) -> DataFrame:
    """Aggregate violations with valid coordinates by the road attributes at their own location.

    Violations are pre-aggregated by location, so the cache join sees one row even for hot keys.
    """
    rounded_coords = [
        round_half_even(F.col(axis), GEO_KEY_PLACES).alias(axis) for axis in COORDINATES
    ]
    location_totals = (
        violations.filter(has_valid_coordinates())
        .groupBy(*rounded_coords)
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_peak(F.col("hour"))).alias("peak_rows"),
            F.sum(to_tenths(F.col("violation_severity_score"))).alias(
                "severity_tenths"
            ),
        )
        .withColumn("geo_key", geo_key(F.col("latitude"), F.col("longitude")))
    )
    return (
        with_road_attributes(location_totals, cache)
        .groupBy("geo_matched", "road_class", "nearby_poi_type")
        .agg(
            F.sum("rows").alias("violations"),
            F.sum("peak_rows").alias("peak_violations"),
            (F.sum("severity_tenths") / 10 / F.sum("rows")).alias("severity_avg"),
        )
    )
