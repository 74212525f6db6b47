"""Read and write the road-attribute cache as JSON objects that map keys to entries."""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.functions.geo import parse_geo_key
from kerbwatch.functions.numeric import nan_to_null
from kerbwatch.functions.text import strip
from kerbwatch.sources import files
from kerbwatch.sources.listing import find_empty_files, file_number, source_file
from kerbwatch.sources.scratch import materialize
from kerbwatch.sources.tables import get_overwrite_writer

log = logging.getLogger(__name__)

ENTRIES_PER_FILE = 20_000

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_VARIANT_SCHEMA = ", ".join(f"{name} variant" for name in schemas.ROAD_ATTRIBUTES.names)


@dataclass(frozen=True)
class CacheFiles:
    """The valid ``entries`` parsed from cache files, and any validation ``problems``."""

    entries: DataFrame
    problems: DataFrame


def read_cache_files(spark: SparkSession, path: str) -> CacheFiles:
    """Read a cache file or a folder of cache files. A missing path yields an empty cache.

    A file that is not one complete JSON object yields no entries. Duplicate keys within a file
    resolve to the last entry, and attributes of the wrong JSON type become null.
    """
    # Emit one null member per unreadable file, so that it is reported.
    members = F.coalesce(_parse_json_members(F.col("body")), F.array(F.lit(None)))
    deduplicated_df = (
        _read_file_contents(spark, path)
        .select("source_file", F.posexplode(members).alias("position", "member"))
        .withColumns({"geo_key": F.col("member.key"), "entry": F.col("member.value")})
        .groupBy("source_file", "geo_key")
        .agg(F.max_by("entry", "position").alias("entry"))
        .withColumns(
            {"cache_file_id": file_number(), **parse_geo_key(F.col("geo_key"))}
        )
    )
    problem = (
        F.when(F.col("geo_key").isNull(), "unreadable file")
        .when(F.col("latitude").isNull(), "invalid key")
        .when(~F.col("entry").startswith("{").eqNullSafe(True), "entry is no object")
    )
    validated_df = materialize(
        deduplicated_df.withColumn("problem", problem), "cache-entries"
    )
    valid_df = validated_df.filter(F.col("problem").isNull())
    return CacheFiles(
        entries=valid_df.withColumn(
            "entry", F.from_json("entry", _VARIANT_SCHEMA)
        ).select(
            "cache_file_id",
            "geo_key",
            "latitude",
            "longitude",
            _extract_attribute("road_class", '^"', "string").alias("road_class"),
            _extract_attribute("nearby_poi_type", '^"', "string").alias(
                "nearby_poi_type"
            ),
            nan_to_null(_extract_attribute("poi_distance_m", r"^-?\d", "double")).alias(
                "poi_distance_m"
            ),
        ),
        problems=validated_df.dropna(subset="problem").select(
            "source_file", "cache_file_id", "geo_key", "problem"
        ),
    )


def write_cache_files(
    cache_df: DataFrame, folder: str, per_file: int = ENTRIES_PER_FILE
) -> None:
    """Write a cache as a folder of JSON objects with about ``per_file`` entries each."""
    num_shards = max(math.ceil(cache_df.count() / per_file), 1)
    entries = F.collect_list(
        F.struct("geo_key", F.struct(*schemas.ROAD_ATTRIBUTES.names))
    )
    document = F.to_json(
        F.map_from_entries(F.sort_array(entries)), {"ignoreNullFields": "false"}
    )
    shard_id = F.pmod(F.xxhash64("geo_key"), F.lit(num_shards))
    shards_df = cache_df.groupBy(shard_id).agg(document.alias("json"))
    get_overwrite_writer(shards_df.select("json"), folder).format("text").save(
        maxRecordsPerFile=1
    )


def _read_file_contents(spark: SparkSession, path: str) -> DataFrame:
    if not files.exists(spark, path):
        log.warning("No cache files at %s; the cache is empty", path)
        return spark.range(0).select(
            F.lit("").alias("source_file"), F.lit("").alias("body")
        )
    scan_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    contents_df = scan_df.select(source_file(), F.col("value").alias("body"))
    return contents_df.unionByName(
        find_empty_files(spark, path), allowMissingColumns=True
    )


def _parse_json_members(body: Column) -> Column:
    """Parse a complete JSON object into keys and JSON-text values; return null for other input.

    The body is wrapped in an array because the parser would otherwise ignore trailing content
    after the first value.
    """
    wrapped = F.when(strip(body).endswith("}"), F.concat(F.lit("["), body, F.lit("]")))

    def parse_members_as(value_type: str) -> Column:
        objects = F.from_json(
            wrapped, f"array<map<string, {value_type}>>", _STRICT_JSON_OPTIONS
        )
        return F.when(F.size(objects) == 1, F.map_entries(F.get(objects, 0)))

    def serialize_value(member: Column) -> Column:
        return member.withField("value", F.to_json(member["value"]))

    # Variants distinguish strings from objects but reject duplicate keys, hence the fallback.
    return F.coalesce(
        F.transform(parse_members_as("variant"), serialize_value),
        parse_members_as("string"),
    )


def _extract_attribute(name: str, prefix_pattern: str, data_type: str) -> Column:
    """Cast an ``entry`` field if its JSON text matches ``prefix_pattern``, else return null."""
    value = F.col("entry")[name]
    return F.when(F.to_json(value).rlike(prefix_pattern), value.try_cast(data_type))
