"""Read raw violation exports: Latin-1 CSV files, each parsed using its own header."""

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from kerbwatch import schemas
from kerbwatch.partitioning import coalesce_scan
from kerbwatch.sources import csv_records
from kerbwatch.sources.csv_records import is_blank, is_truncated, split_fields, unquote
from kerbwatch.sources.listing import find_empty_files, file_number, source_file
from kerbwatch.sources.scratch import Materializer, materialize
from kerbwatch.sources.tables import require_input

ENCODING = "ISO-8859-1"

# Strings that represent a null value in the exports.
MISSING_VALUES = ("", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None")

EMPTY_FILE = "empty file"

_DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"
_COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|bz2|zst|lz4|snappy|deflate)\z"


@dataclass(frozen=True)
class ParsedExports:
    """The result of parsing export files. Both DataFrames have ``source_file`` and ``file_id``.

    :param records: well-formed records from accepted files, in the raw violations schema.
    :param quarantine: one row per malformed ``record`` or rejected file, with its ``reason``.
        ``record_no`` is the record's position in the file, or null for a rejected file.
    """

    records: DataFrame
    quarantine: DataFrame


def read_exports(spark: SparkSession, path: str) -> ParsedExports:
    """Read a single export file or all export files under a folder."""
    require_input(spark, path)
    exports = _parse_chunks(csv_records.read_chunks(spark, path, ENCODING, materialize))
    return ParsedExports(
        exports.records, exports.quarantine.union(find_empty_exports(spark, path))
    )


def prepare_file_stream(binary_files: DataFrame, expected_bytes: int = 0) -> DataFrame:
    """Select ``content`` for a stream's small uncompressed files and only ``path`` for the rest.

    Both filters are pushed down to the scan, so large files are never opened here.

    :param expected_bytes: expected batch size, used to choose the number of read tasks.
    """
    can_read_whole = csv_records.fits_one_task(F.col("length")) & ~F.col("path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    contents_df = binary_files.filter(can_read_whole).select(source_file(), "content")
    paths_df = coalesce_scan(binary_files.filter(~can_read_whole).select("path"))
    return coalesce_scan(contents_df, expected_bytes).unionByName(
        paths_df, allowMissingColumns=True
    )


def read_export_batch(batch_df: DataFrame, materializer: Materializer) -> ParsedExports:
    """Read one micro-batch from :func:`prepare_file_stream` without scanning any other files.

    The batch is read more than once, so it should be persisted.
    """
    chunks = csv_records.parse_whole_files(batch_df.dropna(subset="content"), ENCODING)
    # Spark's reader needs the paths on the driver and treats them as globs, so escape them.
    path_rows = batch_df.select("path").dropna().collect()
    if paths := [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in path_rows]:
        spark = batch_df.sparkSession
        split_file_chunks = csv_records.read_split_files(
            spark, paths, F.lit(True), ENCODING, materializer
        )
        chunks = chunks.unionByName(split_file_chunks)
    return _parse_chunks(chunks)


def find_empty_exports(spark: SparkSession, path: str) -> DataFrame:
    """Return quarantine rows for zero-byte files, which batch and streaming scans both skip."""
    return find_empty_files(spark, path).select(
        "source_file",
        file_number().alias("file_id"),
        F.lit(None).cast("long").alias("record_no"),
        F.lit(EMPTY_FILE).alias("reason"),
        F.lit(None).cast("string").alias("record"),
    )


def _parse_chunks(chunks: DataFrame) -> ParsedExports:
    rejection = F.col("rejection")
    record = F.col("record")
    # Emit one null record per rejected file, so a single pass finds file and record errors.
    records_to_validate = F.when(rejection.isNull(), F.col("records")).when(
        F.col("first_no") == 1, F.array(F.lit(None))
    )
    records_df = (
        _with_header_mapping(chunks)
        .select("*", F.posexplode(records_to_validate).alias("index", "record"))
        .withColumn(
            "record_no", F.when(record.isNotNull(), F.col("first_no") + F.col("index"))
        )
        .filter(
            record.isNull()
            | ((F.col("record_no") > F.col("header_no")) & ~is_blank(record))
        )
        .withColumn("fields", split_fields(record))
    )
    field_count = F.size("fields")
    mismatch_message = F.format_string(
        "%d fields, but the header has %d", field_count, "width"
    )
    # Splitting a chunk always leaves one trailing blank record.
    is_last = F.col("index") == F.col("chunk_size") - 2
    reason = (
        F.when(rejection.isNotNull(), rejection)
        .when(is_last & is_truncated(record), "file ends inside quotes")
        .when(field_count != F.col("width"), mismatch_message)
    )
    validated_df = records_df.withColumn("reason", reason)

    raw_values = F.transform(
        "positions", lambda position: unquote(F.get("fields", position))
    )
    # Drop invalid rows with explode: a filter would be pushed down and split the fields twice.
    valid_values = F.explode(F.when(F.col("reason").isNull(), F.array(raw_values)))
    typed_columns = [
        _cast_field(F.col("texts")[i], field)
        for i, field in enumerate(schemas.RAW_VIOLATIONS)
    ]
    invalid_df = validated_df.dropna(subset="reason")
    return ParsedExports(
        records=validated_df.withColumn("texts", valid_values).select(
            "source_file", "file_id", *typed_columns
        ),
        quarantine=invalid_df.select(
            "source_file", "file_id", "record_no", "reason", "record"
        ),
    )


def _with_header_mapping(chunks: DataFrame) -> DataFrame:
    """Add each raw column's position in the header, and a ``rejection`` reason for bad headers."""
    names = F.col("names")
    missing_columns = F.array_except(F.lit(list(schemas.REQUIRED_COLUMNS)), names)
    rejection = F.when(names.isNull(), EMPTY_FILE).when(
        F.size(missing_columns) > 0,
        F.concat(F.lit("missing columns: "), F.array_join(missing_columns, ", ")),
    )
    positions = F.transform(
        F.lit(schemas.RAW_VIOLATIONS.names),
        lambda name: F.array_position(names, name).cast("int") - 1,
    )
    chunks_with_names = chunks.withColumn(
        "names", F.transform(split_fields(F.col("header.text")), unquote)
    )
    return chunks_with_names.withColumns(
        {
            "file_id": file_number(),
            "chunk_size": F.size("records"),
            "header_no": F.col("header.no"),
            "width": F.size(names),
            "positions": positions,
            "rejection": rejection,
        }
    )


def _cast_field(text: Column, field: StructField) -> Column:
    if field.dataType == DoubleType():
        number = text.try_cast("double")
        is_finite = text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf)
        return F.when(is_finite, number).alias(field.name)
    return F.when(~text.isin(*MISSING_VALUES), text).alias(field.name)
