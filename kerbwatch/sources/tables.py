"""Parquet I/O for input tables and pipeline outputs."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbwatch import schemas
from kerbwatch.errors import ConfigurationError, MissingInputError
from kerbwatch.sources import files

log = logging.getLogger(__name__)

# Matches the part files and date partition folders that Spark writes for a table.
_TABLE_FILES_GLOB = "{part-*,date=*}"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def require_input(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if the input path does not exist."""
    if not files.exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")


def get_overwrite_writer(df: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if the folder contains anything but table files."""
    if not files.contains_only(df.sparkSession, folder, _TABLE_FILES_GLOB):
        raise ConfigurationError(
            f"{folder} holds something other than a table; it is not replaced"
        )
    return df.write.mode("overwrite").options(
        path=folder, **files.SUCCESS_MARKER_OPTIONS
    )


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in ``data_dir``."""
    return files.join(data_dir, f"{name}.parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a required Parquet file or folder."""
    require_input(spark, path)
    return spark.read.parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required input table from ``data_dir``."""
    return read_parquet(spark, input_path(data_dir, name))


def read_geo_cache(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the road-attribute cache, or return an empty DataFrame if it does not exist."""
    if path is None or not files.exists(spark, path):
        log.warning("No road-attribute cache at %s; starting from an empty one", path)
        return empty_table(spark, schemas.GEO_CACHE)
    return spark.read.schema(schemas.GEO_CACHE).parquet(path)


class TableStore:
    """An output folder of named Parquet tables, used to pass results between pipeline stages.

    A table is visible only after its write has committed, so partial output from an interrupted
    run is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._written: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        """Return the path of the named table or document."""
        return files.join(self.folder, name)

    def has(self, name: str) -> bool:
        """Return whether the named table has been committed."""
        return files.is_committed(self.spark, self.path(name))

    def write(
        self, name: str, df: DataFrame, order_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Overwrite the named table and return a DataFrame that reads the written files."""
        ordered_df = df.orderBy(*order_by) if order_by else df
        get_overwrite_writer(ordered_df, self.path(name)).format("parquet").save()
        self._written[name] = df.schema
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a required table written by an upstream stage."""
        if not self.has(name):
            raise MissingInputError(
                f"Table {name} is missing or incomplete in {self.folder}; run its stage first"
            )
        reader = self.spark.read
        if name in self._written:
            reader = reader.schema(self._written[name])
        return reader.parquet(self.path(name))

    def read_optional(self, name: str, fallback_message: str) -> DataFrame | None:
        """Read a table if it is committed; otherwise warn with ``fallback_message``."""
        if self.has(name):
            return self.read(name)
        log.warning(
            "Table %s is missing from %s; %s", name, self.folder, fallback_message
        )
        return None

    def write_document(self, name: str, content: dict) -> None:
        """Write a small JSON document alongside the tables."""
        files.write_json(self.spark, self.path(name), content)

    def read_document(self, name: str) -> dict | None:
        """Read a small JSON document, or return None if it is missing or incomplete."""
        return files.read_json(self.spark, self.path(name))
