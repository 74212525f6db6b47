"""A date-partitioned Parquet table that supports reading and overwriting individual partitions."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbwatch.partitioning import get_shuffle_partitions
from kerbwatch.sources import files
from kerbwatch.sources.tables import empty_table, get_overwrite_writer, require_input


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by its ``date`` column.

    :param sort_key: column that sorts rows within a date and spreads a skewed date across tasks.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    sort_key: str

    def read(self) -> DataFrame:
        """Read the table. Filtering on ``date`` prunes partitions."""
        require_input(self.spark, self.folder)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.folder)
            .select(self.schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")

    def replace_dates(self, df: DataFrame, dates_to_clear: Iterable[str] = ()) -> None:
        """Overwrite the partitions in ``df`` and truncate the ISO dates in ``dates_to_clear``."""
        self._write(df, "dynamic")
        empty_df = empty_table(self.spark, self.schema).drop("date")
        for date in dates_to_clear:
            partition_path = files.join(self.folder, f"date={date}")
            get_overwrite_writer(empty_df, partition_path).format("parquet").save()

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        num_partitions = get_shuffle_partitions(self.spark)
        partitioned_df = df.select(self.schema.names).repartitionByRange(
            num_partitions, "date", self.sort_key
        )
        writer = get_overwrite_writer(
            partitioned_df.sortWithinPartitions("date", self.sort_key), self.folder
        )
        writer.format("parquet").partitionBy("date").save(
            partitionOverwriteMode=overwrite_mode
        )
