"""File-based streaming sources (feeds) and helpers for replaying stored tables through them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kerbwatch.partitioning import (
    configure_listing_parallelism,
    get_shuffle_partitions,
    shuffle_width,
)
from kerbwatch.session import STATE_STORE_DEFAULTS, default_settings
from kerbwatch.sources import files
from kerbwatch.sources.landing import unpack_exports
from kerbwatch.sources.scratch import make_scratch_folder
from kerbwatch.sources.tables import require_input

DELIVERIES = 3

_BYTES_PER_STATE_PARTITION = 1 << 20
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


@dataclass(frozen=True)
class Feed:
    """A landing folder and the settings that one job uses to stream from it.

    :param checkpoint: the job's dedicated checkpoint location on shared storage, used on restart.
    :param files_per_batch: maximum files per micro-batch. Defaults to all available files.
    :param interval: trigger interval, such as ``"1 minute"``. If unset, the job processes the
        available files and stops, which suits scheduled incremental runs.
    :param state_partitions: number of state store partitions, each of which commits in every
        micro-batch. Fixed at the first start. Defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    folder: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, schema: StructType) -> DataFrame:
        """Read the feed's Parquet files as a streaming DataFrame."""
        return self._stream("parquet", schema)

    def binary_files(self) -> DataFrame:
        """Stream one row per incoming file. A file is opened only if its ``content`` is used."""
        return self._stream("binaryFile", _FILE_SCHEMA)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query on this feed, or resume it from its checkpoint.

        State is stored off-heap in RocksDB unless the session configures another state store.
        """
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with (
            shuffle_width(self.spark, self.state_partitions),
            default_settings(self.spark, STATE_STORE_DEFAULTS),
        ):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger_options)
                .start()
            )

    def _stream(self, file_format: str, schema: StructType | str) -> DataFrame:
        require_input(self.spark, self.folder)
        configure_listing_parallelism(self.spark)
        # Effectively disable maxFileAge, which skips files older than a week by default.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.files_per_batch:
            options["maxFilesPerTrigger"] = self.files_per_batch
        return self.spark.readStream.load(self.folder, file_format, schema, **options)


@dataclass(frozen=True)
class LiveTable:
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]


Job = Callable[[Feed], LiveTable]


def replay_stored_table(
    path: str, df: DataFrame, job: Job, num_batches: int = DELIVERIES
) -> DataFrame:
    """Replay a stored table through a job in several batches and return the job's output.

    A folder with enough files and matching column types is streamed in place. Any other table is
    first split into staged batches.

    :param df: the columns of the table at ``path`` that the job needs, in the types it expects.
    """
    spark = df.sparkSession
    file_count = files.count_flat_files(spark, path)
    if file_count < num_batches or not set(df.dtypes) <= set(
        spark.read.parquet(path).dtypes
    ):
        return replay_table(df, job, num_batches)
    checkpoint = make_scratch_folder(spark, "stream")
    num_partitions = _estimate_state_partitions(spark, path)
    live_table = job(
        Feed(
            spark,
            path,
            checkpoint,
            file_count // num_batches,
            state_partitions=num_partitions,
        )
    )
    live_table.query.awaitTermination()
    return live_table.read()


def replay_table(df: DataFrame, job: Job, num_batches: int = DELIVERIES) -> DataFrame:
    """Replay a DataFrame through a job in several batches and return the job's output.

    Rows are assigned to batches regardless of event time, so most arrive late or out of order.
    """
    staging_folder = files.join(
        make_scratch_folder(df.sparkSession, "deliveries"), "staged"
    )
    batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        staging_folder
    )
    return _replay_staged_batches(df.sparkSession, staging_folder, job)


def replay_exports(
    export_files_df: DataFrame, job: Job, num_batches: int = DELIVERIES
) -> DataFrame:
    """Replay all received CSV exports through a job in several batches and return its output."""
    staging_folder = make_scratch_folder(export_files_df.sparkSession, "deliveries")
    batch_subfolder = F.format_string(
        "delivery-%d/", F.pmod("file_id", F.lit(num_batches))
    )
    unpack_exports(export_files_df, staging_folder, subfolder=batch_subfolder)
    return _replay_staged_batches(export_files_df.sparkSession, staging_folder, job)


def _estimate_state_partitions(spark: SparkSession, path: str) -> int:
    return min(
        files.size(spark, path) // _BYTES_PER_STATE_PARTITION + 1,
        get_shuffle_partitions(spark),
    )


def _replay_staged_batches(
    spark: SparkSession, staging_folder: str, job: Job
) -> DataFrame:
    """Move each staged batch to the landing folder in turn and run the job from its checkpoint."""
    landing_folder = make_scratch_folder(spark, "landing")
    checkpoint = make_scratch_folder(spark, "stream")
    feed = Feed(
        spark,
        landing_folder,
        checkpoint,
        state_partitions=_estimate_state_partitions(spark, staging_folder),
    )
    # Run the job once even if there are no batches, so that it creates an empty output table.
    for batch_name in files.list_names(spark, staging_folder) or [None]:
        if batch_name:
            files.move(
                spark,
                files.join(staging_folder, batch_name),
                files.join(landing_folder, batch_name),
            )
        live_table = job(feed)
        live_table.query.awaitTermination()
    return live_table.read()
