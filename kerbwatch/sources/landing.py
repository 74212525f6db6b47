"""Unpack a table of received files into a landing folder."""

import sys
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.sources import files

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack(df: DataFrame, name: Column, content: Column, folder: str) -> int:
    """Write each row's content, byte for byte, to a separate file and return the file count.

    Writes run on the executors, which must be able to access the folder through PyArrow. Each
    file is written under a temporary name and renamed once complete, so streaming readers and
    retried tasks never see a partial file.
    """
    spark = df.sparkSession
    files.make_folder(spark, folder)
    uri = quote(files.qualify_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_name, data in zip(*batch.columns, strict=True):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                target_path = f"{root}/{file_name.as_py()}"
                with fs.open_output_stream(temp_path, compression=None) as output:
                    output.write(data.as_buffer())
                fs.create_dir(target_path.rpartition("/")[0])
                fs.move(temp_path, target_path)
            yield batch.select(["name"])

    files_df = df.select(
        name.alias("name"), F.coalesce(content.cast("binary"), F.lit(b""))
    )
    return files_df.mapInArrow(write_files, "name string").count()


def unpack_exports(
    export_files: DataFrame, folder: str, subfolder: Column | str = ""
) -> int:
    """Write received CSV exports to files named by ID, as the original names may not be unique."""
    name = F.format_string("%sexport_%d.csv", F.lit(subfolder), "file_id")
    return unpack(export_files, name, F.col("content"), folder)


def unpack_geo_caches(cache_files: DataFrame, folder: str) -> int:
    """Write the JSON cache files from other offices to the landing folder."""
    name = F.format_string("cache_%d.json", "cache_file_id")
    return unpack(cache_files, name, F.col("body"), folder)
