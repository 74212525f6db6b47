"""List a scan's input files and identify the source file of each row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.partitioning import coalesce_scan


def source_file(uri_col: str = "_metadata.file_path") -> Column:
    """Return a row's file URI, normalizing ``file:///a`` to ``file:/a`` since Spark uses both."""
    return F.replace(F.col(uri_col), F.lit(":///"), F.lit(":/")).alias("source_file")


def file_number() -> Column:
    """Extract the numeric suffix of ``source_file`` (17 for ``export_17.csv``), or null if none."""
    number = F.regexp_extract(
        "source_file", r"((?:(?<=[/_])-)?\d+)(?:\.[A-Za-z]\w*)*\z", 1
    )
    return number.try_cast("long")


def scan_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per non-empty file under a path, opening it only if ``content`` is used."""
    return spark.read.format("binaryFile").load(path, recursiveFileLookup=True)


def list_scanned_files(scan_df: DataFrame) -> DataFrame:
    """Return each ``source_file`` that Spark listed for a scan, including skipped empty files.

    The result is built from Spark's file index, so the paths never leave the JVM.
    """
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    return paths_df.select(source_file("value"))


def find_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each zero-byte ``source_file`` under a path."""
    scan_df = scan_files(spark, path)
    non_empty_df = coalesce_scan(
        scan_df.filter(F.col("length") > 0).select(source_file())
    )
    return list_scanned_files(scan_df).join(non_empty_df, "source_file", "left_anti")
