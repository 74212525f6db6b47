"""Export any DataFrame as UTF-8 CSV that round-trips without data loss.

The only exception is the empty string, which CSV cannot distinguish from null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from kerbwatch.errors import MissingInputError
from kerbwatch.sources import files
from kerbwatch.sources.tables import get_overwrite_writer

ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would drop NUL characters from string values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        f for f in schema if isinstance(f.dataType, ArrayType | MapType | StructType)
    ]


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite a folder with CSV files, serializing nested columns as JSON.

    Values may span lines, so the files are not splittable. Rows per file are capped so that a
    larger table produces more files rather than larger ones.
    """
    json_columns = {
        field.name: F.to_json(field.name) for field in _get_nested_fields(df.schema)
    }
    writer = get_overwrite_writer(df.withColumns(json_columns), folder)
    writer.format("csv").options(
        quoteAll=True, maxRecordsPerFile=ROWS_PER_FILE, **_CSV_OPTIONS
    ).save()


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing if a header or value violates the schema."""
    if not files.is_committed(spark, folder):
        raise MissingInputError(
            f"CSV table {folder} is missing or incomplete; export it first"
        )
    nested_fields = _get_nested_fields(schema)
    flat_schema = StructType(
        [StructField(f.name, StringType()) if f in nested_fields else f for f in schema]
    )
    reader = spark.read.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    parsed_columns = {
        field.name: F.from_json(field.name, field.dataType) for field in nested_fields
    }
    return reader.csv(folder, flat_schema).withColumns(parsed_columns)
