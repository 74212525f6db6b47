"""Build one nested JSON document from several DataFrames without loading any fully into memory.

Executors sort and serialize the entries, one per line, and the output is streamed into a single
file. The line-delimited layout also allows the document to be validated in parallel.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.concurrency import run_concurrently
from kerbwatch.sources import files
from kerbwatch.sources.scratch import make_scratch_folder
from kerbwatch.sources.tables import require_input

Columns = Sequence[Column | str]

_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}


@dataclass(frozen=True)
class Section:
    """A top-level JSON member: its ordered, serialized ``entries`` and enclosing ``brackets``."""

    entries: DataFrame | None = None
    brackets: str = "[]"

    @classmethod
    def listing(
        cls, df: DataFrame, order_by: Columns, fields: Columns = ("*",)
    ) -> "Section":
        """Build a JSON array with one object per row."""
        return cls(
            df.orderBy(*order_by).select(
                F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS)
            )
        )

    @classmethod
    def mapping(
        cls, df: DataFrame, order_by: Columns, key_col: str, value_col: str
    ) -> "Section":
        """Build a JSON object with one key-value pair per row."""
        pair = F.to_json(F.create_map(key_col, value_col))
        return cls(
            df.orderBy(*order_by).select(F.substring(pair, 2, F.length(pair) - 2)), "{}"
        )

    @classmethod
    def single(cls, df: DataFrame) -> "Section":
        """Build a JSON object from a single-row DataFrame."""
        return cls(df.select(F.to_json(F.struct("*"), _JSON_WRITE_OPTIONS)), "")

    @classmethod
    def literal(cls, spark: SparkSession, content: dict) -> "Section":
        """Build a JSON object from a small in-memory dict."""
        return cls(
            spark.range(1).select(F.lit(json.dumps(content, ensure_ascii=False))), ""
        )


def write_document(
    spark: SparkSession, path: str, sections: Mapping[str, Section]
) -> None:
    """Write the sections as one UTF-8 JSON object, overwriting any existing document.

    The existing document stays readable until the new one is complete.
    """
    scratch_folder = make_scratch_folder(spark, "document")

    def write_section(name: str, entries: DataFrame) -> None:
        lines = entries.toDF("entry").select(F.concat(F.lit(","), "entry"))
        lines.write.text(
            files.join(scratch_folder, name), compression="none", lineSep="\n"
        )

    section_entries = {
        name: s.entries for name, s in sections.items() if s.entries is not None
    }
    run_concurrently(
        spark,
        [
            partial(write_section, name, entries)
            for name, entries in section_entries.items()
        ],
    )

    def iter_fragments() -> Iterator[bytes | files.FileSlice]:
        for position, (name, section) in enumerate(sections.items()):
            opening = section.brackets[:1]
            closing = section.brackets[1:]
            yield f"{',' if position else '{'}\n{json.dumps(name)}: {opening}\n ".encode()
            part_files = files.list_non_empty_files(
                spark, files.join(scratch_folder, name)
            )
            # Every line was written with a leading comma; skip it for the first entry.
            for index, part_file in enumerate(
                sorted(part_files, key=_part_file_sort_key)
            ):
                yield files.FileSlice(part_file, start=0 if index else 1)
            yield f"\n{closing}".encode()
        yield b"\n}\n"

    files.concatenate(spark, iter_fragments(), path)
    files.release_temp_folder(spark, scratch_folder)


def _part_file_sort_key(path: str) -> tuple[int, str]:
    name = path.rpartition("/")[2]
    return int(name.split("-")[1]), name


def count_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a document back and count the ``entries`` of each ``section``."""
    require_input(spark, path)
    text, position = F.col("value"), F.col("place")
    lines = spark.read.text(path, lineSep="\n").select(
        text,
        F.array("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    is_section_header = text.startswith('"')
    section_headers = lines.filter(is_section_header).select(
        position, F.regexp_extract(text, '^"(.*)":', 1)
    )

    section = F.lit(None).cast("string")
    for start, name in sorted(section_headers.collect()):
        section = F.when(position >= F.lit(start).cast("array<long>"), name).otherwise(
            section
        )
    counts = lines.groupBy(section.alias("section")).agg(
        F.count_if(text.rlike('^[ ,][{"]')).alias("entries")
    )
    return counts.dropna(subset="section")
