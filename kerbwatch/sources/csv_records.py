"""Split CSV files into records, in parallel even within a single large file.

Spark's CSV reader is unsuitable for the raw exports: it applies one schema to all files, accepts
a file that ends inside quotes, and reads each file in a single task in multiline mode. Files are
therefore read as text. A small file becomes one chunk and needs no shuffle.

A large file is read as lines, split into blocks at arbitrary line boundaries, and regrouped into
chunks of complete records. Each line's ending quote state is computed for both possible starting
states: outside and inside quotes. Propagating that state within each block, and then across the
file's blocks, gives the record boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kerbwatch.partitioning import coalesce_scan
from kerbwatch.sources import files
from kerbwatch.sources.listing import scan_files, source_file
from kerbwatch.sources.scratch import Materializer

LARGEST_WHOLE_FILE = 32 << 20
RECORDS_PER_CHUNK = 2_000

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
)
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\n?"
_FIELD_AND_COMMA_PATTERN = rf'((?:"{_QUOTED_TEXT_PATTERN}")?+[^,]*+),'

_BLOCK_KEYS = ["source_file", "block"]
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def read_chunks(
    spark: SparkSession, path: str, encoding: str, materializer: Materializer
) -> DataFrame:
    """Read the files under a path as chunks of complete ``records``, using a single-byte encoding.

    Each row also has its ``source_file``, the number of its first record as ``first_no``, and the
    ``header``: the ``no`` and ``text`` of the file's first non-blank record, if any.
    """
    is_small = fits_one_task(F.col("_metadata.file_size"))
    small_files = spark.read.text(
        path, wholetext=True, recursiveFileLookup=True
    ).filter(is_small)
    contents_df = small_files.select(source_file(), F.col("value").alias("content"))
    chunks = parse_whole_files(
        coalesce_scan(contents_df, files.size(spark, path)), encoding
    )
    if scan_files(spark, path).filter(~is_small).isEmpty():
        return chunks
    return chunks.unionByName(
        read_split_files(spark, [path], ~is_small, encoding, materializer)
    )


def fits_one_task(file_size: Column) -> Column:
    """Return whether a file is small enough to read whole. This does not affect its records."""
    return file_size <= LARGEST_WHOLE_FILE


def parse_whole_files(contents_df: DataFrame, encoding: str) -> DataFrame:
    """Parse the ``content`` of each ``source_file`` into a single chunk."""
    text = F.decode(F.col("content").cast("binary"), encoding).alias("text")
    return _split_into_records(contents_df.select("source_file", text), F.lit(1)).drop(
        "length"
    )


def read_split_files(
    spark: SparkSession,
    paths: Sequence[str],
    file_filter: Column,
    encoding: str,
    materializer: Materializer,
) -> DataFrame:
    """Read the files matching ``file_filter`` as chunks, splitting each file across tasks."""
    scan_df = spark.read.text(
        list(paths), lineSep="\n", recursiveFileLookup=True
    ).filter(file_filter)
    lines = scan_df.select(
        source_file(),
        "_metadata.file_size",
        F.col("_metadata.file_block_start").alias("block"),
        F.decode(F.col("value").cast("binary"), encoding).alias("text"),
    )
    chunks = materializer(_group_lines_into_chunks(lines), "csv-chunks")

    # The line reader strips a byte-order mark (BOM), so detect it from the missing byte count.
    missing_bytes = F.max("file_size") - F.sum(F.col("length") + 1)
    bom = F.decode(F.lit(_BYTE_ORDER_MARK), encoding)
    first_record = F.concat(bom, F.min_by(F.get("records", 0), "first_no"))
    header_with_bom = F.struct(
        F.lit(1).cast("long").alias("no"), first_record.alias("text")
    )
    header = (
        F.when(missing_bytes.between(2, 3), header_with_bom)
        .otherwise(F.min("header"))
        .alias("header")
    )
    headers = materializer(chunks.groupBy("source_file").agg(header), "csv-headers")
    return chunks.drop("header", "length", "file_size").join(headers, "source_file")


def is_blank(record: Column) -> Column:
    """Return whether a record is an empty line."""
    return record.isin("", "\r")


def is_truncated(record: Column) -> Column:
    """Return whether a record ends inside a quoted field."""
    return record.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_fields(record: Column) -> Column:
    """Split a record into raw fields. A quote is special only at the start of a field."""
    stripped = F.when(
        record.endswith("\r"), F.left(record, F.length(record) - 1)
    ).otherwise(record)
    return F.regexp_extract_all(
        F.concat(stripped, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN)
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape its doubled quotes."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
        field
    )


def _split_into_records(text_df: DataFrame, first_no: Column) -> DataFrame:
    chunks = text_df.withColumns(
        {
            "first_no": first_no.cast("long"),
            "records": F.regexp_extract_all("text", F.lit(_RECORD_PATTERN)),
            "length": F.length("text"),
        }
    ).drop("text", "chunk")
    header_index = (
        F.array_position(F.transform("records", is_blank), False).cast("int") - 1
    )
    header_no = F.col("first_no") + header_index
    header_text = F.get("records", header_index)
    header = F.when(
        header_index >= 0, F.struct(header_no.alias("no"), header_text.alias("text"))
    )
    return chunks.withColumn("header", header)


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Group the lines of large files into chunks aligned to record boundaries."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "order", "text")))
    text_df = (
        _with_record_numbers(lines)
        .groupBy(
            "source_file", F.floor(F.col("record") / RECORDS_PER_CHUNK).alias("chunk")
        )
        .agg(
            F.array_join(sorted_lines["text"], "\n").alias("text"),
            F.max("file_size").alias("file_size"),
        )
    )
    return _split_into_records(text_df, F.col("chunk") * RECORDS_PER_CHUNK + 1)


def _propagate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make the ``from_outside`` and ``from_inside`` quote states cumulative over ``window``.

    Each row (a line or block) preserves the state, flips it, or resets it to a fixed value. The
    result is the last fixed state, or the initial state if there is none, with later flips applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    flipped, fixed = F.col("flipped"), F.col("fixed")
    reset_state = F.when(from_outside == from_inside, from_outside != flipped)
    return (
        df.withColumn(
            "flipped",
            F.count_if(from_outside & ~from_inside).over(running_window) % 2 == 1,
        )
        .withColumn("fixed", F.last(reset_state, ignorenulls=True).over(running_window))
        .withColumn("from_outside", F.coalesce(fixed, F.lit(False)) != flipped)
        .withColumn("from_inside", F.coalesce(fixed, F.lit(True)) != flipped)
        .drop("flipped", "fixed")
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's ``order`` within its block and its zero-based ``record`` number.

    ``lines`` must come directly from the scan, so that they are still in file order.
    """
    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("order")
    file_window = Window.partitionBy("source_file").orderBy("block")
    state_columns = {
        "order": F.monotonically_increasing_id(),
        "from_outside": is_truncated(F.col("text")),
        "from_inside": is_truncated(F.concat(F.lit('"'), "text")),
    }
    line_states = _propagate_quote_state(lines.withColumns(state_columns), block_window)

    def sum_preceding(count: Column, window: WindowSpec) -> Column:
        return (
            F.sum(count).over(window.rowsBetween(Window.unboundedPreceding, 0)) - count
        )

    block_states = line_states.groupBy(_BLOCK_KEYS).agg(
        F.count_if(~F.col("from_inside")).alias("ends_from_inside"),
        F.count_if(~F.col("from_outside")).alias("ends_from_outside"),
        *[
            F.max_by(state, "order").alias(state)
            for state in ("from_outside", "from_inside")
        ],
    )
    record_count = F.expr("if(begins_inside, ends_from_inside, ends_from_outside)")
    block_starts = (
        _propagate_quote_state(block_states, file_window)
        .withColumn("begins_inside", F.lag("from_outside", 1, False).over(file_window))
        .select(
            *_BLOCK_KEYS,
            "begins_inside",
            sum_preceding(record_count, file_window).alias("first_record"),
        )
    )
    record_end_flag = F.expr("int(NOT if(begins_inside, from_inside, from_outside))")
    record_index = F.col("first_record") + sum_preceding(record_end_flag, block_window)
    return line_states.join(block_starts, _BLOCK_KEYS).withColumn(
        "record", record_index
    )
