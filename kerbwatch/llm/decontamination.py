"""Detect and remove benchmark contamination in training text.

The benchmark's word windows (n-grams) are hashed and broadcast. Every document window is looked up
in that set during the scan, and each hash match is verified against the actual words. No Python
code runs on the executors.

Text is tokenised on non-alphanumeric ASCII characters, and only A-Z is lower-cased.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import corpus
from kerbwatch.llm import expressions as E
from kerbwatch.partitioning import broadcast_if_small
from kerbwatch.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 512 << 20

# Listing the characters individually lets the regex use a lookup table, much faster than ranges.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_BLOCK_WORDS = 256


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words of each document that fall in a window matching a benchmark item.

    Adds ``n_words``, ``hit_words`` (spans of word indices), ``n_hit``, the sorted distinct
    ``item_ids`` that matched, and ``contaminated``.

    Null and empty texts have no words, in either input. Duplicate items are allowed; an item with
    a null id flags words but is omitted from ``item_ids``. Documents are checked independently, so
    their ids may be null or duplicated. Other columns pass through, unless an output column of the
    same name overwrites them.

    :param benchmark: ``item_id`` and ``text``. An item shorter than ``window`` words is one window.
    :param max_broadcast_bytes: larger window sets use a shuffle join, with identical results.
    """
    matches = _find_benchmark_matches(docs, benchmark, window, max_broadcast_bytes)
    empty_item_ids = F.array().cast(matches.schema["item_ids"].dataType)

    def build_result_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match.hit_words, F.array().cast(E.SPANS_TYPE))
        return {
            "hit_words": spans,
            "n_hit": E.total_length(spans),
            "item_ids": F.coalesce(match.item_ids, empty_item_ids),
            "contaminated": match.isNotNull(),
        }

    docs_with_counts = docs.withColumn(
        "n_words", F.size(_split_words(F.col("text"))).cast("long")
    )
    return corpus.join_findings(docs_with_counts, matches, build_result_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, unchanged."""
    key_col = corpus.unused_column_name(docs, "key")
    contaminated_keys = _find_benchmark_matches(
        docs, benchmark, window, MAX_BROADCAST_BYTES
    ).select(F.col("key").alias(key_col))
    return (
        docs.withColumn(key_col, corpus.document_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans that :func:`find_contamination` flags from ``text``, preserving the rest.

    Adds ``removed``, the spans as character offsets into the original text, and
    ``n_removed_chars``.
    """
    matches = _find_benchmark_matches(docs, benchmark, window, MAX_BROADCAST_BYTES)
    separators = F.split("text", f"[^{_SEPARATORS}]+")
    tokens = F.flatten(
        F.zip_with(
            separators,
            _split_words(F.col("text")),
            lambda sep, word: F.array(sep, word),
        )
    )
    removal_col = corpus.unused_column_name(docs, "cut")

    def remove_hits(match: Column) -> dict[str, Column]:
        token_spans = F.transform(
            match.hit_words, lambda hit: E.span(2 * hit.start + 1, 2 * hit.end)
        )
        return {
            removal_col: F.when(match.isNotNull(), E.remove_spans(tokens, token_spans))
        }

    annotated_docs = corpus.join_findings(docs, matches, remove_hits)
    return annotated_docs.withColumns(E.span_removal_columns(F.col(removal_col))).drop(
        removal_col
    )


def _split_words(text: Column) -> Column:
    return E.split_words(text, f"[{_SEPARATORS}]+")


def _case_insensitive_hashes(words: Column) -> Column:
    """Hash each word ignoring all case, which is far cheaper than case-folding only A-Z."""
    return F.transform(words, lambda word: F.xxhash64(F.upper(word)))


def _normalise_phrase(words: Column) -> Column:
    """Return the normalised text of a window, for exact comparison."""
    return F.translate(
        F.array_join(words, " "), string.ascii_uppercase, string.ascii_lowercase
    )


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the ``hit_words`` and ``item_ids`` of each contaminated document."""
    if window < 1:
        raise ValueError("window must be at least 1")
    with corpus.workspace(docs.sparkSession) as store:
        benchmark_windows = store(_benchmark_windows(benchmark, window), "windows")
        widths = benchmark_windows.agg(F.collect_set("width")).first()[0]

        # Verify inside the aggregate so a window's words are only extracted after a hash match.
        is_exact_match = _normalise_phrase(F.col("words")) == F.col("phrase")
        hit_struct = F.struct(
            F.col("start"), (F.col("start") + F.col("width")).alias("end"), "item_ids"
        )
        hits = (
            _document_windows(docs, sorted(widths) or [window])
            .join(broadcast_if_small(benchmark_windows, max_broadcast_bytes), "digest")
            .groupBy("key")
            .agg(F.collect_set(F.when(is_exact_match, hit_struct)).alias("hits"))
            .filter(F.size("hits") > 0)
        )
        hit_positions = F.flatten(
            F.transform("hits", lambda hit: E.index_range(hit.end, hit.start))
        )
        item_ids = F.sort_array(F.array_distinct(F.flatten("hits.item_ids")))
        spans = E.consecutive_spans(F.array_distinct(hit_positions))
        matches = hits.select(
            "key", spans.alias("hit_words"), item_ids.alias("item_ids")
        )
        return broadcast_if_small(materialize(matches, "contamination"))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the ``digest``, ``phrase``, ``width`` and ``item_ids`` of each distinct window."""

    def build_windows(words: Column) -> Column:
        width = F.least(F.size(words), F.lit(window))
        starts = E.index_range(F.size(words) - F.greatest(width, F.lit(1)) + 1)
        return F.transform(
            starts,
            lambda start: E.elements_at(words, E.index_range(start + width, start)),
        )

    words = F.col("words")
    exploded_windows = F.explode(
        E.let(_split_words(F.col("text")), build_windows)
    ).alias("words")
    return (
        benchmark.select("item_id", exploded_windows)
        .select(
            "item_id",
            F.xxhash64(_case_insensitive_hashes(words)).alias("digest"),
            _normalise_phrase(words).alias("phrase"),
            F.size(words).alias("width"),
        )
        .groupBy("digest", "phrase", "width")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _document_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return the ``start``, ``digest`` and ``words`` of every window of the given widths.

    Texts are first split into overlapping blocks to avoid copying the full text into each row.
    """

    def split_into_blocks(words: Column) -> Column:
        def build_block(offset: Column) -> Column:
            end = F.least(offset + _BLOCK_WORDS + max(widths) - 1, F.size(words))
            block_words = E.elements_at(words, E.index_range(end, offset))
            return F.struct(offset.alias("offset"), block_words.alias("block"))

        return F.transform(E.index_range(F.size(words), step=_BLOCK_WORDS), build_block)

    start_in_block = F.col("at")
    digests = F.array(
        *[E.window_digest(F.col("hashes"), start_in_block, width) for width in widths]
    )
    return (
        docs.select(corpus.document_key(), "text")
        .select("key", F.inline(E.let(_split_words(F.col("text")), split_into_blocks)))
        .withColumn("hashes", _case_insensitive_hashes(F.col("block")))
        .withColumn(
            "at",
            F.explode(E.index_range(F.least(F.size("block"), F.lit(_BLOCK_WORDS)))),
        )
        .select("*", F.posexplode(digests).alias("choice", "digest"))
        .select(
            "key",
            "digest",
            (F.col("offset") + start_in_block).alias("start"),
            F.slice("block", start_in_block + 1, F.lit(widths)[F.col("choice")]).alias(
                "words"
            ),
        )
    )
