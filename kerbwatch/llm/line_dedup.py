"""Deduplicate runs of lines across the corpus by winnowing over line hashes.

The minimum hash in each window of lines is a fingerprint, so two texts that share a full window
are guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Positions are joined on their fingerprints, and each match is extended in both directions.

Extending matches pairwise would be quadratic in the occurrences of a common line, and comparing
only with the first occurrence would miss runs. Instead, every full window around a match is
hashed and windows are grouped by hash. Overlapping duplicate windows merge into complete runs.

A line can be a whole paragraph, so a window with fewer lines also qualifies if it has enough words.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import corpus
from kerbwatch.llm import expressions as E
from kerbwatch.partitioning import broadcast_if_small
from kerbwatch.sources.scratch import Materializer, materialize

MIN_LINES = 3
MIN_WORDS = 25


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, keeping the first occurrence in the corpus.

    A run is removed if it has at least ``min_lines`` lines or at least ``min_words`` words.

    Lines are trimmed before comparison. Blank lines neither count towards a run nor break it, and
    are removed only inside one. Adds ``removed_lines``, the spans of line numbers in the original
    text, and ``n_removed_lines``. Runs no Python on the executors.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Null ids sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text count as
    one document and are not deduplicated against each other. Other columns are preserved unless
    they share a name with an output column.
    """

    def build_result_columns(finding: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(finding.numbers),
            "removed_lines": F.coalesce(
                E.consecutive_spans(finding.numbers), F.array().cast(E.SPANS_TYPE)
            ),
            "n_removed_lines": F.coalesce(F.array_size(finding.numbers), F.lit(0)).cast(
                "long"
            ),
        }

    return corpus.join_findings(
        docs, _find_duplicate_lines(docs, min_lines, min_words), build_result_columns
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Deduplicate as :func:`remove_repeated_lines` does, and drop rows that lose all their words.

    Adds no columns and modifies only ``text``.
    """
    unchanged_col = corpus.unused_column_name(docs, "whole")
    deduplicated = corpus.join_findings(
        docs,
        _find_duplicate_lines(docs, min_lines, min_words),
        lambda finding: {
            "text": _remove_lines(finding.numbers),
            unchanged_col: finding.isNull(),
        },
    )
    return deduplicated.filter(F.col(unchanged_col) | E.has_word(F.col("text"))).drop(
        unchanged_col
    )


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return the line ``numbers`` to remove for each document that has duplicate lines."""
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be at least 1")

    with corpus.workspace(docs.sparkSession) as store:
        hashed = store(_hash_lines(docs, min_words), "lines")
        matches = _matched_positions(_fingerprints(hashed, min_lines, min_words), store)
        windows = store(
            _expand_matches_to_windows(
                hashed.join(matches, "key"), min_lines, min_words
            ),
            "windows",
        )
        duplicates = corpus.find_duplicate_occurrences(windows, store)
        per_document = duplicates.groupBy("key").agg(
            F.collect_set("lines").alias("windows")
        )
        line_numbers = F.flatten(
            F.transform("windows", lambda x: E.index_range(x.end, x.start))
        )
        findings = per_document.select(
            "key", F.array_distinct(line_numbers).alias("numbers")
        )
        return broadcast_if_small(materialize(findings, "repeated-lines"))


def _hash_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the line numbers, hashes and word counts of each document's non-blank lines.

    Word counts are capped at ``min_words``, which is enough for any window to qualify.
    """

    def build_line_struct(line: Column, index: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r\v\f"))
        n_words = F.size(F.split(trimmed, E.WHITE_SPACE, min_words)).alias("words")
        line_struct = F.struct(
            index.alias("numbers"), F.xxhash64(trimmed).alias("hashes"), n_words
        )
        return F.when(E.has_word(line), line_struct)

    lines = F.array_compact(
        F.transform(F.split("text", "\n"), build_line_struct)
    ).alias("lines")
    return docs.select(corpus.document_rank(), corpus.document_key(), lines).select(
        "rank", "key", "lines.numbers", "lines.hashes", "lines.words"
    )


def _map_windows(
    get_starts: Callable[[int], Column],
    map_fn: Callable[[Column, int], Column],
    min_lines: int,
    min_words: int,
) -> Column:
    """Apply ``map_fn`` to each window from ``get_starts`` that has enough lines or words."""

    def map_for_width(width: int) -> Column:
        def has_min_words(start: Column) -> Column:
            return (
                sum(F.col("words")[start + offset] for offset in range(width))
                >= min_words
            )

        valid_starts = (
            get_starts(width)
            if width == min_lines
            else F.filter(get_starts(width), has_min_words)
        )
        return F.transform(valid_starts, lambda start: map_fn(start, width))

    return F.concat(*map(map_for_width, range(1, min_lines + 1)))


def _fingerprints(hashed: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each window's minimum hash and its ``position``, taking the first on ties."""
    hashes = F.col("hashes")

    def get_starts(width: int) -> Column:
        return E.index_range(F.size(hashes) - width + 1)

    def find_min_position(start: Column, width: int) -> Column:
        window = F.array(*[hashes[start + offset] for offset in range(width)])
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    positions = F.array_distinct(
        _map_windows(get_starts, find_min_position, min_lines, min_words)
    )
    fingerprints = F.transform(
        positions,
        lambda pos: F.struct(pos.alias("position"), hashes[pos].alias("fingerprint")),
    )
    return hashed.select("key", F.inline(fingerprints))


def _matched_positions(fingerprints: DataFrame, store: Materializer) -> DataFrame:
    """Return, per document, the positions whose fingerprint occurs more than once in the corpus."""
    shared = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    matched = fingerprints.join(store(shared, "shared-fingerprints"), "fingerprint")
    return matched.groupBy("key").agg(F.collect_set("position").alias("matches"))


def _expand_matches_to_windows(
    matched: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return the ``position``, ``digest`` and ``lines`` span of each full window around a match."""
    hashes = F.col("hashes")
    line_numbers = F.col("numbers")

    def get_starts(width: int) -> Column:
        def get_covering_starts(match: Column) -> Column:
            min_start = F.greatest(match - width + 1, F.lit(0))
            return E.index_range(F.least(match, F.size(hashes) - width) + 1, min_start)

        return F.array_distinct(F.flatten(F.transform("matches", get_covering_starts)))

    def build_window_struct(start: Column, width: int) -> Column:
        return F.struct(
            start.alias("position"),
            E.window_digest(hashes, start, width).alias("digest"),
            E.span(line_numbers[start], line_numbers[start + width - 1] + 1).alias(
                "lines"
            ),
        )

    windows = _map_windows(get_starts, build_window_struct, min_lines, min_words)
    return matched.select("rank", "key", F.inline(windows))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(E.index_range(F.size(lines)), line_numbers)
        return F.array_join(E.elements_at(lines, remaining_indices), "\n")

    deduplicated = E.let(F.split("text", "\n"), join_remaining_lines)
    return F.when(line_numbers.isNull(), F.col("text")).otherwise(deduplicated)
