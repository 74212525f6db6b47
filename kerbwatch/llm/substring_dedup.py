"""Corpus-wide passage deduplication by hashing paragraphs, lines, sentences or clauses.

Texts are split into units. Each unit is normalised and hashed, and the digests are grouped across
the corpus. The first occurrence of a unit is always kept; later occurrences are removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import corpus
from kerbwatch.llm import expressions as E
from kerbwatch.partitioning import broadcast_if_small
from kerbwatch.sources.scratch import materialize


def _line_segment_pattern(delimiters: str) -> str:
    """Build a regex that splits lines after delimiters, except after fragments under 20 characters.

    This keeps list items or a run of abbreviations together in one distinctive unit.
    """
    return rf"(?:[^{delimiters}\n]{{0,19}}+[{delimiters}]++ *+)*+[^{delimiters}\n]*+[{delimiters}\s]*+"


# Each pattern's matches cover the entire text; a unit includes its trailing whitespace.
UNIT_PATTERNS = {
    "paragraph": r"(?s).+?(?:\n\s*\n|\z)",
    "line": r"[^\n]*+\n*+",
    "sentence": _line_segment_pattern(".!?"),
    "clause": _line_segment_pattern(".!?,;:"),
}


def remove_repeated_passages(
    docs: DataFrame, unit: str = "clause", min_words: int = 25
) -> DataFrame:
    """Remove units from each ``text`` that already occurred in it or in an earlier document.

    Units are compared by their lower-cased words, ignoring whitespace and punctuation. Adds
    ``removed`` (spans as character offsets into the original text) and ``n_removed_chars``.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Null ids sort
    last, and ties on id are broken by a hash of the text. Rows with the same id and text count as
    one document and are not deduplicated against each other. Other columns are preserved unless
    their names collide with an output column.

    :param unit: ``paragraph``, ``line``, ``sentence`` or ``clause``. Only the last two detect a
        passage that was pasted into the middle of a line.
    :param min_words: minimum word count for a run of consecutive duplicate units to be removed.
        The default is half of 50, since a 50-word passage may share its first and last unit with
        the surrounding text. Set to 1 to remove every duplicate unit that contains a word.
    """
    if unit not in UNIT_PATTERNS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_PATTERNS)}")
    units = F.regexp_extract_all("text", F.lit(UNIT_PATTERNS[unit]), 0)

    with corpus.workspace(docs.sparkSession) as store:
        duplicates = corpus.find_duplicate_occurrences(
            store(_explode_units(docs, units), "units"), store
        )
        per_document = duplicates.groupBy("key").agg(
            F.sort_array(F.collect_set(F.struct("position", "words"))).alias("repeats")
        )
        passages = per_document.select(
            "key",
            _repeated_passage_spans(F.col("repeats"), min_words).alias("passages"),
        )
        passages = passages.filter(F.size("passages") > 0)
        findings = broadcast_if_small(materialize(passages, "repeated-passages"))

    temp_col = corpus.unused_column_name(docs, "cut")
    annotated = corpus.join_findings(
        docs,
        findings,
        lambda finding: {
            temp_col: F.when(
                finding.isNotNull(), E.remove_spans(units, finding.passages)
            )
        },
    )
    return annotated.withColumns(E.span_removal_columns(F.col(temp_col))).drop(temp_col)


def _explode_units(docs: DataFrame, units: Column) -> DataFrame:
    """Return one row per unit with its location, word ``digest`` and word count (``words``)."""
    location_cols = ["rank", "key", "position"]
    exploded_units = F.posexplode(units).alias("position", "unit")
    return (
        docs.select(corpus.document_rank(), corpus.document_key(), "text")
        .select("rank", "key", exploded_units)
        .filter(F.col("unit") != "")
        .select(
            *location_cols,
            E.split_words(F.lower("unit"), E.NON_ALPHANUMERIC).alias("words"),
        )
        .select(
            *location_cols,
            F.xxhash64("words").alias("digest"),
            F.size("words").alias("words"),
        )
    )


def _repeated_passage_spans(duplicates: Column, min_words: int) -> Column:
    """Merge sorted duplicate units into contiguous spans, dropping those under ``min_words``."""
    run_boundaries = F.filter(
        E.index_range(F.size(duplicates) + 1),
        lambda i: ~(F.get(duplicates, i - 1).position + 1).eqNullSafe(
            F.get(duplicates, i).position
        ),
    )

    def build_spans(boundaries: Column) -> Column:
        def count_words(run: Column) -> Column:
            indices = E.index_range(boundaries[run + 1], boundaries[run])
            return F.aggregate(
                indices, F.lit(0), lambda acc, i: acc + duplicates[i].words
            )

        def to_span(run: Column) -> Column:
            return E.span(
                duplicates[boundaries[run]].position,
                duplicates[boundaries[run + 1] - 1].position + 1,
            )

        long_runs = F.filter(
            E.index_range(F.size(boundaries) - 1),
            lambda run: count_words(run) >= min_words,
        )
        return F.transform(long_runs, to_span)

    return E.let(run_boundaries, build_spans)
