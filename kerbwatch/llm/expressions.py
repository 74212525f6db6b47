"""Column expressions over the words, lines and spans of a text.

Positions are zero-based, and spans are half-open intervals ``[start, end)``.
"""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\s+"
NON_ALPHANUMERIC = r"[^\p{L}\p{M}\p{N}]+"
SPANS_TYPE = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; in a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), body)[0]


def make_lookup(
    mapping: Mapping[str, object], value_type: str
) -> Callable[[Column], Column]:
    """Build a column function that looks up a string key in a small mapping, or returns null.

    Spark map lookups are linear scans, so the entries are bucketed into tiny maps by CRC32.
    """
    buckets = [{} for _ in range(len(mapping) + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    lookup_table = F.from_json(
        F.lit(json.dumps(buckets)), f"array<map<string,{value_type}>>"
    )
    return lambda key: lookup_table[
        (F.crc32(key.cast("binary")) % len(buckets)).cast("int")
    ][key]


def split_words(text: Column, separator: str = WHITE_SPACE) -> Column:
    """Split text on a regex and drop empty tokens. Null input gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separator), "")


def has_word(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character."""
    return text.rlike(r"\S")


def index_range(end: Column, start: Column | int = 0, step: int = 1) -> Column:
    """Return ``range(start, end, step)`` as an array column."""
    indices = F.sequence(F.lit(start), end - 1, F.lit(step))
    return F.when(end > start, indices).otherwise(F.array().cast("array<int>"))


def elements_at(array: Column, indices: Column) -> Column:
    """Select elements by index. Avoids ``slice``, which copies the whole array inside a lambda."""
    return F.transform(indices, lambda i: array[i])


def value_counts(values: Column) -> Column:
    """Return each distinct ``value`` of a null-free array, sorted, with its count as ``times``."""

    def run_length_encode(sorted_values: Column) -> Column:
        def is_run_boundary(i: Column) -> Column:
            return ~F.get(sorted_values, i - 1).eqNullSafe(F.get(sorted_values, i))

        def build_runs(boundaries: Column) -> Column:
            def build_run(i: Column) -> Column:
                run_length = boundaries[i + 1] - boundaries[i]
                return F.struct(
                    sorted_values[boundaries[i]].alias("value"),
                    run_length.alias("times"),
                )

            return F.transform(index_range(F.size(boundaries) - 1), build_run)

        return let(
            F.filter(index_range(F.size(sorted_values) + 1), is_run_boundary),
            build_runs,
        )

    return let(F.sort_array(values), run_length_encode)


def window_digest(hashes: Column, start: Column, width: int) -> Column:
    """Combine ``width`` hashes from ``start`` into one, truncating at the end of the array."""
    return F.xxhash64(*[F.get(hashes, start + offset) for offset in range(width)])


def window_digests(hashes: Column, width: int) -> Column:
    """Return the :func:`window_digest` of each complete window."""
    starts = index_range(F.size(hashes) - width + 1)
    return F.transform(starts, lambda start: window_digest(hashes, start, width))


def covered_positions(starts: Column, width: int) -> Column:
    """Return the distinct positions covered by the windows that begin at ``starts``."""
    windows = F.transform(
        starts, lambda start: F.array(*[start + offset for offset in range(width)])
    )
    return F.array_distinct(F.flatten(windows))


def span(start: Column, end: Column) -> Column:
    """Build a span struct with ``start`` and ``end`` fields."""
    return F.struct(start.alias("start"), end.alias("end"))


def total_length(spans: Column) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )


def consecutive_spans(positions: Column) -> Column:
    """Merge distinct positions into sorted spans of consecutive values."""

    def build_spans(sorted_positions: Column) -> Column:
        run_starts = F.filter(
            sorted_positions,
            lambda value, i: ~F.get(sorted_positions, i - 1).eqNullSafe(value - 1),
        )
        run_ends = F.filter(
            sorted_positions,
            lambda value, i: ~F.get(sorted_positions, i + 1).eqNullSafe(value + 1),
        )
        return F.zip_with(
            run_starts, run_ends, lambda first, last: span(first, last + 1)
        )

    return let(F.sort_array(positions), build_spans)


def remove_spans(tokens: Column, spans: Column) -> Column:
    """Concatenate a text's tokens, omitting the given sorted spans of token indices.

    :return: a struct of the remaining ``text`` and the ``removed`` spans, as character offsets
        into the original text.
    """

    def build_segments(segmentation: Column) -> Column:
        def build_segment(i: Column) -> Column:
            token_indices = index_range(
                segmentation.edges[i + 1], segmentation.edges[i]
            )
            return F.array_join(elements_at(segmentation.pieces, token_indices), "")

        return F.transform(index_range(F.size(segmentation.edges) - 1), build_segment)

    def add_boundaries(all_tokens: Column) -> Column:
        span_boundaries = F.flatten(
            F.transform(spans, lambda s: F.array(s.start, s.end))
        )
        boundaries = F.concat(
            F.array(F.lit(0)), span_boundaries, F.array(F.size(all_tokens))
        )
        return F.struct(all_tokens.alias("pieces"), boundaries.alias("edges"))

    def remove_odd_segments(segments: Column) -> Column:
        def append_offset(offsets: Column, segment: Column) -> Column:
            return F.array_append(
                offsets, F.element_at(offsets, -1) + F.length(segment)
            )

        def build_removed_spans(offsets: Column) -> Column:
            odd_indices = index_range(F.size(segments), 1, step=2)
            return F.transform(odd_indices, lambda i: span(offsets[i], offsets[i + 1]))

        remaining_text = F.array_join(F.filter(segments, lambda _, i: i % 2 == 0), "")
        removed_spans = F.aggregate(
            segments, F.array(F.lit(0)), append_offset, build_removed_spans
        )
        return F.struct(remaining_text.alias("text"), removed_spans.alias("removed"))

    return let(let(let(tokens, add_boundaries), build_segments), remove_odd_segments)


def span_removal_columns(removal: Column) -> dict[str, Column]:
    """Expand a :func:`remove_spans` result into ``text``, ``removed`` and ``n_removed_chars``.

    A null result leaves the text unchanged.
    """
    removed_spans = F.coalesce(removal.removed, F.array().cast(SPANS_TYPE))
    return {
        "text": F.coalesce(removal.text, "text"),
        "removed": removed_spans,
        "n_removed_chars": total_length(removed_spans),
    }
