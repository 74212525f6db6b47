"""Parsing and severity scoring of a ticket's offence labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import category_weight
from kerbwatch.functions.text import strip

UNKNOWN_LABEL = "UNKNOWN"

# Weights reflect how much each offence obstructs traffic. Unlisted offences use the default.
LABEL_SEVERITY = {
    "PARKING NEAR ROAD CROSSING": 2.0,
    "PARKING AT CORNER": 1.8,
    "FOOTPATH PARKING": 1.5,
    "DOUBLE PARKING": 1.5,
    "WRONG PARKING": 1.2,
    "NO PARKING": 1.0,
}
DEFAULT_LABEL_SEVERITY = 1.0

_SPACE = r"[ \t\r\n]*+"
_ITEM = rf"""{_SPACE}(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|-?\d++){_SPACE}"""
_SINGLE_PLAIN_LABEL = r'^\["[^"\\\x00-\x1f]*+"\]\z'
_LIST = rf"^{_SPACE}\[{_ITEM}(?:,{_ITEM})*+\]{_SPACE}\z"
_SINGLE_ITEM = rf"^{_ITEM}\z"


def parse_labels(text: Column) -> Column:
    """Parse a bracketed list of quoted labels or numeric codes; invalid input gives an empty array.

    A single label or code without brackets is treated as a one-element list. Most tickets have one
    label with no escapes, so a substring fast path extracts it at a third of the JSON parsing cost.
    """
    as_json = F.when(text.rlike(_LIST), text).when(
        text.rlike(_SINGLE_ITEM), F.concat(F.lit("["), text, F.lit("]"))
    )
    return F.coalesce(
        F.when(
            text.rlike(_SINGLE_PLAIN_LABEL),
            F.array(F.substring(text, 3, F.length(text) - 4)),
        ),
        F.from_json(as_json, "array<string>"),
        F.array().cast("array<string>"),
    )


def primary_label(labels: Column) -> Column:
    """Return the first label unchanged, or ``UNKNOWN`` if there is none."""
    return F.coalesce(F.get(labels, 0), F.lit(UNKNOWN_LABEL))


def canonical_label(label: Column) -> Column:
    """Normalise a label for comparison by trimming whitespace and converting to upper case."""
    return F.upper(strip(label))


def severity_score(
    labels: Column, weights: Mapping[str, float] = LABEL_SEVERITY
) -> Column:
    """Sum the weights of a ticket's labels; a ticket with no labels gets the default weight."""

    def label_weight(label: Column) -> Column:
        fallback_weight = category_weight(
            canonical_label(label), weights, DEFAULT_LABEL_SEVERITY
        )
        # Most labels match exactly, so try that first to avoid the expensive case conversion.
        return category_weight(label, weights, fallback_weight)

    total_weight = F.aggregate(
        labels, F.lit(0.0), lambda acc, label: acc + label_weight(label)
    )
    return F.when(F.size(labels) > 1, total_weight).otherwise(
        label_weight(F.get(labels, 0))
    )
