"""Rounding, binning, weighting and other numeric helpers used in scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int) -> Column:
    """Round a double half to even by scaling it by ``10 ** places``.

    Spark's ``round`` and ``bround`` use a double's decimal representation and break some ties
    differently. Adding 0.0 normalises negative zero.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale + 0.0


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def fraction_of_max(value: Column, max_value: Column) -> Column:
    """Return ``value / max_value``, or 0 if either is null or ``max_value`` is not positive."""
    return F.coalesce(F.when(max_value > 0, value / max_value), F.lit(0.0))


def percent_of_max(value: Column, max_value: Column) -> Column:
    """Return :func:`fraction_of_max` as a percentage, rounded to one decimal place."""
    return round_half_even(fraction_of_max(value, max_value) * 100, 1)


def band(value: Column, edges: Sequence[float], labels: Sequence[str | int]) -> Column:
    """Return the label of the value's bin ``(edges[i], edges[i + 1]]``, or null if out of range."""
    label = F.when(value <= edges[0], F.lit(None))
    for upper, name in zip(edges[1:], labels, strict=True):
        label = label.when(value <= upper, name)
    return label


def category_weight(
    category: Column, weights: Mapping[str, float], default: Column | float
) -> Column:
    """Look up a category's weight by exact match; return ``default`` if unmatched or null."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(w) for w in weights.values()])
    )
    return F.coalesce(F.try_element_at(weight_map, category), F.lit(default))


def required_officers(
    load: Column, per_officer: float, most: int, min_officers: int = 0
) -> Column:
    """Return the number of officers needed for a load, rounded up and clamped to the limits."""
    return clamp(F.ceil(load / per_officer), min_officers, most).cast("int")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(value), value)


def sample_std(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from a count, sum and sum of squares; 0 if count < 2.

    Integer sums are exact, so unlike ``stddev`` the result does not depend on row order.
    """
    n = count.cast("double")
    total = total.cast("double")
    numerator = F.greatest(n * sum_squares - total * total, F.lit(0.0))
    return F.when(n > 1, F.sqrt(numerator / (n * (n - 1)))).otherwise(0.0)


def split_for_stable_sum(value: Column) -> tuple[Column, Column]:
    """Split a double into high and low parts that can each be summed with minimal precision loss.

    The last digits of a naive sum depend on row order, which is enough to change a rounded mean
    between runs. Summing the parts separately and adding the two totals avoids this.
    """
    high = F.rint(value * 1024.0) / 1024.0
    return high, value - high


def to_tenths(weight: Column) -> Column:
    """Convert a weight with one decimal place to integer tenths so that sums are exact."""
    return F.rint(weight * 10).cast("long")


def mean_of_tenths(total: Column, count: Column) -> Column:
    """Compute the mean weight from a :func:`to_tenths` sum, rounded exactly to two decimals."""
    return F.rint(total * 10 / count) / 100
