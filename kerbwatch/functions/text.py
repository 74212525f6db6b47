"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import round_half_even

# Every Unicode white-space character; the last of them is U+3000.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove outer white space of every kind, where ``trim`` removes only blanks."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def format_decimal(value: Column, places: int) -> Column:
    """Write a number with a fixed count of decimals, rounding half to even."""
    return round_half_even(value, places).cast(f"decimal(24, {places})").cast("string")
