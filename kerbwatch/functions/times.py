"""Timestamp parsing and calendar features for parking enforcement."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbwatch.functions.numeric import round_half_even

UTC = "UTC"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Morning and evening rush hours, night shift hours, and weekend day indices (Monday = 0).
PEAK_HOURS = (8, 9, 10, 17, 18, 19, 20)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
WEEKEND_DAYS = (5, 6)

_SECONDS_PER_DAY = 86_400
_DATE_AND_TIME = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::\d\d)?)"


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional ``T``, fraction and offset; null if invalid.

    Timestamps without an offset are treated as UTC. The format is validated first because a plain
    cast would also accept just a year or a time of day.
    """
    with_offset = F.when(text.rlike(rf"{_DATE_AND_TIME}{_OFFSET}\z"), text).when(
        text.rlike(rf"{_DATE_AND_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def hours_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9


def _local_epoch_seconds(timestamp: Column, zone: str) -> Column:
    """Return epoch seconds shifted to local time in ``zone``, ignoring the session time zone."""
    return F.unix_seconds(
        timestamp if zone == UTC else F.from_utc_timestamp(timestamp, zone)
    )


def local_date(timestamp: Column, zone: str = UTC) -> Column:
    """Return a timestamp's date in a named time zone or at a fixed offset such as ``+05:30``."""
    days = F.floor(_local_epoch_seconds(timestamp, zone) / _SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_hour(timestamp: Column, zone: str = UTC) -> Column:
    """Return a timestamp's hour of day (0-23) in a named time zone or at a fixed offset."""
    return (
        F.pmod(_local_epoch_seconds(timestamp, zone), F.lit(_SECONDS_PER_DAY)) / 3600
    ).cast("int")


def day_name(date: Column) -> Column:
    """Return the full English weekday name of a date."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(date))


def calendar_parts(timestamp: Column, zone: str = UTC) -> dict[str, Column]:
    """Derive the clean table's calendar columns. A null timestamp gives nulls, but ``week`` 0."""
    date = local_date(timestamp, zone)
    return {
        "hour": local_hour(timestamp, zone),
        "day_of_week": day_name(date),
        "day_num": F.weekday(date),
        "week": F.coalesce(F.weekofyear(date), F.lit(0)),
        "month": F.month(date),
        "date": date,
    }


def is_peak(hour: Column) -> Column:
    """Check whether an hour of day is a morning or evening rush hour."""
    return hour.isin(*PEAK_HOURS)


def cyclical_encoding(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a cyclic value as sine and cosine, so that hour 23 is adjacent to hour 0."""
    angle = value * (2 * math.pi) / period
    return round_half_even(F.sin(angle), 4), round_half_even(F.cos(angle), 4)
