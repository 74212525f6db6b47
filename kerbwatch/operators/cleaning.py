"""Transform raw tickets into the clean table used by all downstream analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.functions import labels, times
from kerbwatch.functions.geo import has_valid_coordinates
from kerbwatch.functions.numeric import nan_to_null

APPROVED = "approved"

# Sentinel junction name for tickets that were not issued at a junction.
UNNAMED = "No Junction"

_KNOWN_COLUMNS = {*schemas.RAW_VIOLATIONS.names, *schemas.CLEAN_VIOLATIONS.names}


def is_approved() -> Column:
    """Return whether a ticket's status is exactly ``approved``. The result is never null."""
    return F.col("validation_status").eqNullSafe(APPROVED)


def filter_approved(raw_df: DataFrame) -> DataFrame:
    """Validate the raw schema and return the approved tickets."""
    return schemas.conform_violations(raw_df).filter(
        F.col("validation_status") == APPROVED
    )


def filter_named_junctions(tickets: DataFrame) -> DataFrame:
    """Return tickets with valid coordinates and a named junction."""
    return tickets.filter(has_valid_coordinates() & (F.col("junction_name") != UNNAMED))


def filter_unnamed_locations(tickets: DataFrame) -> DataFrame:
    """Return tickets with valid coordinates that were not issued at a junction.

    A null junction name counts as neither named nor unnamed.
    """
    return tickets.filter(has_valid_coordinates() & (F.col("junction_name") == UNNAMED))


def clean_violations(
    raw_df: DataFrame, time_zone: str = times.UTC, closed_column: str = "closed_date"
) -> DataFrame:
    """Filter to approved tickets and derive timestamps, calendar parts, lag, labels and severity.

    This is one filter and one projection, so it needs no shuffle and supports streaming input.
    Duplicates are kept, unparseable timestamps become null, and extra columns pass through.

    :param time_zone: the time zone used to derive hours and dates.
    :param closed_column: the raw column that holds the enforcement action timestamp.
    """
    created_at = F.col("created_datetime")
    actioned_at = F.col("action_taken_timestamp")
    violation_list = F.col("violation_list")
    parsed_df = filter_approved(raw_df).withColumns(
        {
            **{
                n: nan_to_null(F.col(n))
                for n in ("latitude", "longitude", "center_count")
            },
            "created_datetime": times.parse_timestamp(created_at),
            "action_taken_timestamp": times.parse_timestamp(F.col(closed_column)),
            "violation_list": labels.parse_labels(F.col("violation_type")),
        }
    )
    derived_df = parsed_df.withColumns(
        {
            "enforcement_lag_hours": times.hours_between(created_at, actioned_at),
            "unactioned_violation": actioned_at.isNull(),
            **times.calendar_parts(created_at, time_zone),
            "primary_violation": labels.primary_label(violation_list),
            "violation_count_multi": F.size(violation_list),
            "violation_severity_score": labels.severity_score(violation_list),
        }
    )
    extra_cols = [f"`{name}`" for name in raw_df.columns if name not in _KNOWN_COLUMNS]
    return derived_df.select(*schemas.CLEAN_VIOLATIONS.names, *extra_cols)
