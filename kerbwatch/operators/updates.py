"""Upsert ticket updates: decisions, closures, corrections and late-arriving records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch import schemas

_RECORD_COLUMNS = [name for name in schemas.RAW_VIOLATIONS.names if name != "id"]

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"
VERSIONED_COLUMNS = schemas.VERSIONED_VIOLATIONS.names


def latest_version_aggregate(*columns: str) -> Column:
    """Aggregate to a struct of a ticket's latest version, by ``exported_at`` then ``update_id``."""
    return F.max(F.struct("exported_at", "update_id", *columns))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each ticket, dropping updates with a null id."""
    required_columns = ("update_id", "exported_at", "id", *schemas.REQUIRED_COLUMNS)
    valid_updates = schemas.conform_to_schema(
        updates, schemas.VIOLATION_UPDATES, required_columns
    ).dropna(subset="id")
    latest_updates = valid_updates.groupBy("id").agg(
        latest_version_aggregate(*_RECORD_COLUMNS).alias("winner")
    )
    return latest_updates.select("id", "winner.*")


def to_versioned(raw_df: DataFrame) -> DataFrame:
    """Convert raw tickets to the versioned schema of the merge target."""
    version_defaults = {
        "update_id": F.lit(None).cast("long"),
        "merge_action": F.lit(KEPT),
        "exported_at": F.lit(None).cast("timestamp"),
    }
    return (
        schemas.conform_violations(raw_df)
        .withColumns(version_defaults)
        .select(VERSIONED_COLUMNS)
    )


def get_pending_changes(target_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the updates that have a new id or are newer than the version in the target table.

    Duplicate and stale updates are dropped, so merging is idempotent and order-independent.
    """
    # Group by a struct: grouping by the bare id would force a skewed id into a single join task.
    current_versions = (
        target_df.join(latest_updates, "id", "left_semi")
        .groupBy(F.struct("id").alias("key"))
        .agg(
            latest_version_aggregate().alias("held"),
            F.max("merge_action").alias("earlier_action"),
        )
        .select("key.id", "held", "earlier_action")
    )
    is_newer = F.col("held").isNull() | (
        F.struct("exported_at", "update_id") > F.col("held")
    )
    action = F.when(F.col("earlier_action").isin(KEPT, UPDATED), UPDATED).otherwise(
        INSERTED
    )
    changes = latest_updates.join(current_versions, "id", "left").filter(is_newer)
    return changes.withColumn("merge_action", action).select(VERSIONED_COLUMNS)


def apply_updates(raw_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the latest updates into the raw tickets, replacing all rows with a matching id."""
    return _union_with_updates(
        raw_df.join(latest_updates, "id", "left_anti"), latest_updates
    )


def get_affected_rows(raw_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Return the latest updates together with the raw rows they replace."""
    return _union_with_updates(
        raw_df.join(latest_updates, "id", "left_semi"), latest_updates
    )


def _union_with_updates(raw_df: DataFrame, latest_updates: DataFrame) -> DataFrame:
    columns = schemas.RAW_VIOLATIONS.names
    return (
        schemas.conform_violations(raw_df)
        .select(columns)
        .union(latest_updates.select(columns))
    )
