"""Finding the raw rows that later stages would silently drop, default or count twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch import schemas
from kerbwatch.functions.geo import has_valid_coordinates
from kerbwatch.functions.labels import parse_labels
from kerbwatch.functions.times import parse_timestamp
from kerbwatch.operators.cleaning import is_approved
from kerbwatch.operators.ranking import global_aggregate
from kerbwatch.sources.scratch import materialize


def _build_failure_conditions() -> dict[str, Column]:
    """Each rule with the condition under which a row breaks it."""
    created = F.col("_created")
    closed = F.col("_closed")
    return {
        "id_missing": F.col("id").isNull(),
        "id_repeated": F.col("_copies").isNotNull(),
        "not_approved": ~is_approved(),
        "not_located": ~has_valid_coordinates().eqNullSafe(True),
        "created_unreadable": created.isNull(),
        "closed_unreadable": F.col("closed_date").isNotNull() & closed.isNull(),
        "closed_before_created": closed < created,
        "no_labels": F.size(parse_labels(F.col("violation_type"))) == 0,
        "junction_missing": F.col("junction_name").isNull(),
        "station_missing": F.col("police_station").isNull(),
    }


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that break any rule, unchanged, with the list of their ``broken_rules``."""
    tickets = schemas.conform_violations(raw)
    copies = (
        tickets.dropna(subset="id").groupBy("id").agg(F.count("*").alias("_copies"))
    )
    # Stored, this side can be broadcast if it is small, and a hot id can be split if it is not.
    repeated = materialize(copies.filter(F.col("_copies") > 1), "repeated-ids")
    parsed = tickets.join(repeated, "id", "left").withColumns(
        {
            "_created": parse_timestamp(F.col("created_datetime")),
            "_closed": parse_timestamp(F.col("closed_date")),
        }
    )
    broken = F.array_compact(
        F.array(
            *[
                F.when(broke, rule)
                for rule, broke in _build_failure_conditions().items()
            ]
        )
    )
    checked = parsed.withColumn("broken_rules", broken).drop(
        "_copies", "_created", "_closed"
    )
    # A filter would be pushed below the rules and have them evaluated twice; a generator is not.
    if_any = F.when(F.size("broken_rules") > 0, F.array("broken_rules"))
    return checked.withColumn("broken_rules", F.explode(if_any))


def count_failures_by_rule(failing: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per rule, broken or not, with its ``failed_rows`` out of ``total_rows``."""
    counts = failing.agg(
        *[
            F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
            for rule in _build_failure_conditions()
        ]
    )
    per_rule = counts.unpivot([], counts.columns, "rule", "failed_rows")
    return per_rule.withColumn("total_rows", global_aggregate(raw, F.count("*")))
