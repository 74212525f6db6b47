"""Tests for the physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from kerbwatch.operators import hotspots, updates, validation
from kerbwatch.plans import upkeep
from kerbwatch.queries import common, reports
from kerbwatch.sources.scratch import materialize


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def as_on_a_cluster(spark_conf):
    """Disable auto-broadcast and lower the AQE thresholds so small tables join like large ones."""
    spark_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    """Return the input tickets, skewed so that a third share one id and one unnamed location."""
    is_hot_key = F.xxhash64("id") % 3 == 0
    hot_values = {
        "id": "HOT",
        "junction_name": "No Junction",
        "latitude": 1.0,
        "longitude": 1.0,
    }
    skewed_columns = {
        name: F.when(is_hot_key, value).otherwise(F.col(name))
        for name, value in hot_values.items()
    }
    tickets_df = (
        common.read_raw_tickets(spark, data_dir)
        .withColumns(skewed_columns)
        .drop("description")
    )
    return materialize(tickets_df.repartition(8), "skewed")


def test_cleaning_has_no_shuffle_or_python_udfs(spark, data_dir):
    plan = get_executed_plan(common.read_clean_tickets(spark, data_dir))

    assert not re.search("Exchange|Python|Arrow", plan)


def test_query_uses_column_pruning_and_predicate_pushdown(spark, spark_conf, data_dir):
    spark_conf({"spark.sql.maxMetadataStringLength": "1000"})

    plan = get_executed_plan(reports.daily_trend(spark, data_dir))

    assert "EqualTo(validation_status,approved)" in plan
    assert (
        "ReadSchema: struct<created_datetime:string,validation_status:string>" in plan
    )


def test_cluster_assignment_uses_skew_join_for_hot_location(skewed, as_on_a_cluster):
    assert "skew=true" in get_executed_plan(hotspots.find_cluster_members(skewed))


def test_validation_uses_skew_join_for_hot_id(skewed, as_on_a_cluster):
    assert "skew=true" in get_executed_plan(validation.get_invalid_rows(skewed))


def test_merging_updates_uses_skew_join_for_hot_id(
    spark, data_dir, skewed, as_on_a_cluster, tmp_path
):
    violation_table = upkeep.open_violation_table(spark, str(tmp_path))
    violation_table.replace(updates.to_versioned(skewed))
    updates_df = spark.read.parquet(f"{data_dir}/violation_updates.parquet")

    for batch_df in updates_df.randomSplit([1.0, 1.0], seed=1):
        upkeep.merge_updates(violation_table, batch_df)
        assert "skew=true" in get_executed_plan(violation_table.read())
