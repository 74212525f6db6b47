"""Tests for query correctness under repeated shuffle output loss, simulating lost executors."""

import pytest

from kerbwatch.queries import sql
from kerbwatch.queries.catalog import QUERIES
from tests.support import assert_same_table


# These queries derive row IDs from partitions or depend on row order within a partition.
@pytest.mark.parametrize(
    "name", ["cluster_unnamed_points", "enforcement_lag_quantiles"]
)
@pytest.mark.usefixtures("losing_executors")
def test_results_are_correct_after_shuffle_output_loss(spark, duck, data_dir, name):
    expected = duck.sql(sql.build_statement(name)).to_arrow_table()

    assert_same_table(QUERIES[name](spark, data_dir), expected)
