"""Test row numbering, quantiles, profiles and sampling on data spread over many partitions."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbwatch.operators import ranking
from kerbwatch.operators.profiles import profile_groups
from kerbwatch.operators.quantiles import compute_exact_quantiles
from kerbwatch.operators.sampling import sample_rows
from tests.support import rows, make_df


@pytest.fixture(autouse=True)
def many_partitions(spark_conf):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("size", [0, 1, 3, 5000])
def test_rows_are_numbered_without_gaps(spark, size):
    numbered_df = ranking.number_rows(
        spark.range(size).repartition(5), [F.desc("id")], "number", 0
    )

    assert rows(numbered_df) == [(n, size - 1 - n) for n in range(size)]


def test_row_numbers_restart_per_month_when_month_spans_partitions(spark):
    df = spark.range(1000).selectExpr(
        "id", "make_date(2025, least(id + 1, 3), 1) month_start"
    )

    numbered_df = ranking.number_rows_by_month(df, ["id"], "number")

    assert rows(numbered_df, "id", "number") == [
        (0, 1),
        (1, 1),
        *[(n, n - 1) for n in range(2, 1000)],
    ]


def test_most_frequent_values_skip_null_and_break_ties_by_code_point(spark):
    names_df = make_df(
        spark, [(name,) for name in [None] * 5 + [*"ééaaZZb"]], "name string"
    )

    assert rows(
        ranking.get_most_frequent_values(names_df, "name", 2), "rank", "name"
    ) == [(1, "Z"), (2, "a")]


def test_profiles_break_mode_ties_by_smallest_value(spark):
    days = ["Monday", "Friday", None, None]
    visits = [("a", day, hour) for day, hour in zip(days, [9, 3, 10, 10], strict=True)]
    visits_df = make_df(
        spark, [*visits, (None, None, None)], "place string, day string, hour int"
    )

    profiles_df = profile_groups(
        visits_df,
        ["place"],
        {"rows": F.count("*")},
        {"usual": "day", "at": "hour"},
        {"hours": "hour"},
    )

    assert rows(profiles_df) == [(None, 1, None, None, 0), ("a", 4, "Friday", 10, 3)]


def test_quantiles_match_numpy_for_large_tied_and_small_groups(spark):
    rng = np.random.default_rng(1)
    groups = {
        "huge": rng.normal(0, 50, 6001).tolist(),
        "single": [4.0],
        "tied": rng.choice([-1.0, 2.0, 7.5], 2000, p=[0.1, 0.75, 0.15]).tolist(),
        "two": [1.0, 2.0],
    }
    input_rows = [
        (key, value) for key, group in groups.items() for value in [*group, None]
    ]
    levels = {"least": 0.0, "median": 0.5, "ninth": 0.9, "most": 1.0}

    quantiles_df = compute_exact_quantiles(
        make_df(spark, input_rows, "key string, x double"), "key", "x", levels
    )

    expected = [np.quantile(group, list(levels.values())) for group in groups.values()]
    np.testing.assert_allclose(
        [row[1:] for row in rows(quantiles_df)], expected, rtol=1e-12
    )


def test_sample_has_exact_size_is_unbiased_for_duplicates_and_ignores_row_order(spark):
    # Five in six rows are duplicates of one row, spanning several ranges of duplicate indices.
    population_df = spark.range(300_000).select(
        F.when(F.col("id") % 6 == 0, F.col("id")).alias("id")
    )

    sample = rows(sample_rows(population_df, 6000, seed=42))

    sample_counts = Counter(sample)
    assert len(sample) == 6000
    assert sample_counts.pop((None,)) == pytest.approx(5000, abs=120)
    assert set(sample_counts.values()) == {1}
    assert sample == rows(
        sample_rows(population_df.repartition(3).sort(F.desc("id")), 6000, seed=42)
    )
    assert sample != rows(sample_rows(population_df, 6000, seed=43))


def test_returns_all_rows_when_input_fits_sample_size(spark):
    small_df = make_df(
        spark,
        [("x", None), (None, "x"), (None, "x"), (None, None)],
        "a string, b string",
    )

    assert rows(sample_rows(small_df, 4, seed=42)) == rows(small_df)
    assert sample_rows(small_df.limit(0), 4, seed=42).isEmpty()
