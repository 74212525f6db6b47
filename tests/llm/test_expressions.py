"""Test column expressions against their plain Python equivalents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kerbwatch.llm import expressions as E
from tests.llm.support import collect_column, documents


@pytest.mark.parametrize("size", [0, 1, 300])
def test_lookup_returns_mapped_value_or_null(spark, size):
    mapping = {f"wört🙂{number}": number for number in range(size)}
    keys = [*mapping, "absent", "", None]

    result_df = documents(spark, keys).withColumn(
        "value", E.make_lookup(mapping, "int")(F.col("text"))
    )

    assert collect_column(result_df, "value") == [mapping.get(key) for key in keys]


def test_value_counts_returns_word_frequencies(spark):
    texts = ["b a b c b a", "one", "same same", "", None]

    result_df = documents(spark, texts).withColumn(
        "tally", E.value_counts(E.split_words(F.col("text")))
    )

    expected = [sorted(Counter((text or "").split()).items()) for text in texts]
    assert [
        list(map(tuple, counts)) for counts in collect_column(result_df, "tally")
    ] == expected
