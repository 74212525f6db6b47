"""Test quality rules against known results, SQL and unhashed counts. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest

from kerbwatch.llm import queries, sql
from kerbwatch.llm.quality_rules import (
    TEXT_COUNTS,
    QualityRules,
    apply_quality_rules,
    text_counts,
)
from tests.llm.support import (
    collect_column,
    documents,
    collect_sorted,
    random_text,
    random_words,
)
from tests.support import assert_same_table


def test_text_counts_match_known_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n\n\t\v\f\r": (0, 0, 0, 0, 0),
        "a b 🙂 <#>": (3, 7, 3, 0, 0),
        "x\n\nx\n\nx \nx": (4, 4, 0, 2, 4),
        "a b c d a b c e A b c": (11, 11, 0, 0, 6),
        "ab c d a bc d": (6, 8, 0, 0, 0),
    }

    actual = collect_sorted(text_counts(documents(spark, list(cases))))

    assert [tuple(row[name] for name in TEXT_COUNTS) for row in actual] == list(
        cases.values()
    )


def test_query_counts_match_sql(spark, duck, data_dir):
    expected = duck.sql(sql.TEXT_COUNTS).to_arrow_table()

    classified_df = queries.quality_classification(spark, data_dir)

    assert_same_table(classified_df.select(expected.column_names), expected)
    assert classified_df.filter("base_failed AND kept").isEmpty()


def test_log_ratio_matches_unhashed_reference(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 40))) for _ in range(30)]

    def extract_ngrams(text: str) -> list:
        return [*text.split(), *pairwise(text.split())]

    raw, target = (
        Counter(g for text in corpus for g in extract_ngrams(text))
        for corpus in (texts, texts[:9])
    )
    scale = target.total() / raw.total()
    weights = {
        ngram: math.log((target[ngram] + 4) / (raw[ngram] * scale + 4)) for ngram in raw
    }

    classified_df = apply_quality_rules(
        documents(spark, texts), documents(spark, texts[:9])
    )

    expected = [mean(map(weights.get, extract_ngrams(text))) for text in texts]
    assert collect_column(classified_df, "log_ratio") == pytest.approx(
        expected, abs=1e-5
    )


def test_keeps_unseen_high_quality_text_and_rejects_low_quality_text(spark):
    rng = random.Random(4)
    good_texts = [random_text(rng, 90) for _ in range(200)]
    junk_texts = [" | ".join(random_words(rng, 60)) for _ in range(25)]

    classified_df = apply_quality_rules(
        documents(spark, good_texts[80:] + junk_texts),
        documents(spark, good_texts[:80]),
    )

    kept_flags = collect_column(classified_df, "kept")
    assert mean(kept_flags[:120]) >= 0.95
    assert not any(kept_flags[120:])


def test_thresholds_are_inclusive_and_only_counts_apply_without_trusted_text(spark):
    texts = [
        "a b c d a b c e f g h i",
        "a b c d a b c e f g h",
        "a b c d a b c d e f g h",
    ]
    rules = QualityRules(min_words=12, min_log_ratio=0.0)

    actual = collect_sorted(
        apply_quality_rules(documents(spark, texts), documents(spark, []), rules)
    )

    assert [(row.log_ratio, row.kept) for row in actual] == [
        (0, True),
        (0, False),
        (0, False),
    ]
