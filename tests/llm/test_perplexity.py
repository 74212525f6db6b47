"""Test the sharded language model against a reference implementation. All texts are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest

from kerbwatch.llm import kneser_ney
from kerbwatch.llm.perplexity import classify_by_perplexity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    collect_sorted,
    random_text,
    random_words,
)
from tests.support import make_df


def trigrams(text: str) -> list[tuple]:
    words = [None, None, *text.split(), None]
    return list(zip(words, words[1:], words[2:], strict=False))


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str]):
        counts = Counter(ngram for text in texts for ngram in trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text: str) -> float:
        return math.exp(
            -mean(math.log(self.probability(ngram)) for ngram in trigrams(text))
        )


@pytest.fixture(scope="module")
def trusted() -> list[str]:
    rng = random.Random(8)
    rare_words = random_words(rng, 150)
    return [
        f"{random_text(rng, 25)} {rng.choice(rare_words)} {random_text(rng, 9)}"
        for _ in range(200)
    ]


@pytest.fixture(scope="module")
def model(spark, trusted):
    return kneser_ney.train(
        documents(spark, [*trusted, None, " "]), words_per_shard=100
    )


def test_perplexity_matches_reference_regardless_of_partitioning(spark, trusted, model):
    rng = random.Random(9)
    texts = [
        *trusted[:5],
        *(random_text(rng, n) for n in range(1, 40)),
        "quite unknown words",
        "x",
    ]
    reference = ReferenceKneserNeyModel(trusted)
    vocabulary = [*reference.followers[()], "unseen"]
    context = trigrams(trusted[0])[3][:2]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    actual = collect_sorted(
        classify_by_perplexity(documents(spark, texts), model, 0.9, 2, 12)
    )

    expected = list(map(reference.perplexity, texts))
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)


def test_applies_quantile_threshold_per_language(spark, model):
    rng = random.Random(10)
    fluent = [random_text(rng, 60) for _ in range(20)]
    shuffled = [" ".join(rng.sample(text.split(), 60)) for text in fluent]
    input_rows = [
        *(("en", t) for t in fluent[:16] + shuffled[:4]),
        *((None, t) for t in shuffled[4:10]),
    ]
    input_rows += [("en", None), ("fr", "")]
    docs = [
        {"doc_id": n, "lang": lang, "text": text}
        for n, (lang, text) in enumerate(input_rows)
    ]

    actual = collect_sorted(
        classify_by_perplexity(
            make_df(spark, docs, DOCUMENTS_SCHEMA), model, 0.8, passes=1
        )
    )

    assert [row.kept for row in actual[:20]] == [True] * 16 + [False] * 4
    assert sum(row.kept for row in actual[20:26]) == 5
    for group in (actual[:20], actual[20:26]):
        threshold = np.quantile([row.perplexity for row in group], 0.8)
        assert [row.threshold for row in group] == pytest.approx(
            [threshold] * len(group)
        )
    assert [(row.perplexity, row.kept) for row in actual[26:]] == [(None, False)] * 2


def test_falls_back_to_default_discounts_with_insufficient_data():
    assert kneser_ney.compute_discounts(np.array([0, 9, 0, 0, 0, 0])).tolist() == [
        0,
        0.5,
        1,
        1.5,
    ]
