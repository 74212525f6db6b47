"""Test the toxicity classifier chain's held-out accuracy. The abusive texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbwatch.llm import linear
from kerbwatch.llm.toxicity import (
    ChainSettings,
    CategoryClassifier,
    ToxicityChain,
    score_toxicity,
    train_chain,
)
from kerbwatch.sources.tables import read_input
from tests.llm.support import (
    LABELS_SCHEMA,
    collect_column,
    documents,
    collect_sorted,
    random_text,
    uses_python_udf,
)
from tests.support import make_df


def test_classifies_held_out_documents_accurately(spark, data_root):
    docs, labels = (
        read_input(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 5 == 0
    ground_truth_df = labels.filter(is_held_out).select(
        "doc_id", (F.col("toxic") == 1).alias("truth")
    )

    scored_df = score_toxicity(
        docs.join(ground_truth_df, "doc_id"),
        train_chain(docs, labels.filter(~is_held_out)),
    )

    positive_rates = dict(
        scored_df.groupBy("truth").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert positive_rates[True] >= 0.9
    assert positive_rates[False] <= 0.005
    assert not uses_python_udf(scored_df)


def test_selects_all_predictive_terms_regardless_of_count(spark):
    rng = random.Random(15)
    toxic_passage = " ".join(f"rant{n}" for n in range(1_200))
    toxic_texts = [f"{toxic_passage} take{n}" for n in range(12)] + [
        f"{random_text(rng, 30)} dolt" for _ in range(8)
    ]
    texts = toxic_texts + [random_text(rng, 30) for _ in range(200)]
    labels = make_df(
        spark,
        [(n, 1, int(n < len(toxic_texts))) for n in range(len(texts))],
        LABELS_SCHEMA,
    )

    chain = train_chain(documents(spark, texts), labels)

    assert {"dolt", *toxic_passage.split()} <= set(chain.terms)
    unseen_docs = documents(
        spark, [f"{random_text(rng, 30)} dolt", random_text(rng, 30)]
    )
    assert collect_column(score_toxicity(unseen_docs, chain), "toxic") == [True, False]


def test_duplicate_training_examples_count_once_and_do_not_reduce_recall(spark):
    rng = random.Random(16)
    toxic_passage = " ".join(f"rant{n}" for n in range(1_200)) + " dolt"
    texts = [random_text(rng, 30) + " dolt" * (n >= 200) for n in range(220)]

    def train_with_copies(n_copies: int) -> ToxicityChain:
        docs = documents(spark, texts + [toxic_passage] * n_copies)
        labels = make_df(
            spark, [(n, 1, int(n >= 200)) for n in range(220 + n_copies)], LABELS_SCHEMA
        )
        return train_chain(docs, labels, settings=ChainSettings(max_examples=221))

    baseline_chain = train_with_copies(1)
    chain_with_duplicates = train_with_copies(300)

    assert chain_with_duplicates.terms == baseline_chain.terms
    assert chain_with_duplicates.links[-1].term_weights == pytest.approx(
        baseline_chain.links[-1].term_weights
    )
    unseen_docs = documents(
        spark, [random_text(rng, 30) + " dolt" * (n % 2) for n in range(40)]
    )
    assert (
        collect_column(score_toxicity(unseen_docs, chain_with_duplicates), "toxic")
        == [False, True] * 20
    )


def test_later_classifiers_use_earlier_category_scores(spark):
    rng = random.Random(7)
    true_labels = [(rng.random() < 0.2, rng.random() < 0.1) for _ in range(300)]
    texts = [
        random_text(rng, 30) + " “Dolt!”" * rude + " smite" * threat
        for rude, threat in true_labels
    ]
    label_rows = [
        (n, int(rude), int(threat) if n % 9 else None, int(rude or threat))
        for n, (rude, threat) in enumerate(true_labels)
    ]
    labels = make_df(
        spark, label_rows[:240] * 2, "doc_id long, rude int, threat int, toxic int"
    )
    docs = documents(spark, texts)

    chain = train_chain(
        docs, labels, ["rude", "threat", "toxic"], settings=ChainSettings(200)
    )

    assert {"dolt", "smite"} <= set(chain.terms)
    assert min(chain.links[-1].earlier_weights) > 1
    actual = collect_column(score_toxicity(docs, chain), "category_scores")[240:]
    assert [
        (scores["rude"] > 0.5, scores["threat"] > 0.5) for scores in actual
    ] == true_labels[240:]


def test_scores_match_manual_calculation(spark):
    classifiers = (
        CategoryClassifier("rude", -1.0, (2.0,), ()),
        CategoryClassifier("toxic", -1.5, (0.5,), (3.0,)),
    )
    docs = documents(spark, ["Dolt, dolt!", "a kind word", None])

    actual = collect_sorted(score_toxicity(docs, ToxicityChain(("dolt",), classifiers)))

    term_feature = np.sqrt(np.array([2, 0, 0]) * 100 / (2 + 100))
    rude_score = 1 / (1 + np.exp(1 - 2 * term_feature))
    expected = 1 / (1 + np.exp(1.5 - 0.5 * term_feature - 3 * rude_score))
    assert [row.toxicity for row in actual] == pytest.approx(expected)
    assert [row.toxic for row in actual] == [True, False, False]


def test_flags_long_text_for_frequent_but_not_isolated_toxic_terms(spark):
    chain = ToxicityChain(("dolt",), (CategoryClassifier("toxic", -3.0, (6.0,), ()),))
    texts = ["you dolt", "kind " * 20_000 + "dolt", ("kind " * 50 + "dolt ") * 400]

    assert collect_column(score_toxicity(documents(spark, texts), chain), "toxic") == [
        True,
        False,
        True,
    ]


def test_rejects_category_without_labels_or_seed_words(spark):
    labels = make_df(spark, [], "doc_id long, toxic int")

    with pytest.raises(ValueError, match="seed words"):
        train_chain(documents(spark, []), labels, ["spam", "toxic"])


def test_out_of_fold_predictions_do_not_leak_labels():
    labels, indices = np.arange(60) % 2, np.arange(60)
    one_hot_features = linear.SparseRows(indices, indices, np.ones(60), (60, 60))

    in_sample = linear.fit(one_hot_features, labels, 2, 0.01).log_odds(one_hot_features)
    out_of_fold = linear.out_of_fold_log_odds(
        one_hot_features, labels, 2, 0.01, indices % 3
    )

    assert ((in_sample[:, 0] > 2) == labels).all()
    assert out_of_fold == pytest.approx(0, abs=0.05)


def test_fit_recovers_class_proportions():
    labels = np.array(
        [0] * 60 + [1] * 30 + [2] * 10 + [0] * 10 + [1] * 10 + [2] * 80 + [-1] * 50
    )
    nonzero_rows = np.arange(100, 250)
    features = linear.SparseRows(
        nonzero_rows, np.zeros(150, int), np.ones(150), (250, 1)
    )

    model = linear.fit(features, labels, 3, 1e-6)

    probabilities = np.exp(linear.log_probabilities(model.log_odds(features)))[[0, 100]]
    np.testing.assert_allclose(
        probabilities, [[0.6, 0.3, 0.1], [0.1, 0.1, 0.8]], atol=0.005
    )
