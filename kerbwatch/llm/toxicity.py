"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains", 2011).

Each classifier is a logistic regression for one category. Its features are the densities of
discriminative terms and the probabilities of all earlier categories. Training uses out-of-fold
probabilities, so their weights reflect how reliable they are on unseen text.

Feature selection runs in Spark, and the fitted chain is a single column expression, so scoring a
corpus needs no shuffle or Python UDF.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import corpus, linear
from kerbwatch.llm import expressions as E

# Common English seed words used to assign categories to texts already labelled toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "worthless",
    ),
    "threat": ("beat", "destroy", "hurt", "kill", "punch", "shoot", "stab"),
}

_STEM_CHARS = 4
# Added to each text's word count, so one occurrence has a strength of at most 1 even in short text.
_PRIOR_WORDS = 100
# Different texts may share an id, so the example key also includes a hash of the text.
_EXAMPLE_KEYS = ["doc_id", "digest"]
_EXAMPLE_ORDER = [(name, "ascending") for name in _EXAMPLE_KEYS]


@dataclass(frozen=True)
class ChainSettings:
    """Training settings that limit memory use and control regularisation strength.

    The model includes every term that passes ``min_evidence`` and ``min_odds_ratio``.

    :param max_examples: maximum number of distinct labelled texts; larger inputs are sampled by a
        hash of their ids.
    :param min_evidence: minimum G-statistic for a term; 15 is a p-value of about 0.0001.
    :param min_odds_ratio: factor by which a term must raise the odds. In large samples, common
        words are statistically significant too, but their effect is too small to justify the
        memory.
    """

    max_examples: int = 50_000
    min_evidence: float = 15.0
    min_odds_ratio: float = 2.0
    folds: int = 3
    penalty: float = 0.1


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression for one category, with a weight per term and per earlier category."""

    category: str
    intercept: float
    term_weights: tuple[float, ...]
    earlier_weights: tuple[float, ...]


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain whose last classifier predicts overall toxicity."""

    terms: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def probabilities(self, text: Column) -> Column:
        """Return an array of category probabilities in chain order."""
        weights = zip(
            *(classifier.term_weights for classifier in self.links), strict=True
        )
        lookup = E.make_lookup(
            dict(zip(self.terms, weights, strict=True)), "array<double>"
        )
        features = _term_strengths(text, lookup)
        intercepts = F.lit([classifier.intercept for classifier in self.links])

        def add_term(totals: Column, feature: Column) -> Column:
            return F.zip_with(
                totals,
                lookup(feature.term),
                lambda total, weight: total + weight * feature.strength,
            )

        return F.aggregate(
            features, intercepts, add_term, lambda totals: self._follow(totals, [])
        )

    def _follow(self, term_scores: Column, earlier_probs: list[Column]) -> Column:
        if len(earlier_probs) == len(self.links):
            return F.array(*earlier_probs)
        weighted_inputs = zip(
            self.links[len(earlier_probs)].earlier_weights, earlier_probs, strict=True
        )
        log_odds = sum(
            (weight * value for weight, value in weighted_inputs),
            term_scores[len(earlier_probs)],
        )
        probability = 1 / (1 + F.exp(-log_odds))
        return E.let(
            probability, lambda prob: self._follow(term_scores, [*earlier_probs, prob])
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = (*CATEGORY_SEEDS, "toxic"),
    seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
    settings: ChainSettings = ChainSettings(),
) -> ToxicityChain:
    """Fit one classifier per category in the given order; the last predicts overall toxicity.

    A null label excludes the example from that classifier, and labels without a document are
    ignored. Duplicate texts are merged into one example that takes the maximum of their labels.
    With no examples, every probability is 0.5.

    :param labels: ``doc_id`` and a 0/1 column for each manually labelled category.
    :param seeds: seed words for the other categories. A text is a positive example of a category
        if it is labelled positive for the last category and contains one of the seed words.
    """
    label_cols = [name for name in categories if name in labels.columns]
    if categories[-1] not in label_cols or not set(categories) <= {*label_cols, *seeds}:
        raise ValueError(
            "The last category needs labels, and each other one labels or seed words"
        )

    def build_target(name: str) -> Column:
        if name in label_cols:
            return F.col("given")[label_cols.index(name)]
        overall = F.element_at("given", -1)
        has_seed_word = F.arrays_overlap(
            _words(F.col("text")), F.lit(list(seeds[name]))
        )
        return F.when(overall == 1, has_seed_word.cast("int")).otherwise(overall)

    targets = F.array(
        *[F.coalesce(build_target(name), F.lit(-1)) for name in categories]
    )
    labelled = _labelled_texts(docs, labels, label_cols, settings.max_examples)
    with corpus.workspace(docs.sparkSession) as store:
        examples = store(
            labelled.select(*_EXAMPLE_KEYS, "text", targets.alias("targets")),
            "examples",
        )
        target_table = (
            examples.select(*_EXAMPLE_KEYS, "targets").toArrow().sort_by(_EXAMPLE_ORDER)
        )
        label_matrix = np.array(target_table["targets"].to_pylist(), int).reshape(
            -1, len(categories)
        )
        terms = _select_discriminative_terms(examples, label_matrix, settings)
        features = _term_matrix(examples, terms)
    return ToxicityChain(
        terms, _fit_category_classifiers(features, label_matrix, categories, settings)
    )


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``toxicity`` score, a ``toxic`` flag and ``category_scores`` to each document.

    A document is toxic if the last classifier's probability is strictly above ``threshold``. Null
    and empty texts score the same as any text with no discriminative terms. Rows are scored
    independently, regardless of id. Other columns are preserved unless their names collide with an
    output column.
    """
    categories = F.lit([classifier.category for classifier in chain.links])

    def build_result_columns(probabilities: Column) -> dict[str, Column]:
        overall = F.element_at(probabilities, -1)
        scores = F.map_from_arrays(categories, probabilities)
        return {
            "toxic": overall > threshold,
            "toxicity": overall,
            "category_scores": scores,
        }

    return corpus.with_result_columns(
        docs, chain.probabilities(F.col("text")), build_result_columns
    )


def drop_toxic(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.filter(
        F.element_at(chain.probabilities(F.col("text")), -1) <= threshold
    )


def _labelled_texts(
    docs: DataFrame, labels: DataFrame, label_cols: list[str], max_examples: int
) -> DataFrame:
    """Sample distinct labelled texts, each with its minimum id and maximum labels (``given``).

    Texts are deduplicated by hash before sampling, so duplicates do not count towards the limit.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    binary_labels = F.array(
        *[F.col(name).cast("boolean").cast("int") for name in label_cols]
    )
    max_labels = F.array(*[F.max(F.col("marks")[i]) for i in range(len(label_cols))])
    sample = (
        texts.select(*_EXAMPLE_KEYS)
        .join(labels.select("doc_id", binary_labels.alias("marks")), "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), max_labels.alias("given"))
        .orderBy(F.xxhash64("doc_id"), "digest")
        .limit(max_examples)
    )
    return texts.join(F.broadcast(sample), _EXAMPLE_KEYS).distinct()


def _words(text: Column) -> Column:
    return E.split_words(F.lower(text), E.NON_ALPHANUMERIC)


def _with_stems(words: Column) -> Column:
    """Append each word's prefix stem, so that rare forms share a feature with related words."""
    stems = F.transform(
        words, lambda word: F.concat(word.substr(1, _STEM_CHARS), F.lit("*"))
    )
    return F.concat(words, stems)


def _term_strengths(text: Column, lookup: Callable[[Column], Column]) -> Column:
    """Return each ``term`` of the text that is in ``lookup``, with ``strength`` = sqrt(density).

    Long texts contain many words by chance, so density separates incidental mentions from abuse.
    """

    def compute_strengths(words: Column) -> Column:
        length_norm = _PRIOR_WORDS / (F.size(words) + _PRIOR_WORDS)

        def to_feature(entry: Column) -> Column:
            return F.struct(
                entry.value.alias("term"),
                F.sqrt(entry.times * length_norm).alias("strength"),
            )

        matched_terms = F.filter(
            _with_stems(words), lambda word: lookup(word).isNotNull()
        )
        return F.transform(E.value_counts(matched_terms), to_feature)

    return E.let(_words(text), compute_strengths)


def _select_discriminative_terms(
    examples: DataFrame, label_matrix: np.ndarray, settings: ChainSettings
) -> tuple[str, ...]:
    """Return the sorted terms that pass the G-test and odds ratio thresholds for any category."""

    def compute_g_statistic(category_index: int) -> Column:
        known_labels = label_matrix[
            label_matrix[:, category_index] >= 0, category_index
        ]
        base_rate = (int(known_labels.sum()) + 0.5) / (len(known_labels) + 1)
        n_pos, n_neg = (
            F.count_if(F.col("targets")[category_index] == label) for label in (1, 0)
        )

        def g_component(observed: Column, expected_rate: float) -> Column:
            return F.when(
                observed > 0,
                2 * observed * F.log(observed / (n_pos + n_neg) / expected_rate),
            ).otherwise(0.0)

        passes_odds_ratio = (
            n_pos * (1 - base_rate) > settings.min_odds_ratio * base_rate * n_neg
        )
        return F.when(
            passes_odds_ratio,
            g_component(n_pos, base_rate) + g_component(n_neg, 1 - base_rate),
        )

    max_g_statistic = F.array_max(
        F.array(*map(compute_g_statistic, range(label_matrix.shape[1])))
    )
    distinct_terms = F.array_distinct(
        E.let(F.array_distinct(_words(F.col("text"))), _with_stems)
    )
    selected_terms = (
        examples.select(F.explode(distinct_terms).alias("term"), "targets")
        .groupBy("term")
        .agg(max_g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= settings.min_evidence)
        .select("term")
    )
    return tuple(sorted(row.term for row in selected_terms.collect()))


def _term_matrix(examples: DataFrame, terms: tuple[str, ...]) -> linear.SparseRows:
    """Build a sparse matrix of term strengths with one row per example, ordered by example key."""
    lookup_index = E.make_lookup(
        {term: index for index, term in enumerate(terms)}, "int"
    )
    table = (
        examples.select(
            *_EXAMPLE_KEYS, _term_strengths(F.col("text"), lookup_index).alias("found")
        )
        .select(
            *_EXAMPLE_KEYS,
            F.transform("found.term", lookup_index).alias("columns"),
            F.col("found.strength").cast("array<float>").alias("strengths"),
        )
        .toArrow()
        .sort_by(_EXAMPLE_ORDER)
    )
    column_indices, strengths = (
        table[name].combine_chunks() for name in ("columns", "strengths")
    )
    coo_arrays = (
        pc.list_parent_indices(column_indices),
        column_indices.flatten(),
        strengths.flatten(),
    )
    return linear.SparseRows(
        *(array.to_numpy() for array in coo_arrays), (len(table), len(terms))
    )


def _fit_category_classifiers(
    features: linear.SparseRows,
    label_matrix: np.ndarray,
    categories: Sequence[str],
    settings: ChainSettings,
) -> tuple[CategoryClassifier, ...]:
    n_examples, n_terms = features.shape
    folds = np.arange(n_examples) % settings.folds
    classifiers = []
    for category, labels in zip(categories, label_matrix.T, strict=True):
        model = linear.fit(features, labels, 2, settings.penalty)
        weights = tuple(model.weights[:, 0].tolist())
        classifiers.append(
            CategoryClassifier(
                category,
                float(model.intercepts[0]),
                weights[:n_terms],
                weights[n_terms:],
            )
        )
        if len(classifiers) < len(categories):
            log_odds = linear.out_of_fold_log_odds(
                features, labels, 2, settings.penalty, folds
            )
            features = features.with_column(
                np.exp(linear.log_probabilities(log_odds)[:, 1])
            )
    return tuple(classifiers)
