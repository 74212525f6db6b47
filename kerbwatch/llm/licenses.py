"""Detect licence notices with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams predicts each paragraph's licence
family, or ``unknown``. Probabilities are calibrated on out-of-fold predictions, with a separate
offset for ``unknown``. A prediction is confirmed if the paragraph also contains most of the
n-grams of one of that family's templates.
"""

import random
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import batches, corpus, license_templates, linear

UNKNOWN = "unknown"

_NOTICE_TYPE = pa.struct(
    {
        "family": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
# Corpus paragraphs matching this pattern may be notices, so they are not used as negative examples.
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[sc]|copyright|reserv|vorbehalten|réserv|spdx|gpl|permission|redistribut"
    r"|proprietary|public domain|(?:released|distributed|available) under|governed by"
)
_MAX_BACKGROUND_CHARS = 2_000
_PENALTY = 0.05
_FOLDS = 3
_LABEL_SMOOTHING = 0.005


@dataclass(frozen=True)
class LicenseModel:
    """A classifier over the n-gram vocabulary ``grams``, with templates for its ``families``.

    :param templates: one boolean template-by-n-gram matrix per family.
    """

    families: tuple[str, ...]
    grams: pa.Array
    classifier: linear.LogisticModel
    templates: tuple[np.ndarray, ...]

    def similarity(self, family_idx: int, ngram_indices: np.ndarray) -> float:
        """Return the highest fraction of any template in the family that the n-grams cover."""
        matrix = self.templates[family_idx]
        return float((matrix[:, ngram_indices].sum(axis=1) / matrix.sum(axis=1)).max())


def train_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    max_background: int = 1_500,
) -> LicenseModel:
    """Train the classifier on the templates, using corpus paragraphs as negative examples.

    Each template is also embedded in background text so the model learns to ignore surrounding
    words. Null and empty texts are skipped; with no documents, synthetic sentences are used.

    :param templates: (family, notice) pairs; defaults to those in ``license_templates``.
    :param max_background: number of paragraphs, of up to 2,000 characters, to sample by hash.
    """
    templates = templates or license_templates.templates()
    families = tuple(dict.fromkeys(family for family, _ in templates))
    notices = [text for _, text in templates]
    notice_labels = np.array([families.index(family) + 1 for family, _ in templates])
    hard_negatives = list(license_templates.HARD_NEGATIVES)
    background = _sample_background_paragraphs(docs, max_background)

    rng = random.Random(0)
    fillers = background or ["Some other words stand here."]
    base_texts = notices + hard_negatives
    augmented = [
        f"{rng.choice(fillers)} {text} {rng.choice(fillers)}" for text in base_texts
    ]
    base_labels = np.append(notice_labels, np.zeros(len(hard_negatives), int))
    labels = np.concatenate([base_labels, base_labels, np.zeros(len(background), int)])

    vocabulary = pa.array(batches.sorted_unique(_hash_ngrams(pa.array(base_texts))[1]))
    features = _build_feature_matrix(
        pa.array(base_texts + augmented + background), vocabulary
    )
    has_ngram = np.zeros((len(notices), len(vocabulary)), bool)
    is_notice = features.rows < len(notices)
    has_ngram[features.rows[is_notice], features.columns[is_notice]] = True
    by_family = tuple(has_ngram[notice_labels == i + 1] for i in range(len(families)))
    return LicenseModel(
        families, vocabulary, _fit_calibrated_model(features, labels), by_family
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_similarity: float = 0.7,
    separator: str = "\n",
) -> DataFrame:
    """Detect licence notices by classifying each paragraph of ``text``.

    Adds ``notices``: each paragraph predicted as a licence family, with its character span,
    ``probability``, template ``similarity`` and whether that is at least ``min_similarity``. Also
    adds ``licenses``, the sorted families of the confirmed notices, and ``license``, the most
    probable of those (ties go to the earliest notice) or ``unknown`` if there are none.

    Null and empty texts have no notices. Rows are scanned independently, so ids are not used.
    Other columns are preserved unless they share a name with an output column.

    :param separator: paragraph delimiter; use a blank line for hard-wrapped text.
    """

    def detect_notices(texts: pa.Array) -> pa.Array:
        split = pc.split_pattern(texts.fill_null(""), separator)
        paragraphs = split.flatten()
        doc_indices = pc.list_parent_indices(split).to_numpy()
        lengths = pc.utf8_length(paragraphs).to_numpy()
        starts = np.cumsum(lengths + len(separator)) - lengths - len(separator)
        starts -= starts[np.searchsorted(doc_indices, doc_indices)]

        features = _build_feature_matrix(paragraphs, model.grams)
        log_probs = linear.log_probabilities(model.classifier.log_odds(features))
        predictions = log_probs.argmax(axis=1)
        notices = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(predictions):
            ngram_indices = features.columns[
                slice(*np.searchsorted(features.rows, [i, i + 1]))
            ]
            similarity = model.similarity(predictions[i] - 1, ngram_indices)
            span = (
                model.families[predictions[i] - 1],
                starts[i],
                starts[i] + lengths[i],
            )
            scores = (
                np.exp(log_probs[i, predictions[i]]),
                similarity,
                similarity >= min_similarity,
            )
            notices[doc_indices[i]].append(span + scores)
        return pa.array(notices, pa.list_(_NOTICE_TYPE))

    return corpus.with_result_columns(
        docs,
        batches.chunked_arrow_udf(detect_notices, pa.list_(_NOTICE_TYPE))("text"),
        _summarise_notices,
    )


def _summarise_notices(notices: Column) -> dict[str, Column]:
    confirmed = F.filter(notices, lambda notice: notice.confirmed)
    sort_keys = F.transform(
        confirmed, lambda x: F.struct(-x.probability, x.start, x.family.alias("family"))
    )
    return {
        "license": F.coalesce(F.array_min(sort_keys).family, F.lit(UNKNOWN)),
        "licenses": F.sort_array(F.array_distinct(confirmed.family)),
        "notices": notices,
    }


def _sample_background_paragraphs(docs: DataFrame, sample_size: int) -> list[str]:
    """Return a deterministic sample of corpus paragraphs, excluding possible notices."""
    paragraph = F.col("paragraph")
    sample = (
        docs.select("doc_id", F.explode(F.split("text", "\n")).alias("paragraph"))
        .filter(F.length(paragraph).between(1, _MAX_BACKGROUND_CHARS))
        .select(F.xxhash64("doc_id", paragraph).alias("draw"), paragraph)
        .orderBy("draw", paragraph)
        .limit(sample_size)
    )
    return sorted(
        row.paragraph
        for row in sample.filter(~paragraph.rlike(_LICENSE_KEYWORD_PATTERN)).collect()
    )


def _hash_ngrams(paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each lower-cased word unigram and bigram."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(paragraphs), r"[^\pL\pM\pN ]+", " "
    )
    words = batches.split_words(normalised)
    has_next_word = words.ahead(words.lengths, 1) > 0
    bigrams = words.grams(2)[has_next_word]
    return np.append(words.rows, words.rows[has_next_word]), np.append(
        words.hashes, bigrams
    )


def _build_feature_matrix(
    paragraphs: pa.Array, vocabulary: pa.Array
) -> linear.SparseRows:
    """Build a sparse binary paragraph-by-n-gram matrix, with entries sorted by paragraph."""
    rows, hashes = _hash_ngrams(paragraphs)
    columns = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
    cells = batches.sorted_unique((rows * len(vocabulary) + columns)[columns >= 0])
    shape = (len(paragraphs), len(vocabulary))
    return linear.SparseRows(
        *np.divmod(cells, len(vocabulary)), np.ones(len(cells)), shape
    )


def _fit_calibrated_model(
    features: linear.SparseRows, labels: np.ndarray
) -> linear.LogisticModel:
    """Fit on all examples, then scale and shift the log-odds to minimise out-of-fold log-loss."""
    n_classes = labels.max() + 1
    folds = np.random.default_rng(0).integers(_FOLDS, size=len(labels))
    oof_log_odds = linear.out_of_fold_log_odds(
        features, labels, n_classes, _PENALTY, folds
    )
    targets = (
        np.eye(n_classes)[labels] * (1 - _LABEL_SMOOTHING)
        + _LABEL_SMOOTHING / n_classes
    )

    def log_loss(params: tuple[float, float]) -> float:
        scale, unknown_offset = params
        return -(
            targets * linear.log_probabilities(scale * oof_log_odds - unknown_offset)
        ).sum()

    scale, offset = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=log_loss
    )
    model = linear.fit(features, labels, n_classes, _PENALTY)
    return linear.LogisticModel(
        scale * model.weights, scale * model.intercepts - offset
    )
