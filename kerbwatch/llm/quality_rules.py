"""Quality filtering based on text statistics and similarity to a trusted corpus.

Similarity is the log-likelihood ratio between two multinomials over hashed word n-grams, one
fitted on trusted text and one on the raw corpus (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). This module runs no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import corpus
from kerbwatch.llm import expressions as E
from kerbwatch.sources.scratch import Materializer, materialize

TEXT_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = "[#*$%&|<>]"
_REPEAT_WINDOW = 3
# Limits the size of the broadcast table, which holds one weight per bucket.
_MAX_BUCKETS = 1 << 22
# Weights are quantised to this step so that their sum is exact and independent of order.
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and parameters of the two multinomial models.

    :param min_log_ratio: minimum log-likelihood ratio, in nats per n-gram. The default rejects a
        document if its average n-gram is about 10% less likely under the trusted model than under
        the corpus model.
    :param smoothing: pseudocount added to each bucket of the trusted model. The corpus model's
        pseudocount is scaled to its size, so a bucket unseen by both models has zero weight.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.1
    longest_gram: int = 2
    buckets: int = 1 << 18
    smoothing: float = 4.0

    def __post_init__(self):
        if not 0 < self.buckets <= _MAX_BUCKETS:
            raise ValueError(f"buckets must lie between 1 and {_MAX_BUCKETS}")
        if self.smoothing <= 0:
            raise ValueError("smoothing must be positive")


def apply_quality_rules(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Classify each document by its :func:`text_counts` and its similarity to ``trusted_docs``.

    Adds the counts, ``base_failed`` (too short or too repetitive), ``log_ratio`` (the mean over
    the text's n-grams) and ``kept`` (both checks pass). The ratio threshold is inclusive.

    A null or empty text has counts of 0 and a null ratio, and is not kept. Without trusted text,
    all ratios are 0. Ids may be null or duplicated; every row contributes to the corpus model.
    Other columns are preserved unless their names collide with an output column.
    """
    with corpus.workspace(docs.sparkSession) as store:
        weights = _bucket_weights(docs, trusted_docs, rules, store)
        ratios = (
            _ngram_buckets(docs.select(corpus.document_key(), "text"), rules)
            .join(F.broadcast(weights), "bucket")
            .groupBy("key")
            .agg(F.avg("weight").alias("log_ratio"))
        )
        findings = materialize(ratios, "log-ratios")

    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )

    def build_result_columns(finding: Column) -> dict[str, Column]:
        is_similar = F.coalesce(finding.log_ratio >= rules.min_log_ratio, F.lit(False))
        return {
            "base_failed": failed,
            "log_ratio": finding.log_ratio,
            "kept": ~failed & is_similar,
        }

    return corpus.join_findings(text_counts(docs), findings, build_result_columns)


def text_counts(docs: DataFrame) -> DataFrame:
    """Add basic statistics for each text, splitting words on whitespace.

    Adds ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    three-word window that occurs more than once in the text). Null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), E.has_word)

    def compute_counts(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOLS)),
            E.let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            E.let(_hash_words(words), _count_repeated_words),
        )
        named_counts = zip(TEXT_COUNTS, counts, strict=True)
        return F.struct(
            *[value.cast("long").alias(name) for name, value in named_counts]
        )

    counts_struct = E.let(E.split_words(text), compute_counts)
    return corpus.with_result_columns(
        docs, counts_struct, lambda result: {name: result[name] for name in TEXT_COUNTS}
    )


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _count_repeated_words(hashes: Column) -> Column:
    """Count the words in duplicate windows, sorting first to avoid an all-pairs comparison."""
    windows = F.transform(
        E.window_digests(hashes, _REPEAT_WINDOW),
        lambda digest, start: F.struct(digest.alias("digest"), start.alias("start")),
    )

    def count_covered_words(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, index: Column) -> Column:
            prev_window = F.get(sorted_windows, index - 1)
            next_window = F.get(sorted_windows, index + 1)
            return (window.digest == prev_window.digest) | (
                window.digest == next_window.digest
            )

        return F.size(
            E.covered_positions(
                F.filter(sorted_windows, has_duplicate).start, _REPEAT_WINDOW
            )
        )

    return E.let(F.sort_array(windows), count_covered_words)


def _ngram_buckets(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Explode each ``text`` into one row per n-gram, replacing it with the hash ``bucket``."""

    def hash_ngrams(hashes: Column) -> Column:
        higher_order = [
            E.window_digests(hashes, n) for n in range(2, rules.longest_gram + 1)
        ]
        return F.concat(hashes, *higher_order)

    digests = E.let(_hash_words(E.split_words(F.col("text"))), hash_ngrams)
    # Build the array in a separate projection so that the explode uses codegen. An inner explode
    # would make the optimizer evaluate the array a second time to check whether it is empty.
    return (
        texts.withColumn("text", digests)
        .withColumn("gram", F.explode_outer("text"))
        .filter(F.col("gram").isNotNull())
        .withColumn("bucket", F.pmod("gram", F.lit(rules.buckets)))
        .drop("text", "gram")
    )


def _bucket_weights(
    docs: DataFrame, trusted_docs: DataFrame, rules: QualityRules, store: Materializer
) -> DataFrame:
    """Compute ``weight``, log(trusted probability / corpus probability), per non-empty bucket."""
    all_texts = docs.select("text", F.lit(False).alias("trusted")).union(
        trusted_docs.select("text", F.lit(True).alias("trusted"))
    )
    count_exprs = (
        F.count_if("trusted").alias("target"),
        F.count_if(~F.col("trusted")).alias("raw"),
    )
    counts = store(
        _ngram_buckets(all_texts, rules).groupBy("bucket").agg(*count_exprs), "buckets"
    )
    target_total, raw_total = counts.agg(F.sum("target"), F.sum("raw")).first()
    scale = target_total / raw_total if raw_total else 0.0
    ratio = (F.col("target") + rules.smoothing) / (
        F.col("raw") * scale + rules.smoothing
    )
    weight = F.rint(F.log(ratio) / _WEIGHT_STEP) * _WEIGHT_STEP
    return counts.select("bucket", weight.alias("weight"))
