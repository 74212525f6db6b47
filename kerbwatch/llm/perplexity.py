"""Score documents by perplexity under a language model trained on trusted text.

Document trigrams are joined with the model's counts by shard, and each shard returns a partial sum
of every document's log-probability. Typical perplexity varies by language, so the quantile
threshold is computed per language (Wenzek et al., "CCNet", 2020).
"""

import json
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import batches, corpus
from kerbwatch.llm import expressions as E
from kerbwatch.llm.counters import count_slots
from kerbwatch.llm.kneser_ney import (
    Batches,
    KneserNeyModel,
    ShardLayout,
    NgramLevel,
    group_indices_by_shard,
    encode_ngram_keys,
    decode_ngram_keys,
    read_counts,
)
from kerbwatch.operators.quantiles import compute_exact_quantiles
from kerbwatch.partitioning import broadcast_if_small
from kerbwatch.sources.scratch import Materializer, materialize

WORDS_PER_TASK = 8_000_000
PASSES = 3

# Sentinel order that sorts requests after the bigram and trigram counts needed to score them.
_REQUEST = 4
# Log-probabilities are rounded to multiples of this so their sum is exact and order-independent.
_LOG_STEP = 2.0**-20


def classify_by_perplexity(
    docs: DataFrame,
    model: KneserNeyModel,
    quantile: float = 0.9,
    passes: int = PASSES,
    words_per_task: int = WORDS_PER_TASK,
) -> DataFrame:
    """Add each document's ``perplexity``, the ``threshold`` for its ``lang``, and a ``kept`` flag.

    The threshold is the exact ``quantile`` of perplexity over all rows in that language. Documents
    at or below it are kept. Rows with a null language form a single group.

    Null and empty texts have null perplexity, are not kept and do not affect the threshold. Ids
    may be null or duplicated. Other columns are preserved unless they share a name with an output
    column.

    :param passes: number of sequential passes to split the shards across. Each pass rescans the
        documents, but only one pass's trigrams and counts are shuffled at a time.
    :param words_per_task: shards with more trigram lookups than this are replicated across tasks.
    """
    with corpus.workspace(docs.sparkSession) as store:
        texts = docs.select(corpus.document_key(), "text")
        perplexities = _compute_perplexities(
            texts, model, passes, words_per_task, store
        )
        perplexities = materialize(perplexities, "perplexities")
        scored = corpus.join_findings(
            docs, perplexities, lambda x: {"perplexity": x.value}
        )
        lang_key = corpus.unused_column_name(docs, "language")
        scored = scored.withColumn(lang_key, F.xxhash64("lang"))
        scores = store(scored.select(lang_key, "perplexity"), "by-language")
        thresholds = compute_exact_quantiles(
            scores, lang_key, "perplexity", {"threshold": quantile}
        )
        thresholds = broadcast_if_small(materialize(thresholds, "thresholds"))
    within_threshold = F.coalesce(
        F.col("perplexity") <= F.col("threshold"), F.lit(False)
    )
    return (
        scored.drop("threshold")
        .join(thresholds, lang_key, "left")
        .withColumn("kept", within_threshold)
        .drop(lang_key)
    )


def _compute_perplexities(
    texts: DataFrame,
    model: KneserNeyModel,
    passes: int,
    words_per_task: int,
    store: Materializer,
) -> DataFrame:
    """Return the perplexity ``value`` for each document ``key`` whose text contains words."""
    replicas = np.ceil(_shard_loads(texts, model.layout) / words_per_task).astype(int)

    def lookup_by_shard(values: np.ndarray) -> Column:
        array_literal = F.from_json(F.lit(json.dumps(values.tolist())), "array<int>")
        return array_literal[F.col("shard").cast("int")]

    def score_pass(pass_idx: int) -> DataFrame:
        task_counts = replicas * (np.arange(len(replicas)) % passes == pass_idx)
        first_task = lookup_by_shard(np.cumsum(task_counts) - task_counts)
        n_tasks = lookup_by_shard(task_counts)
        counts = model.blocks.withColumn(
            "task", F.explode(E.index_range(first_task + n_tasks, first_task))
        )
        requests = _build_shard_requests(
            texts, model.layout, task_counts > 0
        ).withColumns(
            {
                "order": F.lit(_REQUEST),
                "task": first_task + F.spark_partition_id() % n_tasks,
            }
        )
        copartitioned = (
            counts.unionByName(requests, allowMissingColumns=True)
            .repartitionById(max(int(task_counts.sum()), 1), "task")
            .sortWithinPartitions("order")
        )
        return store(
            _score_shard_requests(copartitioned, model).groupBy("key").agg(*sum_exprs),
            f"part-{pass_idx}",
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("log_probability", "predictions")]
    totals = (
        reduce(DataFrame.union, map(score_pass, range(passes)))
        .groupBy("key")
        .agg(*sum_exprs)
    )
    perplexity = F.exp(-F.col("log_probability") / F.col("predictions"))
    return totals.select("key", perplexity.alias("value"))


def _shard_loads(texts: DataFrame, layout: ShardLayout) -> np.ndarray:
    def iter_shard_ids(record_batches: Batches) -> Iterator[np.ndarray]:
        for chunk in batches.iter_chunks(record_batches):
            yield layout.shard_of(layout.trigrams(chunk["text"])[0])

    return count_slots(texts.select("text"), iter_shard_ids, layout.shards)


def _build_shard_requests(
    texts: DataFrame, layout: ShardLayout, shard_mask: np.ndarray
) -> DataFrame:
    """Build a block of trigrams and their indices into ``keys`` per chunk and selected shard."""

    def build_requests(record_batches: Batches) -> Batches:
        for chunk in batches.iter_chunks(record_batches):
            ngrams, rows = layout.trigrams(chunk["text"])
            selected = np.flatnonzero(shard_mask[layout.shard_of(ngrams)])
            selected = selected[np.argsort(ngrams[selected])]
            ngrams = ngrams[selected]
            rows = rows[selected]
            keys = chunk["key"].to_numpy()
            requests = []
            for shard, indices in group_indices_by_shard(layout.shard_of(ngrams)):
                doc_mask = np.bincount(rows[indices], minlength=len(keys)) > 0
                doc_indices = (np.cumsum(doc_mask) - 1)[rows[indices]]
                block = batches.pack_columns(
                    *decode_ngram_keys(ngrams[indices]), doc_indices
                )
                requests.append(
                    {"shard": shard, "block": block, "keys": keys[doc_mask]}
                )
            if requests:
                yield pa.RecordBatch.from_pylist(requests)

    return texts.mapInArrow(
        build_requests, "shard long, block binary, keys array<long>"
    )


def _score_shard_requests(copartitioned: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Sum each request's log-probabilities by document.

    Each partition must contain a single shard, with counts sorted before requests.
    """
    discounts = model.discounts
    unigrams = model.unigram_probabilities

    def score_request(
        block: bytes, keys: pa.Array, levels: dict[int, NgramLevel]
    ) -> pa.RecordBatch:
        v, u, w, doc_indices = batches.unpack_columns(block)
        probabilities = unigrams.value[w]
        for order, level in levels.items():
            ngrams = encode_ngram_keys(v, u if order == 3 else 0, w)
            probabilities = level.interpolate(ngrams, probabilities)
        log_probs = np.rint(np.log(probabilities) / _LOG_STEP) * _LOG_STEP
        columns = [keys, np.bincount(doc_indices, log_probs), np.bincount(doc_indices)]
        return pa.record_batch(columns, names=["key", "log_probability", "predictions"])

    def score_partition(record_batches: Batches) -> Batches:
        levels = {}
        for batch in record_batches:
            for order, block, keys in zip(*batch.columns, strict=True):
                if order.as_py() == _REQUEST:
                    yield score_request(block.as_py(), keys.values, levels)
                else:
                    counts = read_counts(block.as_py())
                    levels[order.as_py()] = NgramLevel(counts, discounts[order.as_py()])

    blocks = copartitioned.select("order", "block", "keys")
    return blocks.mapInArrow(
        score_partition, "key long, log_probability double, predictions long"
    )
