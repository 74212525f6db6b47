"""A sharded, interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

Text is tokenised on whitespace, preserving case and punctuation. Words are hashed into two million
slots, which get ids in descending frequency order. Each text is padded with a boundary token.

The trigram (u, v, w) is sharded by its middle word v. Its shard then holds every trigram and bigram
count that P(w | u v) needs, so scoring takes a single join. To limit skew, a frequent v is salted
by u across several shards, and its bigrams are replicated to each. Only the unigram level, whose
size is bounded by the slot count, is broadcast. Counts are shuffled as compressed blocks rather
than as individual rows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import batches, corpus
from kerbwatch.llm.counters import count_slots
from kerbwatch.sources.scratch import materialize

WORDS_PER_SHARD = 1_000_000
MIN_SHARDS = 32

_WORD_BITS = 21
_WORD_MASK = (1 << _WORD_BITS) - 1
# Two ids are reserved: 0 for the boundary token, and one for out-of-vocabulary words.
_WORD_SLOTS = (1 << _WORD_BITS) - 2
# Fallback discounts for counts 0, 1, 2 and 3+, used when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_BLOCK_SCHEMA = "shard long, block binary"

Batches = Iterator[pa.RecordBatch]


class NgramCounts(NamedTuple):
    """N-gram counts, sorted by a key that packs v, u and w. For bigrams, u is 0."""

    keys: np.ndarray
    counts: np.ndarray


def encode_ngram_keys(v: np.ndarray, u: np.ndarray | int, w: np.ndarray) -> np.ndarray:
    """Pack each n-gram (u, v, w) into an integer key."""
    return (v << _WORD_BITS | u) << _WORD_BITS | w


def decode_ngram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack each key into the word ids v, u and w."""
    return keys >> 2 * _WORD_BITS, keys >> _WORD_BITS & _WORD_MASK, keys & _WORD_MASK


def read_counts(block: bytes) -> NgramCounts:
    """Deserialise a block of n-gram counts."""
    v, u, w, counts = batches.unpack_columns(block)
    return NgramCounts(encode_ngram_keys(v, u, w), counts)


class NgramLevel:
    """Discounted counts of one n-gram order, for interpolation with the next lower order."""

    def __init__(self, ngrams: NgramCounts, discounts: np.ndarray):
        ngram_discounts = discounts[np.minimum(ngrams.counts, 3)]
        context_starts = batches.run_starts(ngrams.keys >> _WORD_BITS)
        self.keys = ngrams.keys
        self.discounted = ngrams.counts - ngram_discounts
        self.contexts = ngrams.keys[context_starts] >> _WORD_BITS
        self.totals = np.add.reduceat(ngrams.counts, context_starts)
        self.withheld = np.add.reduceat(ngram_discounts, context_starts)

    def interpolate(
        self, keys: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's probability, backing off to the lower order for unseen contexts."""
        ngram_idx = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        context_idx = np.searchsorted(self.contexts, keys >> _WORD_BITS).clip(
            max=len(self.totals) - 1
        )
        discounted_counts = self.discounted[ngram_idx] * (self.keys[ngram_idx] == keys)
        interpolated = (
            discounted_counts + self.withheld[context_idx] * lower_order_probs
        ) / self.totals[context_idx]
        return np.where(
            self.contexts[context_idx] == keys >> _WORD_BITS,
            interpolated,
            lower_order_probs,
        )


@dataclass(frozen=True)
class ShardLayout:
    """The word id of each hash slot, and the number of shards each frequent word is split over."""

    word_ids: Broadcast
    splits: np.ndarray
    shards: int

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and row index of the trigram ending at each word and each end of text."""
        words = batches.split_words(texts)
        w = self.word_ids.value[words.hashes % _WORD_SLOTS].astype(np.int64)
        v, u = words.ahead(w, -1), words.ahead(w, -2)
        is_last = words.ahead(w, 1) == 0
        keys = np.concatenate(
            [encode_ngram_keys(v, u, w), encode_ngram_keys(w[is_last], v[is_last], 0)]
        )
        return keys, np.concatenate([words.rows, words.rows[is_last]])

    def splits_of(self, v: np.ndarray) -> np.ndarray:
        """Return the number of shards for each middle word."""
        return self.splits.take(v, mode="clip")

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard id of each trigram."""
        v, u, _ = decode_ngram_keys(keys)
        base_hash = (batches.mix_hash64(v.astype(np.uint64)) >> 32).astype(np.int64)
        return (base_hash + u % self.splits_of(v)) % self.shards


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model. ``blocks`` holds the counts for each ``shard`` and ``order`` (2 or 3)."""

    layout: ShardLayout
    blocks: DataFrame
    discounts: dict[int, np.ndarray]
    unigram_probabilities: Broadcast


def train(
    training_docs: DataFrame, words_per_shard: int = WORDS_PER_SHARD
) -> KneserNeyModel:
    """Train a model on the ``text`` of trusted documents, without n-gram pruning.

    Null and empty texts are ignored, and duplicate rows are each counted. With no training text,
    the model gives equal probability to its only two tokens: unknown word and end of text.
    """
    texts = training_docs.select("text")
    with corpus.workspace(texts.sparkSession) as store:
        layout = _build_shard_layout(texts, words_per_shard)

        def count_trigrams(record_batches: Batches) -> Batches:
            for chunk in batches.iter_chunks(record_batches):
                ngrams = NgramCounts(
                    *np.unique(layout.trigrams(chunk["text"])[0], return_counts=True)
                )
                yield from _serialise_count_blocks(ngrams, layout.shard_of(ngrams.keys))

        def count_bigram_continuations(ngrams: NgramCounts) -> Batches:
            v, _, w = decode_ngram_keys(ngrams.keys)
            continuations = NgramCounts(
                *np.unique(encode_ngram_keys(v, 0, w), return_counts=True)
            )
            return _serialise_count_blocks(
                continuations, layout.shard_of(continuations.keys)
            )

        def replicate_bigrams(ngrams: NgramCounts) -> Batches:
            splits = layout.splits_of(decode_ngram_keys(ngrams.keys)[0])
            for salt in range(splits.max()):
                keys = ngrams.keys[splits > salt]
                counts = ngrams.counts[splits > salt]
                shard_ids = layout.shard_of(keys | encode_ngram_keys(0, salt, 0))
                yield from _serialise_count_blocks(NgramCounts(keys, counts), shard_ids)

        trigrams = materialize(
            _sum_blocks_by_shard(texts.mapInArrow(count_trigrams, _BLOCK_SCHEMA)),
            "trigrams",
        )
        bigrams = store(
            _sum_blocks_by_shard(_map_blocks(trigrams, count_bigram_continuations)),
            "bigrams",
        )
        replicated_bigrams = materialize(
            _sum_blocks_by_shard(_map_blocks(bigrams, replicate_bigrams)), "bigrams"
        )
        blocks = replicated_bigrams.withColumn("order", F.lit(2)).union(
            trigrams.withColumn("order", F.lit(3))
        )
        discounts = {2: _estimate_discounts(bigrams), 3: _estimate_discounts(trigrams)}
        unigrams = _unigram_probabilities(bigrams, int(layout.word_ids.value.max()) + 1)
    broadcast_unigrams = texts.sparkSession.sparkContext.broadcast(unigrams)
    return KneserNeyModel(layout, blocks, discounts, broadcast_unigrams)


def compute_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the number of n-grams with each count."""
    frequencies = counts_of_counts[1:5].astype(float)
    if frequencies.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * frequencies[0]
            / (frequencies[0] + 2 * frequencies[1])
            * frequencies[1:]
            / frequencies[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(_DEFAULT_DISCOUNTS)


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with the indices where it occurs, in ascending order."""
    sort_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    for run in batches.run_slices(shard_ids[sort_order]):
        yield int(shard_ids[sort_order[run.start]]), sort_order[run]


def _build_shard_layout(texts: DataFrame, words_per_shard: int) -> ShardLayout:
    def iter_word_slots(record_batches: Batches) -> Iterator[np.ndarray]:
        for chunk in batches.iter_chunks(record_batches):
            yield batches.split_words(chunk["text"]).hashes % _WORD_SLOTS

    counts = count_slots(texts, iter_word_slots, _WORD_SLOTS)
    vocab_slots = np.flatnonzero(counts)
    vocab_slots = vocab_slots[np.argsort(-counts[vocab_slots], kind="stable")]
    word_ids = np.full(_WORD_SLOTS, len(vocab_slots) + 1, np.int32)
    word_ids[vocab_slots] = np.arange(1, len(vocab_slots) + 1)

    num_shards = max(MIN_SHARDS, math.ceil(counts.sum() / words_per_shard))
    required_splits = np.ceil(
        counts[vocab_slots] * 4.0 * num_shards / max(counts.sum(), 1)
    )
    frequent_word_splits = np.minimum(required_splits[required_splits > 1], num_shards)
    splits = np.array([num_shards, *frequent_word_splits, 1], np.int64)
    return ShardLayout(
        texts.sparkSession.sparkContext.broadcast(word_ids), splits, num_shards
    )


def _serialise_count_blocks(ngrams: NgramCounts, shard_ids: np.ndarray) -> Batches:
    blocks = {
        shard_id: batches.pack_columns(
            *decode_ngram_keys(ngrams.keys[indices]), ngrams.counts[indices]
        )
        for shard_id, indices in group_indices_by_shard(shard_ids)
    }
    if blocks:
        yield pa.record_batch({"shard": list(blocks), "block": list(blocks.values())})


def _read_count_blocks(record_batches: Batches) -> Iterator[NgramCounts]:
    return (
        read_counts(block.as_py())
        for batch in record_batches
        for block in batch["block"]
    )


def _map_blocks(
    blocks: DataFrame, transform: Callable[[NgramCounts], Batches]
) -> DataFrame:
    def transform_partition(record_batches: Batches) -> Batches:
        return (
            batch
            for ngrams in _read_count_blocks(record_batches)
            for batch in transform(ngrams)
        )

    return blocks.mapInArrow(transform_partition, _BLOCK_SCHEMA)


def _sum_blocks_by_shard(blocks: DataFrame) -> DataFrame:
    """Merge each shard's blocks into one, incrementally so that only the sum must fit in memory."""

    def merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
        keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        sort_order = np.argsort(keys, kind="stable")
        starts = batches.run_starts(keys[sort_order])
        return NgramCounts(
            keys[sort_order[starts]], np.add.reduceat(counts[sort_order], starts)
        )

    def sum_blocks(key: tuple[pa.Scalar, ...], record_batches: Batches) -> Batches:
        partial_counts, num_buffered = [], 0
        for ngrams in _read_count_blocks(record_batches):
            partial_counts.append(ngrams)
            num_buffered += len(ngrams.keys)
            if num_buffered > WORDS_PER_SHARD:
                partial_counts = [merge_counts(partial_counts)]
                num_buffered = 0
        total = merge_counts(partial_counts)
        yield from _serialise_count_blocks(
            total, np.full(len(total.keys), key[0].as_py())
        )

    return blocks.groupBy("shard").applyInArrow(sum_blocks, _BLOCK_SCHEMA)


def _estimate_discounts(blocks: DataFrame) -> np.ndarray:
    def iter_capped_counts(record_batches: Batches) -> Iterator[np.ndarray]:
        return (
            np.minimum(ngrams.counts, 5)
            for ngrams in _read_count_blocks(record_batches)
        )

    return compute_discounts(count_slots(blocks, iter_capped_counts, 6))


def _unigram_probabilities(bigrams: DataFrame, vocab_size: int) -> np.ndarray:
    """Interpolate continuation counts (distinct preceding words) with a uniform distribution."""

    def iter_last_word_ids(record_batches: Batches) -> Iterator[np.ndarray]:
        return (
            decode_ngram_keys(ngrams.keys)[2]
            for ngrams in _read_count_blocks(record_batches)
        )

    continuation_counts = count_slots(bigrams, iter_last_word_ids, vocab_size)
    observed_ids = np.flatnonzero(continuation_counts)
    uniform_probs = np.full(vocab_size, 1 / vocab_size)
    if not len(observed_ids):
        return uniform_probs
    discounts = compute_discounts(
        np.bincount(np.minimum(continuation_counts, 5), minlength=6)
    )
    return NgramLevel(
        NgramCounts(observed_ids, continuation_counts[observed_ids]), discounts
    ).interpolate(np.arange(vocab_size), uniform_probs)
