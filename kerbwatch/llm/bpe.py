"""Byte-level BPE as a tree reduction over a monoid of encoded segments.

Text is recursively halved into short segments, which are encoded independently. Adjacent segments
are joined by re-encoding a window around their boundary. The window doubles until both its ends are
unchanged, which guarantees that nothing outside it can change. This is done at two levels:

- Pre-tokenization splits characters into pieces, the matches of the split pattern. The pattern has
  no lookbehind and at most two characters of lookahead, so two unchanged pieces per end suffice.
- BPE merges the bytes of a piece into tokens. A token sequence is the encoding of its bytes if and
  only if each adjacent pair is (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023),
  so one unchanged token per end suffices.

The second tree is reduced bottom-up, one level at a time, across all distinct pieces in a batch.
Documents are independent, so no shuffle is needed.

Letter and digit classes follow the ``regex`` package's Unicode version, so a tokenizer built on an
older version splits recently added characters differently.
"""

import base64
import heapq
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatch.llm import batches

# Pre-tokenization pattern used to train the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 1024

_LEAF_BYTES = 8
_FAN_IN = 32
_MAX_VECTORISED_WIDTH = 64
_NO_MERGE = 2**30


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank (also the token id), plus the pre-tokenization pattern.

    :param lookahead: how many characters past a match the pattern may examine.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN
    lookahead: int = 2

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a rank file on the driver; defaults to the one in ``$TOKENIZER_DIR``."""
    rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Null and empty texts have no tokens. Merges of equal rank are applied left to right. Rows are
    encoded independently of ``doc_id``. Input columns other than ``token_ids`` are preserved.

    :param leaf_chars: segment length at which recursive halving stops; does not affect the result.
    """
    encoder = _Encoder(vocabulary, max(leaf_chars, 1))
    return docs.withColumn(
        "token_ids", batches.chunked_arrow_udf(encoder, pa.list_(pa.int32()))("text")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, concatenating by tree reduction.

    A null or empty list gives empty bytes. A list with an out-of-vocabulary id gives null. Input
    columns other than ``decoded`` are preserved.
    """
    return docs.withColumn("decoded", decoded_bytes(F.col("token_ids"), vocabulary))


def decoded_bytes(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to bytes; see :func:`decode`."""
    tokens = pa.array(list(vocabulary.ranks), pa.binary())
    vocab_ids = pa.array(list(vocabulary.ranks.values()), pa.int64())

    def concatenate(token_ids: pa.Array) -> pa.Array:
        nodes = tokens.take(
            pc.index_in(token_ids.flatten().cast(pa.int64()), vocab_ids)
        )
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        while (counts != 1).any():
            parent_counts = np.maximum(-(-counts // _FAN_IN), 1)
            starts = np.repeat(np.cumsum(counts) - counts, parent_counts)
            offsets = np.append(
                starts + _FAN_IN * batches.indices_within_groups(parent_counts),
                len(nodes),
            )
            nodes = pc.binary_join(pa.ListArray.from_arrays(offsets, nodes), b"")
            counts = parent_counts
        return nodes

    return batches.chunked_arrow_udf(concatenate, pa.binary())(ids)


def join_pieces(
    left: list[str], right: list[str], split: Callable[[str], list[str]], margin: int
) -> list[str]:
    """Join the pieces of two adjacent texts, re-splitting at the boundary (the monoid operation).

    :param margin: how many pieces must stay unchanged at each end of the window.
    """
    width = 2 * margin
    while True:
        tail, head = left[-width:], right[:width]
        middle = split("".join(tail + head))
        left_stable = width >= len(left) or middle[:margin] == tail[:margin]
        right_stable = width >= len(right) or middle[-margin:] == head[-margin:]
        if left_stable and right_stable:
            return left[:-width] + middle + right[width:]
        width *= 2


def _merge_with_heap(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Run BPE on one long window. Return the id of the token starting at each byte, or -1."""
    size = len(piece)
    ends = list(range(1, size + 1))
    starts = list(range(-1, size))
    pairs = ((ranks.get(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, None, start
        if start and (rank := ranks.get(piece[starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, starts[start], start, end))
        if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] if end else -1 for start, end in enumerate(ends)]


def _node_bounds(offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the ``span``-byte tree nodes, given the piece offsets."""
    counts = -(-np.diff(offsets) // span)
    starts = np.repeat(offsets[:-1], counts) + span * batches.indices_within_groups(
        counts
    )
    return starts, np.minimum(starts + span, np.repeat(offsets[1:], counts))


class _Encoder:
    """Run both tree reductions. Each token's id is stored at its first byte; other bytes get -1."""

    def __init__(self, vocabulary: Vocabulary, leaf_chars: int):
        ranks = self.ranks = vocabulary.ranks
        self.leaf_chars = leaf_chars
        self.margin = vocabulary.lookahead
        self.pattern = regex.compile(vocabulary.pattern)
        self.tokens = pa.array(list(ranks))
        self.token_ids = np.array(list(ranks.values()))
        self.byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self.pairs = pd.Index(list(merges), np.int64)
        self.pair_ranks = np.array([*merges.values(), _NO_MERGE], np.int32)

    def __call__(self, texts: pa.Array) -> pa.Array:
        piece_lists = (self._pieces(text or "") for text in texts.to_pylist())
        pieces = pa.array(piece_lists, pa.list_(pa.string()))
        encoded = pieces.flatten().dictionary_encode()
        tokens = self._tokens(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pieces.offsets), tokens.values
        )

    def _pieces(self, text: str) -> list[str]:
        if len(text) <= self.leaf_chars:
            return self._split(text)
        half = len(text) // 2
        left = self._pieces(text[:half])
        right = self._pieces(text[half:])
        return join_pieces(left, right, self._split, self.margin)

    def _split(self, text: str) -> list[str]:
        return self.pattern.findall(text, concurrent=False)

    def _tokens(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. A piece in the vocabulary always maps to that token."""
        piece_bytes = pieces.cast(pa.binary())
        data = np.frombuffer(
            b"".join(piece_bytes.to_numpy(zero_copy_only=False)), np.uint8
        )
        offsets = np.append(0, np.cumsum(pc.binary_length(piece_bytes).to_numpy()))
        ids = np.empty(len(data), np.int32)
        span = _LEAF_BYTES
        self._encode_directly(data, *_node_bounds(offsets, span), ids)
        while span < np.diff(offsets).max(initial=0):
            self._join_level(data, *_node_bounds(offsets, 2 * span), span, ids)
            span *= 2

        vocab_indices = pc.index_in(piece_bytes, self.tokens).fill_null(-1).to_numpy()
        ids[np.repeat(vocab_indices >= 0, np.diff(offsets))] = -1
        ids[offsets[:-1][vocab_indices >= 0]] = self.token_ids[
            vocab_indices[vocab_indices >= 0]
        ]
        token_starts = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, offsets), ids[token_starts]
        )

    def _join_level(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        half: int,
        ids: np.ndarray,
    ) -> None:
        """Join the two encoded halves of every node in one tree level (the monoid operation)."""
        prev_ids = ids.copy()
        offsets = np.append(np.flatnonzero(ids >= 0), len(ids))
        nodes = np.stack([starts, starts + half, ends])[:, starts + half < ends]
        pending = np.searchsorted(offsets, nodes)
        width = 2
        while pending.size:
            low, middle, high = pending
            first = np.maximum(middle - width, low)
            stop = np.minimum(middle + width, high)
            self._encode_directly(data, offsets[first], offsets[stop], ids)
            left_stable = (first == low) | (
                ids[offsets[first]] == prev_ids[offsets[first]]
            )
            right_stable = (stop == high) | (
                ids[offsets[stop - 1]] == prev_ids[offsets[stop - 1]]
            )
            pending = pending[:, ~(left_stable & right_stable)]
            width = 2 * width

    def _encode_directly(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray
    ) -> None:
        """Run vectorised BPE on leaves or windows, applying each one's best merge per iteration."""
        is_wide = ends - starts > _MAX_VECTORISED_WIDTH
        for window in map(slice, starts[is_wide], ends[is_wide]):
            ids[window] = _merge_with_heap(data[window].tobytes(), self.ranks)

        sizes = (ends - starts)[~is_wide]
        positions = np.repeat(starts[~is_wide], sizes) + batches.indices_within_groups(
            sizes
        )
        ids[positions] = self.byte_ids[data[positions]]
        ranks = np.empty(len(positions), np.int64)
        stale = np.arange(len(positions) - 1)
        while len(sizes):
            last_idx = np.cumsum(sizes) - 1
            pairs = (
                ids[positions[stale]].astype(np.int64) << 32 | ids[positions[stale + 1]]
            )
            ranks[stale] = self.pair_ranks[self.pairs.get_indexer(pairs)]
            ranks[last_idx] = _NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), last_idx - sizes + 1
            )
            has_merge = best >> 32 < _NO_MERGE
            left = best[has_merge] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = best[has_merge] >> 32, -1
            ranks[left] = ranks[left - 1] = -1
            active = np.repeat(has_merge, sizes)
            active[left + 1] = False
            positions = positions[active]
            ranks = ranks[active]
            sizes = sizes[has_merge] - 1
            stale = np.flatnonzero(ranks[:-1] < 0)
