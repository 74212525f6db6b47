"""Executor-side steps of the Jaccard join: shingling, sketching and per-tile pair verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kerbwatch.llm import batches
from kerbwatch.operators.spatial.components import find_component_roots

COUNTER_SLOTS = 1 << 21
SKETCH_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "set_id": pa.int64(),
        "size": pa.int64(),
        "signature": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)
LINK_SCHEMA = pa.schema({"set_id": pa.int64(), "root": pa.int64(), "links": pa.int64()})


@dataclass(frozen=True)
class Similarity:
    """Match criteria: the shingle width in ``words`` and an inclusive Jaccard ``threshold``."""

    words: int
    threshold: Fraction

    def allows(self, diff_sizes: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether set pairs match, given their symmetric difference sizes and size sums."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (denominator + numerator) * diff_sizes <= (
            denominator - numerator
        ) * size_sums

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length: the most shingles a matching set may lack, plus one."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size * (denominator - numerator) // denominator + 1


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit values.

    The top byte decreases with shingle length and the remaining bytes are a hash. Long words tend
    to be rare, so the shingles least likely to be shared by chance sort first.
    """
    words = batches.split_words(pc.ascii_lower(texts))
    lengths = sum(
        (words.ahead(words.lengths, step) for step in range(1, width)), words.lengths
    )
    values = (255 - np.minimum(lengths, 255)).astype(np.uint64) << 56 | words.grams(
        width
    ) >> 8
    offsets = np.searchsorted(words.rows, np.arange(len(texts) + 1))
    starts, ends = offsets[:-1], offsets[1:]
    ends = np.minimum(ends, np.maximum(ends - width + 1, starts + 1))
    return [
        batches.sorted_unique(values[text_slice])
        for text_slice in map(slice, starts, ends)
    ]


def counter_slots(found: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    """Yield the hash slots of each text's distinct shingles, one array per chunk."""
    for chunk in batches.iter_chunks(found):
        yield np.concatenate(shingle_sets(chunk["text"], width)) % COUNTER_SLOTS


def frequency_levels(counts: np.ndarray) -> np.ndarray:
    """Map slot counts to log-scale levels, with level 0 for counts up to the 75th percentile."""
    excess = np.maximum(counts - max(np.quantile(counts, 0.75), 1), 0)
    return np.ceil(2 * np.log2(1 + excess)).astype(np.uint8)


def sketch_documents(
    chunk: pa.RecordBatch, levels: np.ndarray, similarity: Similarity
) -> pa.RecordBatch:
    """Compute each document's shingle set id, size, bitmap signature and prefix of rare shingles.

    An empty set has a null id. A set already seen in this chunk gets only its id and size.
    """
    ids = []
    sizes = []
    signatures = []
    prefixes = []
    seen = {None}
    for shingles in shingle_sets(chunk["text"], similarity.words):
        size = len(shingles)
        set_id = xxhash.xxh3_64_intdigest(shingles) - 2**63 if size else None
        signature = prefix = None
        if set_id not in seen:
            seen.add(set_id)
            values = shingles.view(np.int64)
            n_bits = 64 * _signature_words(size.bit_length() - 1)
            signature = np.packbits(
                np.bincount(values & (n_bits - 1), minlength=n_bits) & 1
            ).tobytes()
            rarest_first = np.argsort(
                levels[values & (COUNTER_SLOTS - 1)], kind="stable"
            )
            prefix = values[rarest_first[: similarity.prefix_length(size)]]
        ids.append(set_id)
        sizes.append(size)
        signatures.append(signature)
        prefixes.append(prefix)
    columns = [chunk["key"], chunk["doc_id"], ids, sizes, signatures, prefixes]
    return pa.record_batch(columns, schema=SKETCH_SCHEMA)


def screen_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Keep the tile's rows that belong to at least one pair that passes the bitmap filter."""
    candidates = _candidate_pairs(tile, similarity)
    return tile.filter(candidates.any(axis=0) | candidates.any(axis=1))


def verify_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Verify a tile's candidate pairs by exact intersection and aggregate the matches per set.

    Returns, for each matched set, the number of matching documents (``links``) and the ``root`` of
    its connected component within the tile. A pair that shares an ``earlier`` leader is skipped
    here because that leader's tiles handle it.
    """
    tile = tile.sort_by("set_id")
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "size", "copies")
    )
    earlier_leaders = tile["earlier"].to_numpy()
    deltas = _diffs_from_majority(
        shingle_sets(tile["text"].combine_chunks(), similarity.words)
    )
    adjacency = _candidate_pairs(tile, similarity)
    for i in np.flatnonzero(adjacency.any(axis=1)):
        candidates = np.flatnonzero(adjacency[i])
        overlaps, lengths = _intersection_sizes(deltas, i, candidates)
        diff_sizes = len(deltas[i]) + lengths - 2 * overlaps
        is_new_pair = _intersection_sizes(earlier_leaders, i, candidates)[0] == 0
        adjacency[i, candidates] = is_new_pair & similarity.allows(
            diff_sizes, sizes[i] + sizes[candidates]
        )
    roots = find_component_roots(len(ids), np.stack(adjacency.nonzero()))
    link_counts = (adjacency | adjacency.T) @ copies
    return pa.table([ids, ids[roots], link_counts], schema=LINK_SCHEMA).filter(
        link_counts > 0
    )


def _signature_words(band: int) -> int:
    """Return a band's signature width in 64-bit words, allowing at least one bit per shingle."""
    return max(2, 2 ** (band + 1) // 64)


def _candidate_pairs(tile: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return a tile's candidate pairs as an upper triangular boolean matrix.

    Each shingle flips one signature bit, so shared shingles cancel out. The Hamming distance
    between two signatures is a lower bound on the size of the symmetric difference, which gives an
    upper bound on the overlap (Sandes et al., "Bitmap Filter", 2017). Wider signatures are
    XOR-folded to the band's width.
    """
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    sizes = tile["size"].to_numpy()
    blocks = tile["block"].to_numpy()
    signature_width = _signature_words(band)
    bitmaps = (
        np.frombuffer(signature, np.uint64)
        for signature in tile["signature"].to_pylist()
    )
    folded = np.array(
        [np.bitwise_xor.reduce(bits.reshape(-1, signature_width)) for bits in bitmaps]
    )
    hamming_distances = np.array(
        [np.bitwise_count(folded ^ bits).sum(axis=1, dtype=int) for bits in folded]
    )
    min_diff_sizes = np.maximum(hamming_distances, abs(sizes[:, None] - sizes))
    smaller_in_band = np.minimum(sizes[:, None], sizes) >> band == 1
    in_tile = (blocks[:, None] != blocks) | (low == high)
    return np.triu(
        similarity.allows(min_diff_sizes, sizes[:, None] + sizes)
        & smaller_in_band
        & in_tile,
        1,
    )


def _diffs_from_majority(sets: list[np.ndarray]) -> np.ndarray:
    """Return each set's symmetric difference from the values present in most sets.

    This shrinks similar sets while preserving their pairwise symmetric differences.
    """
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    majority = values[2 * counts > len(sets)]
    return np.fromiter(
        (np.setxor1d(shingles, majority, assume_unique=True) for shingles in sets),
        object,
    )


def _intersection_sizes(
    arrays: np.ndarray, index: int, other_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one sorted array's intersection sizes with the others, and the others' lengths."""
    values = arrays[index]
    other_values = np.concatenate(arrays[other_indices])
    lengths = np.fromiter(map(len, arrays[other_indices]), int)
    is_shared = np.searchsorted(values, other_values, "right") > np.searchsorted(
        values, other_values, "left"
    )
    parent_indices = np.repeat(np.arange(len(other_indices)), lengths)
    return np.bincount(parent_indices[is_shared], minlength=len(other_indices)), lengths
