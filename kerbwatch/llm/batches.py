"""Vectorised helpers for processing Arrow batches of text within a Spark task."""

import io
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Texts are processed in chunks of roughly this size, regardless of Spark's batch size.
CHUNK_BYTES = 4 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_HEADER = "<HI"
_HEADER_BYTES = struct.calcsize(_HEADER)


class TokenizedWords(NamedTuple):
    """Row index, 64-bit hash and byte length of each word in a batch of texts, in order."""

    rows: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    def ahead(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` words ahead (lead; lag if negative), 0 outside the text."""
        shifted = np.zeros_like(values)
        head = slice(None, -abs(offset))
        tail = slice(abs(offset), None)
        target, source = (head, tail) if offset > 0 else (tail, head)
        shifted[target] = values[source] * (self.rows[target] == self.rows[source])
        return shifted

    def grams(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, truncated at its text's end."""
        digests = self.hashes
        for offset in range(1, width):
            digests = mix_hash64(mix_hash64(digests) ^ self.ahead(self.hashes, offset))
        return digests


def split_words(texts: pa.Array) -> TokenizedWords:
    """Split on ASCII whitespace, hashing each distinct word once. Null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    codes = encoded.indices.to_numpy()
    lengths = pc.binary_length(encoded.dictionary).to_numpy()[codes]
    non_empty = lengths > 0
    rows = pc.list_parent_indices(word_lists).to_numpy()
    return TokenizedWords(rows[non_empty], hashes[codes[non_empty]], lengths[non_empty])


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start.nonzero()[0]


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return one slice for each run of equal values."""
    boundaries = [*run_starts(values).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values; several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _chunk_slices(values: pa.Array) -> Iterator[slice]:
    is_nested = pa.types.is_nested(values.type)
    sizes = pc.list_value_length(values) if is_nested else pc.binary_length(values)
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) * (4 if is_nested else 1)
    return run_slices((np.cumsum(sizes) - sizes) // CHUNK_BYTES)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks of up to about ``CHUNK_BYTES`` of ``text``, without splitting any text."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"]):
            yield batch[chunk]


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF, chunking by the size of its first argument.

    The UDF is marked non-deterministic only to stop the optimizer from evaluating it twice.

    Each such UDF in a plan holds a batch and its result in both JVM and Python memory, so a small
    Arrow batch size is set on the session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(ARROW_BATCH_BYTES_KEY, CHUNK_BYTES // 2)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = _chunk_slices(columns[0])
        results = [
            func(*(col[chunk] for col in columns)).cast(return_type) for chunk in chunks
        ]
        return pa.chunked_array(results, return_type).combine_chunks()

    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length columns of non-negative integers.

    Each column is split into byte planes that are compressed separately, so small, sorted or
    repeated values compress well.
    """
    parts = [struct.pack(_HEADER, len(columns), len(columns[0]))]
    for column_index, column in enumerate(columns):
        for shift in range(0, int(column.max(initial=0)).bit_length(), 8):
            plane = pa.compress(
                (column >> shift).astype(np.uint8), "zstd", asbytes=True
            )
            parts += [
                struct.pack(_HEADER, 64 * column_index + shift, len(plane)),
                plane,
            ]
    return b"".join(parts)


def unpack_columns(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack_columns` into a matrix with one row per column."""
    stream = io.BytesIO(packed)
    columns = np.zeros(struct.unpack(_HEADER, stream.read(_HEADER_BYTES)), np.int64)
    while header := stream.read(_HEADER_BYTES):
        bit_offset, size = struct.unpack(_HEADER, header)
        plane = np.frombuffer(
            pa.decompress(stream.read(size), columns.shape[1], "zstd"), np.uint8
        )
        columns[bit_offset // 64] |= plane.astype(np.int64) << bit_offset % 64
    return columns
