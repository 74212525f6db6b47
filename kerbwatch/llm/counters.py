"""Distributed counting of a DataFrame into a fixed-size array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbwatch.llm.batches import pack_columns, unpack_columns

SlotFinder = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]

_BLOCK_SLOTS = 2048
_BLOCK_SCHEMA = "start long, counts binary"


def count_slots(df: DataFrame, find_slots: SlotFinder, num_slots: int) -> np.ndarray:
    """Count how often ``find_slots`` yields each index below ``num_slots``, over all rows.

    Each task counts into a local array. The arrays are summed block by block across the cluster,
    so the driver collects only one array regardless of the number of tasks.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_slots, np.int64)
        for slot_indices in find_slots(batches):
            np.add.at(counts, slot_indices, 1)
        if counts.any():
            starts = range(0, num_slots, _BLOCK_SLOTS)
            blocks = [
                pack_columns(counts[start : start + _BLOCK_SLOTS]) for start in starts
            ]
            yield pa.record_batch({"start": list(starts), "counts": blocks})

    def sum_blocks(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            unpack_columns(block)
            for batch in batches
            for block in batch["counts"].to_pylist()
        )
        yield pa.record_batch(
            {"start": [key[0].as_py()], "counts": [pack_columns(*total)]}
        )

    totals = np.zeros(num_slots, np.int64)
    block_totals = (
        df.mapInArrow(count_partition, _BLOCK_SCHEMA)
        .groupBy("start")
        .applyInArrow(sum_blocks, _BLOCK_SCHEMA)
    )
    for start, block in block_totals.collect():
        totals[start : start + _BLOCK_SLOTS] = unpack_columns(bytes(block))[0]
    return totals
