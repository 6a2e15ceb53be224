"""Small array routines for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def chunk_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices, each of which exceeds ``budget`` by less than its last item."""
    before = np.cumsum(costs, dtype=np.int64) - costs
    edges = [*run_starts(before // budget).tolist(), len(costs)]
    return (slice(start, stop) for start, stop in pairwise(edges))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows so that each holds about ``max_bytes`` in a null-free ``column``."""
    for batch in batches:
        for part in chunk_by_cost(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[part]
        # Workers outlive their tasks, and Arrow would keep the memory of their busiest moment.
        pa.default_memory_pool().release_unused()


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns changes its value, the first included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, one range after another."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of null-free texts laid end to end, and the offsets of their boundaries."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def span_array(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    parts = [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
    return pa.StructArray.from_arrays(parts, ["start", "end"])
