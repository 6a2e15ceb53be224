"""NumPy helpers for Spark tasks: conversion to and from Arrow, and sums across partitions."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortwatch.session import ship_package

# Arrays are shuffled in slices of this many elements, so that one array is summed in parallel.
_SLICE_SIZE = 4096
_SLICES_SCHEMA = "key long, start long, numbers binary"

Summands = Iterable[tuple[Hashable, np.ndarray]]


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack arrays as matrix rows. Requires at least one array, and all of the same length."""
    return np.asarray(pc.list_flatten(arrays)).reshape(len(arrays), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    num_rows, width = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * np.int32(width)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_arrays(
    df: DataFrame, map_batch: Callable[[pa.RecordBatch], Summands]
) -> dict[int, np.ndarray]:
    """Sum, by integer key, the arrays that ``map_batch`` yields for each batch of ``df``.

    Partial sums are computed per partition and merged after a shuffle. Only the flattened totals
    are collected to the driver; their size must not depend on the row count.
    """
    ship_package(df.sparkSession)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _sum_by_key(pair for batch in batches for pair in map_batch(batch))
        yield from _encode(
            {
                (key, start): total[start : start + _SLICE_SIZE]
                for key, total in totals.items()
                for start in range(0, len(total), _SLICE_SIZE)
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _encode(_sum_by_key(_decode(batches)))

    sums_df = (
        df.mapInArrow(compute_partial_sums, _SLICES_SCHEMA)
        .repartition("key", "start")
        .mapInArrow(merge_partial_sums, _SLICES_SCHEMA)
    )
    slices = dict(_decode(sums_df.toArrow().to_batches()))
    return {
        key: np.concatenate([slices[slice_id] for slice_id in slice_ids])
        for key, slice_ids in groupby(sorted(slices), key=lambda slice_id: slice_id[0])
    }


def _sum_by_key(summands: Summands) -> dict[Hashable, np.ndarray]:
    totals = {}
    for key, values in summands:
        totals[key] = totals.get(key, 0.0) + np.asarray(values, np.float64).ravel()
    return totals


def _encode(slices: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
    if slices:
        keys, starts = zip(*slices, strict=True)
        buffers = [values.tobytes() for values in slices.values()]
        yield from pa.table(
            {"key": keys, "start": starts, "numbers": buffers}
        ).to_batches(1024)


def _decode(batches: Iterable[pa.RecordBatch]) -> Summands:
    for batch in batches:
        for row in batch.to_pylist():
            yield (row["key"], row["start"]), np.frombuffer(row["numbers"])
