"""Compact value counts that preserve the exact quantiles at each index of an array column.

A small sample supplies split points, and a first pass computes the exact cumulative count at each
one. This gives a narrow bracket around every quantile. A second pass clips each value outside the
brackets to the edge of the next bracket up (or of the last one), which preserves the ranks of the
values inside them. Only values within the brackets then need to be shuffled. The split points
affect the shuffle size, but never the resulting quantiles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch import limits
from cohortwatch.names import SEED
from cohortwatch.operators.matrices import Summands, sum_arrays, to_matrix
from cohortwatch.sources.scratch import materialize

_LANDMARK_ROWS = 1_024
_UNBOUNDED_BRACKET = np.array([-np.inf]), np.array([np.inf])


def coarse_tallies(
    df: DataFrame, vector: Column, levels: Sequence[float], variety: int = 0
) -> DataFrame:
    """Materialize ``place``, ``value`` and ``count`` rows that preserve quantiles at ``levels``.

    All arrays must have the same length. Nulls and NaNs are ignored. An index with at most
    ``variety`` distinct values retains all of them; any other retains more than ``variety``.
    """
    vector = vector.cast("array<double>").alias("vector")
    sample_size = min(_LANDMARK_ROWS, limits.group_rows(df.sparkSession))
    sample = (
        df.sample(sample_size / max(sample_size, df.count()), SEED)
        .select(vector)
        .toArrow()
    )
    splits = {
        index: np.unique(values) for index, values in _iter_sorted_columns(sample)
    }

    def compute_cumulative_counts(batch: pa.RecordBatch) -> Summands:
        for index, values in _iter_sorted_columns(batch):
            if index in splits:
                yield index, np.searchsorted(
                    values, np.append(splits[index], np.inf), "right"
                )

    brackets = {
        index: _quantile_brackets(splits[index], cum_counts, levels, variety)
        for index, cum_counts in sum_arrays(
            df.select(vector), compute_cumulative_counts
        ).items()
        if len(splits[index]) > variety
    }

    def count_clipped_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, values in _iter_sorted_columns(batch):
                lows, highs = brackets.get(index, _UNBOUNDED_BRACKET)
                bins = np.searchsorted(highs[:-1], values)
                unique, counts = np.unique(
                    values.clip(lows[bins], highs[bins]), return_counts=True
                )
                indices = np.full(len(unique), index, np.int32)
                yield pa.record_batch(
                    {"place": indices, "value": unique, "count": counts}
                )

    partials = df.select(vector).mapInArrow(
        count_clipped_values, "place int, value double, count long"
    )
    value_counts = partials.groupBy("place", "value").agg(F.sum("count").alias("count"))
    return materialize(value_counts, "value-tallies")


def _iter_sorted_columns(
    table: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray]]:
    vectors = table["vector"].drop_null()
    for index, values in enumerate(to_matrix(vectors).T if len(vectors) else []):
        yield index, np.sort(values[~np.isnan(values)])


def _quantile_brackets(
    splits: np.ndarray, cum_counts: np.ndarray, levels: Sequence[float], variety: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted lower and upper bounds of the brackets.

    ``cum_counts`` holds the cumulative count at each split point, followed by the total count.
    """
    ranks = np.multiply(levels, cum_counts[-1] - 1)
    edges = np.concatenate([[-np.inf], splits, [np.inf]])
    lows = edges[np.searchsorted(cum_counts, np.floor(ranks), "right")]
    highs = edges[np.searchsorted(cum_counts, np.ceil(ranks), "right") + 1]
    preserved_values = splits[: variety + 1]
    return np.sort(np.append(lows, preserved_values)), np.sort(
        np.append(highs, preserved_values)
    )
