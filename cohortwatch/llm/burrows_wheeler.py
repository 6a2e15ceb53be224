"""Duplicate substring detection within a block using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is built with the breadth-first backward search of Beller,
Gog, Ohlebusch and Schnattinger (2013), which produces values in increasing order and can therefore
stop at a threshold. The block is treated as a cyclic string, so it needs no terminator.
"""

from __future__ import annotations

import numpy as np

from cohortwatch.llm.arrays import concat_ranges


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the rotation offsets of ``text``, sorted by at least the first ``depth`` bytes.

    Backward search for strings of up to ``depth`` bytes does not require a deeper sort.
    """
    size = len(text)
    cyclic_text = np.resize(text, size + 7)
    keys = np.ndarray(size, ">u8", cyclic_text, strides=(1,)).astype(np.uint64)
    order, sorted_bytes = np.argsort(keys), 8
    while sorted_bytes < depth:
        sorted_keys = keys[order]
        rank = np.zeros(size, np.int64)
        rank[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        keys = rank * size + np.roll(rank, -sorted_bytes)
        order = np.argsort(keys)
        sorted_bytes = 2 * sorted_bytes
    return order


class BackwardSearch:
    """BWT backward search that extends suffix-array intervals by every preceding byte."""

    def __init__(self, bwt: np.ndarray):
        size = len(bwt)
        order = np.argsort(bwt, kind="stable").astype(np.int32)
        self._last_to_first = np.empty(size, np.int32)
        self._last_to_first[order] = np.arange(size)
        same_byte = bwt[order[1:]] == bwt[order[:-1]]
        self._previous_equal = np.full(size, -1, np.int32)
        self._previous_equal[order[1:]] = np.where(same_byte, order[:-1], -1)
        self._next_equal = np.full(size, size, np.int32)
        self._next_equal[order[:-1]] = np.where(same_byte, order[1:], size)

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint half-open intervals to the intervals of all their one-byte left extensions.

        A byte's first and last occurrences in an interval map to the bounds of its extension.
        """
        widths = high - low
        rows = concat_ranges(low, widths)
        first_rows = rows[self._previous_equal[rows] < np.repeat(low, widths)]
        last_rows = rows[self._next_equal[rows] >= np.repeat(high, widths)]
        return (
            np.sort(self._last_to_first[first_rows]),
            np.sort(self._last_to_first[last_rows]) + 1,
        )


def bounded_common_prefixes(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return each suffix-array row's LCP length with the previous row, capped at ``threshold``."""
    size = len(bwt)
    search = BackwardSearch(bwt)
    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(threshold):
        low, high = search.extend(low, high)
        unvisited = lcp[high] == threshold
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:size]


def min_owner_per_window(
    text: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each position, the minimum owner among identical ``length``-byte windows."""
    order = suffix_array(text, length)
    is_group_start = bounded_common_prefixes(text[order - 1], length) < length
    group_min = np.minimum.reduceat(owners[order], np.flatnonzero(is_group_start))
    min_owners = np.empty_like(owners)
    min_owners[order] = group_min[np.cumsum(is_group_start) - 1]
    return min_owners
