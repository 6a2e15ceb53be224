"""Array column functions that need no shuffle and no memory beyond the current row."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    crc32,
    flatten,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from cohortwatch.functions.constants import string_array_literal


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without re-evaluating ``value`` for each element that refers to it."""
    return transform(array(value), func)[0]


def array_value_counts(values: Column) -> Column:
    """Return each distinct ``value`` of an array with its ``count``, in ascending value order.

    The array must not contain nulls.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        def build_runs(run_ends: Column) -> Column:
            def build_run(end: Column, run_index: Column) -> Column:
                count = end - coalesce(get(run_ends, run_index - 1), lit(-1))
                return struct(
                    sorted_values[end].alias("value"), count.cast("long").alias("count")
                )

            return transform(run_ends, build_run)

        def index_if_run_end(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_values, index + 1)), index)

        return evaluate_once(
            array_compact(transform(sorted_values, index_if_run_end)), build_runs
        )

    return evaluate_once(sort_array(values), run_length_encode)


def lookup_indices(vocabulary: Sequence[str], terms: Column) -> Column:
    """Return the zero-based ``vocabulary`` index of each of ``terms``, skipping unknown terms.

    ``vocabulary`` must not contain duplicates. Spark scans arrays and maps linearly, so terms are
    bucketed by CRC32 hash to narrow the search.
    """
    buckets = [[] for _ in range(2 * len(vocabulary) + 1)]
    for index, term in enumerate(vocabulary):
        buckets[zlib.crc32(term.encode()) % len(buckets)].append(index)
    candidates = from_json(lit(json.dumps(buckets)), "array<array<int>>")

    def find_matches(term: Column) -> Column:
        bucket = crc32(term.cast("binary")) % len(buckets)
        return F.filter(
            candidates[bucket],
            lambda index: string_array_literal(vocabulary)[index] == term,
        )

    return flatten(transform(terms, find_matches))
