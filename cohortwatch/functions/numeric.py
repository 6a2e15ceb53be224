"""Row-wise numeric expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    floor,
    get,
    isnan,
    lit,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cohortwatch.functions.missing import column

# Added to the denominator of ratio features so that a zero denominator gives a large finite value.
SMOOTHING = 1e-6
# Differences this small are floating-point noise and must not trigger a flag.
NOISE = 1e-9


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    return try_divide(numerator, denominator + SMOOTHING)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def uniform_hash(*cols: Column | str) -> Column:
    """Hash columns to a uniform value in [0, 1). Unlike ``rand``, this is stable across retries."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2.0**53


def non_missing_values(column_names: Sequence[str]) -> Column:
    """Combine the columns, in order, into an array of doubles, dropping null and NaN."""
    values = array(*[column(name).cast("double") for name in column_names])
    return F.filter(values, lambda value: value.isNotNull() & ~isnan(value))


def array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def array_mean(values: Column) -> Column:
    """Return the mean, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def array_std(values: Column) -> Column:
    """Return the sample standard deviation, or 0 for fewer than two values."""
    mean = array_mean(values)
    sum_sq = array_sum(transform(values, lambda value: F.pow(value - mean, 2)))
    return when(size(values) >= 2, sqrt(sum_sq / (size(values) - 1))).otherwise(0.0)


def array_median(values: Column) -> Column:
    """Return the median, or null for an empty array."""
    sorted_values = sort_array(values)
    midpoint = (size(values) - 1) / 2
    lower_idx = floor(midpoint).cast("int")
    upper_idx = ceil(midpoint).cast("int")
    return (get(sorted_values, lower_idx) + get(sorted_values, upper_idx)) / 2


def array_slope(values: Column) -> Column:
    """Return the least-squares slope of value against index, or 0 for fewer than two values."""
    count = size(values).cast("double")
    moment = array_sum(
        transform(values, lambda value, idx: (idx - (count - 1) / 2) * value)
    )
    return when(count >= 2, 12 * moment / (count * (count * count - 1))).otherwise(0.0)
