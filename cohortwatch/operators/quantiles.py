"""Exact, linearly interpolated quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    floor,
    percentile,
    size,
    sort_array,
    when,
)

from cohortwatch.operators.groups import (
    Groups,
    join_on_keys,
    union_groups,
    split_by_size,
)
from cohortwatch.operators.ordered import OrderedGroups, unbounded_frame
from cohortwatch.operators.small_tables import JoinSide
from cohortwatch.sources.scratch import materialize

QUANTILES = "quantiles"
QUARTILES = (0.25, 0.5, 0.75)


def exact_quantiles(groups: Groups, col: str, levels: Sequence[float]) -> DataFrame:
    """Return one row per group with a ``quantiles`` array, which is null if all values are null.

    Quantile q lies at position q*(n-1) of a group's n sorted non-null values.

    Only small groups are collected in one task, as a sorted array, which is several times faster
    than the hash map used by Spark's ``percentile``. Large groups are reduced to value counts.
    """
    sorted_values = sort_array(collect_list(col)).alias("_sorted")
    quantiles = _interpolate_quantiles(
        levels, size("_sorted"), lambda rank: F.col("_sorted")[rank]
    )
    collected_df = groups.small.groupBy(*groups.keys).agg(sorted_values)
    small = collected_df.select(*groups.keys, quantiles.alias(QUANTILES))
    return union_groups(small, _large_group_quantiles(groups, col, levels))


def with_quantiles(
    ordered: OrderedGroups, col: str, levels: Sequence[float]
) -> OrderedGroups:
    """Add the group's ``exact_quantiles`` to every row, reusing the existing window sort."""
    groups = ordered.groups

    def join_quantiles(large: DataFrame) -> DataFrame:
        quantiles = JoinSide(_large_group_quantiles(groups, col, levels))
        return join_on_keys(large, quantiles.rows, groups.keys, "inner")

    window_quantiles = percentile(col, list(levels)).over(
        unbounded_frame(ordered.window)
    )
    return ordered.extend({QUANTILES: window_quantiles}, join_quantiles)


def quantiles_from_counts(
    value_counts: DataFrame, keys: Sequence[str], col: str, levels: Sequence[float]
) -> DataFrame:
    """Compute ``exact_quantiles`` from a table with a ``count`` per group and distinct value."""
    groups = split_by_size(value_counts, keys)
    large = (
        None
        if groups.large is None
        else _ranked_quantiles(groups.only_large(), col, levels)
    )
    quantiles = percentile(col, list(levels), F.col("count")).alias(QUANTILES)
    return union_groups(groups.small.groupBy(*keys).agg(quantiles), large)


def _interpolate_quantiles(
    levels: Sequence[float],
    count: Column,
    get_value_at_rank: Callable[[Column], Column],
) -> Column:
    def interpolate(level: float) -> Column:
        rank = level * (count - 1)
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return lower + (rank - floor(rank)) * (upper - lower)

    return when(count > 0, array(*map(interpolate, levels)))


def _large_group_quantiles(
    groups: Groups, col: str, levels: Sequence[float]
) -> DataFrame | None:
    if groups.large is None:
        return None
    value_counts = materialize(
        groups.large.groupBy(*groups.keys, col).count(), "value-tallies"
    )
    return quantiles_from_counts(value_counts, groups.keys, col, levels)


def _ranked_quantiles(groups: Groups, col: str, levels: Sequence[float]) -> DataFrame:
    """Compute quantiles from the cumulative counts of the sorted values."""
    count = when(F.col(col).isNotNull(), F.col("count")).otherwise(0)
    with_totals = groups.with_group_aggregate("_total", F.sum(count))
    ranked_df = (
        OrderedGroups.of(with_totals, [col]).with_running_sum("_reached", count).rows()
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(F.col("_reached") > rank, F.col(col)))

    quantiles = _interpolate_quantiles(levels, F.col("_total"), get_value_at_rank)
    return (
        ranked_df.groupBy(*groups.keys, "_total")
        .agg(quantiles.alias(QUANTILES))
        .drop("_total")
    )
