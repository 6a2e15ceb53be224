"""Skew handling: separate groups that fit in one task from those that must span several."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    rand,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from cohortwatch import limits
from cohortwatch.names import SEED
from cohortwatch.operators.small_tables import JoinSide
from cohortwatch.sources.scratch import materialize

# Expected sample size for a group at the row limit, enough to estimate it to within a few percent.
_SAMPLES_AT_LIMIT = 2_000
_PARTITION_COUNT_UPPER_BOUND = 1 << 24
# Maximum number of large-group IDs to inline in an IN filter, which is much cheaper than a join.
_MAX_INLINE_IDS = 1_000


@dataclass(frozen=True)
class Groups:
    """A DataFrame split by group size.

    ``small`` holds groups of up to roughly ``limit`` rows, which are safe for regular windows and
    aggregates such as ``collect_list``. ``large`` holds the remaining rows, or is None if there
    are none, so that data without hot keys has no skew handling in its query plan.
    """

    keys: tuple[str, ...]
    small: DataFrame
    large: DataFrame | None

    @property
    def limit(self) -> int:
        return limits.group_rows(self.small.sparkSession)

    def rows(self) -> DataFrame:
        return union_groups(self.small, self.large)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply ``func`` to both parts. It must preserve the keys and never mix groups."""
        large = None if self.large is None else func(self.large)
        return replace(self, small=func(self.small), large=large)

    def only_large(self) -> Groups:
        return replace(self, small=self.small.limit(0))

    def with_group_aggregate(self, name: str, aggregate: Column) -> Groups:
        """Add a group-level aggregate to every row."""
        small = self.small.withColumn(
            name, aggregate.over(Window.partitionBy(*self.keys))
        )
        if self.large is None:
            return replace(self, small=small)
        group_aggregates = JoinSide(
            self.large.groupBy(*self.keys).agg(aggregate.alias(name))
        )
        large = join_on_keys(self.large, group_aggregates.rows, self.keys, "inner")
        return replace(self, small=small, large=large)


def union_groups(small: DataFrame, large: DataFrame | None) -> DataFrame:
    """Union the small-group results with the large-group results, if any."""
    if large is None:
        return small
    # Spark 4.1 assumes a union of co-partitioned inputs keeps their partitioning. If adaptive
    # execution then changes one input, a downstream join fails on mismatched partition counts.
    # When that setting is enabled, use a no-op coalesce to hide the partitioning.
    if small.sparkSession.conf.get("spark.sql.unionOutputPartitioning") == "true":
        large = large.coalesce(_PARTITION_COUNT_UPPER_BOUND)
    return small.unionByName(large)


def repartition_for_reuse(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that plan branches grouping by them can reuse one shuffle.

    Spark only reuses an exchange across branches that feed it the same rows and columns.
    """
    # This predicate is always true. It references every column and is treated as nondeterministic,
    # which blocks column pruning and predicate pushdown from any branch.
    pushdown_barrier = (spark_partition_id() >= 0) | (F.hash(*rows.columns) == 0)
    return rows.repartition(*keys).filter(pushdown_barrier)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching how ``groupBy`` treats null keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    cond = reduce(
        and_, [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    )
    return left.join(right.withColumnsRenamed(aliases), cond, how).drop(
        *aliases.values()
    )


def _find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], cost: Column
) -> DataFrame:
    """Return the keys of the large groups and the number of ``_tasks`` that each one needs.

    Exact counts would shuffle one row per group. Sampling detects large groups just as reliably,
    and a group near the limit produces the same result whichever way it is classified.
    """
    limit = limits.group_rows(rows.sparkSession)
    rows_per_sample = lit(limit / _SAMPLES_AT_LIMIT)
    costs_df = rows.select(*keys, cost.alias("_cost"))
    sample_df = costs_df.filter(rand(SEED) * rows_per_sample < col("_cost"))
    num_tasks = ceil(F.sum(greatest("_cost", rows_per_sample)) / limit)
    return (
        sample_df.groupBy(*keys)
        .agg(num_tasks.alias("_tasks"))
        .filter(col("_tasks") > 1)
    )


def split_by_size(
    rows: DataFrame, keys: Sequence[str], cost: Column | None = None
) -> Groups:
    """Split rows into small and large groups, estimating sizes in one pass over the key columns.

    Every row goes to exactly one part. ``cost`` is an optional weight that lets a large row count
    as several.
    """
    oversized = _find_oversized_groups(
        rows, keys, lit(1) if cost is None else cost
    ).select(*keys)
    if _is_single_integer_key(rows, keys):
        max_ids = min(_MAX_INLINE_IDS, limits.broadcast_rows(rows.sparkSession))
        ids = [group_id for (group_id,) in oversized.sort(*keys).head(max_ids + 1)]
        if len(ids) <= max_ids:
            return _split_by_ids(rows, keys[0], ids)
    large_keys = JoinSide(oversized)
    if large_keys.is_empty:
        return Groups(tuple(keys), rows, None)
    small = join_on_keys(rows, large_keys.rows, keys, "left_anti")
    large = join_on_keys(rows, large_keys.rows, keys, "left_semi")
    return Groups(tuple(keys), small, large)


def _is_single_integer_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    return len(keys) == 1 and isinstance(
        rows.select(*keys).schema[0].dataType, IntegralType
    )


def _split_by_ids(rows: DataFrame, key: str, ids: Sequence[int | None]) -> Groups:
    if not ids:
        return Groups((key,), rows, None)
    is_in_ids = col(key).isin([id_ for id_ in ids if id_ is not None])
    is_null = isnull(key)
    is_large = is_null | is_in_ids if None in ids else ~is_null & is_in_ids
    return Groups((key,), rows.filter(~is_large), rows.filter(is_large))


def split_by_known_size(rows: DataFrame, keys: Sequence[str], size: int) -> Groups:
    """Classify all groups as small or large, given that each has about ``size`` rows, at most."""
    if size <= limits.group_rows(rows.sparkSession):
        return Groups(tuple(keys), rows, None)
    return Groups(tuple(keys), rows.limit(0), rows)


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left-join a ``lookup`` table of any size, with one row per key, using a salted shuffle join.

    Fact rows with a hot key are salted with a hash of ``salt_by``, which must vary within the key.
    The matching lookup row is replicated once per salt value.
    """
    hot_keys = JoinSide(_find_oversized_groups(facts, keys, lit(1))).rows
    num_salts = coalesce("_tasks", lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            join_on_keys(rows, hot_keys, keys, "left")
            .withColumn("_salt", salt)
            .drop("_tasks")
        )

    return join_on_keys(
        add_salt(facts, pmod(xxhash64(salt_by), num_salts)),
        add_salt(lookup, explode(sequence(lit(0), num_salts - 1))),
        [*keys, "_salt"],
        "left",
    ).drop("_salt")


def lookup_join(
    facts: DataFrame, lookup: JoinSide, keys: Sequence[str], salt_by: Column
) -> DataFrame:
    """Left-join ``lookup``, using a broadcast join if it is small and ``salted_join`` otherwise."""
    if lookup.is_small:
        return join_on_keys(facts, lookup.rows, keys, "left")
    return salted_join(facts, lookup.rows, keys, salt_by)


def rows_with_keys(rows: DataFrame, wanted: DataFrame, salt_by: Column) -> DataFrame:
    """Semi-join on the columns of ``wanted``, with the size and skew handling of ``lookup_join``.

    The result is materialized if the join needs a shuffle, so it is cheap to read repeatedly.
    Integer IDs are packed into bitmasks of 64 consecutive IDs, so that far more fit in a broadcast.
    """
    keys, bit, facts = wanted.columns, lit(1), rows
    if _is_single_integer_key(wanted, keys) and _is_single_integer_key(rows, keys):
        id_col = col(keys[0]).cast("long")
        bit_index = coalesce(id_col.bitwiseAND(63), lit(0)).cast("int")
        keys = ["_block"]
        bit = call_function("shiftleft", lit(1).cast("long"), bit_index)
        facts, wanted = (
            df.withColumn("_block", shiftright(id_col, 6)) for df in (rows, wanted)
        )
    masks = JoinSide(wanted.groupBy(*keys).agg(bit_or(bit).alias("_wanted")))
    matched = lookup_join(facts, masks, keys, salt_by).filter(
        col("_wanted").bitwiseAND(bit) != 0
    )
    matched = matched.drop("_block", "_wanted")
    return matched if masks.is_small else materialize(matched, "rows-with-keys")
