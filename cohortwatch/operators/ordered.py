"""Exact window computations over ordered groups of any size.

A regular window sends all rows of a group to one task, so it is only used for small groups. A large
group is instead range-partitioned, numbered using the partition row counts and split into chunks of
bounded size. Windows then run per chunk, and state from earlier chunks is passed forward as a
single carry value or as a few overlapping rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    count,
    explode,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from cohortwatch.limits import compute_bound_partition_count
from cohortwatch.operators.groups import Groups, join_on_keys, split_by_size
from cohortwatch.operators.small_tables import JoinSide
from cohortwatch.sources.scratch import materialize

POSITION = "position"
GROUP_SIZE = "group_size"
SERIAL = "_serial"

_CHUNK = "_piece"
# Chunks are hash-partitioned, so the load is only balanced if each task gets many chunks.
_CHUNKS_PER_TASK = 32
_MIN_CHUNK_ROWS = 4096


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows annotated with their 0-based ``position`` and their ``group_size``.

    Large groups are processed in chunks of ``piece_rows`` rows across ``piece_tasks`` partitions.
    """

    groups: Groups
    window: WindowSpec
    piece_rows: int
    piece_tasks: int = 1

    @classmethod
    def of(cls, groups: Groups, order_by: Sequence[str]) -> OrderedGroups:
        """Sort each group by the ``order_by`` columns, nulls last.

        Rows that tie on these columns must be exact duplicates. Any number of duplicates is
        supported, and they get consecutive positions.
        """
        sort_cols = [asc_nulls_last(name) for name in order_by]
        window = Window.partitionBy(*groups.keys).orderBy(*sort_cols)
        small = groups.small.withColumns(
            {
                POSITION: (row_number().over(window) - 1).cast("long"),
                GROUP_SIZE: count("*").over(unbounded_frame(window)),
            }
        )
        if groups.large is None:
            return cls(replace(groups, small=small), window, groups.limit)
        ordered = with_serial(groups.large, [*map(F.col, groups.keys), *sort_cols])
        stored = materialize(
            ordered.withColumn("_range", spark_partition_id()), "sorted-groups"
        )
        num_tasks = compute_bound_partition_count(stored)
        target_chunk_size = max(
            _MIN_CHUNK_ROWS, stored.count() // (num_tasks * _CHUNKS_PER_TASK)
        )
        chunk_size = min(groups.limit, target_chunk_size)
        large = _serial_to_positions(stored, groups.keys, chunk_size)
        return cls(
            replace(groups, small=small, large=large), window, chunk_size, num_tasks
        )

    def rows(self) -> DataFrame:
        return self.groups.transform(lambda df: df.drop(_CHUNK)).rows()

    def with_columns(self, **columns: Column) -> OrderedGroups:
        return replace(
            self, groups=self.groups.transform(lambda df: df.withColumns(columns))
        )

    def with_lookback(
        self, name: str, max_lag: int, window_func: Callable[[WindowSpec], Column]
    ) -> OrderedGroups:
        """Add a window expression, such as a lag, that reads at most ``max_lag`` preceding rows."""
        if max_lag > self.piece_rows:
            raise ValueError(
                f"cannot look {max_lag} rows back in pieces of {self.piece_rows} rows"
            )

        def compute_chunked(df: DataFrame) -> DataFrame:
            chunk = F.col(_CHUNK)
            in_overlap = F.col(POSITION) % self.piece_rows >= self.piece_rows - max_lag
            target_chunks = when(in_overlap, array(chunk, chunk + 1)).otherwise(
                array(chunk)
            )
            overlapping_df = self._by_piece(
                df.withColumn(_CHUNK, explode(target_chunks))
            )
            windowed_df = overlapping_df.withColumn(
                name, window_func(self._piece_window())
            )
            return windowed_df.filter(F.col(_CHUNK) == _chunk_number(self.piece_rows))

        return self.extend({name: window_func(self.window)}, compute_chunked)

    def with_running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of ``value``, including the current row. It must not be null."""

        def sum_chunked(df: DataFrame) -> DataFrame:
            carry_df = self._carry(df, {name: F.sum(value)}, F.sum)
            running_sum = F.sum(value).over(_cumulative_frame(self._piece_window()))
            return carry_df.withColumn(name, coalesce(name, lit(0)) + running_sum)

        return self.extend(
            {name: F.sum(value).over(_cumulative_frame(self.window))}, sum_chunked
        )

    def with_latest_earlier(self, **cols: Column) -> OrderedGroups:
        """Add each column's last non-null value among the preceding rows of the group."""

        def last_non_null(col: Column | str) -> Column:
            return last(col, ignorenulls=True)

        def build_window_cols(window: WindowSpec) -> dict[str, Column]:
            return {
                name: last_non_null(col).over(_preceding_frame(window))
                for name, col in cols.items()
            }

        def compute_chunked(df: DataFrame) -> DataFrame:
            last_per_chunk = {
                name: max_by(col, when(col.isNotNull(), F.col(POSITION)))
                for name, col in cols.items()
            }
            chunk_cols = build_window_cols(self._piece_window())
            return self._carry(df, last_per_chunk, last_non_null).withColumns(
                {name: coalesce(chunk_cols[name], name) for name in cols}
            )

        return self.extend(build_window_cols(self.window), compute_chunked)

    def extend(
        self,
        window_cols: dict[str, Column],
        transform_large: Callable[[DataFrame], DataFrame],
    ) -> OrderedGroups:
        """Add ``window_cols`` to the small groups and apply ``transform_large`` to the rest."""
        small = self.groups.small.withColumns(window_cols)
        large = (
            None if self.groups.large is None else transform_large(self.groups.large)
        )
        return replace(self, groups=replace(self.groups, small=small, large=large))

    def _by_piece(self, df: DataFrame) -> DataFrame:
        # Fix the partition count: sorted rows compress so well that Spark would coalesce them.
        return df.repartition(self.piece_tasks, *self.groups.keys, _CHUNK)

    def _piece_window(self) -> WindowSpec:
        return Window.partitionBy(*self.groups.keys, _CHUNK).orderBy(POSITION)

    def _carry(
        self,
        df: DataFrame,
        chunk_aggs: dict[str, Column],
        combine: Callable[[str], Column],
    ) -> DataFrame:
        """Add to each row the ``chunk_aggs`` of its group's prior chunks, merged by ``combine``."""
        chunk_keys = [*self.groups.keys, _CHUNK]
        window = _preceding_frame(Window.partitionBy(*self.groups.keys).orderBy(_CHUNK))
        carry_df = (
            df.groupBy(*chunk_keys)
            .agg(*[aggregate.alias(name) for name, aggregate in chunk_aggs.items()])
            .select(
                *chunk_keys,
                *[combine(name).over(window).alias(name) for name in chunk_aggs],
            )
        )
        return self._by_piece(
            join_on_keys(df, JoinSide(carry_df).rows, chunk_keys, "inner")
        )


def with_positions(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``position`` and ``group_size``. ``order_by`` must be unique within each group."""
    return OrderedGroups.of(split_by_size(df, keys), order_by).rows()


def with_serial(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort rows globally and add ``_serial``, a monotonically increasing ID with gaps.

    Range boundaries vary between evaluations, so the result must be materialized.
    """
    # The source partition ID lets heavily duplicated rows span several ranges, and is stable
    # across retries.
    return (
        df.withColumn("_source", spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .drop("_source")
        .sortWithinPartitions(*order_by)
        .withColumn(SERIAL, monotonically_increasing_id())
    )


def _chunk_number(chunk_size: int) -> Column:
    return expr(f"{POSITION} div {chunk_size}")


def _serial_to_positions(
    sorted_df: DataFrame, keys: Sequence[str], chunk_size: int
) -> DataFrame:
    """Convert ``_serial`` to consecutive positions by removing gaps between range partitions."""
    range_stats = sorted_df.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"), F.min(SERIAL).alias("_first_serial")
    )
    window = Window.partitionBy(*keys)
    rows_before = F.sum("_rows").over(
        _cumulative_frame(window.orderBy("_range"))
    ) - F.col("_rows")
    offsets = range_stats.select(
        *keys,
        "_range",
        (rows_before - F.col("_first_serial")).alias("_shift"),
        F.sum("_rows").over(window).alias(GROUP_SIZE),
    )
    return (
        join_on_keys(sorted_df, JoinSide(offsets).rows, [*keys, "_range"], "inner")
        .withColumn(POSITION, F.col(SERIAL) + F.col("_shift"))
        .withColumn(_CHUNK, _chunk_number(chunk_size))
        .drop("_range", SERIAL, "_shift")
    )
