"""Detect streaks of consecutive low-attendance entries. A missing value ends a streak."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cohortwatch.attendance.series import (
    ENTRY,
    SEMESTER,
    VALUE,
    WARNING_LEVEL,
    WEEK,
    group_by_student,
    clean_entries,
    order_series,
    is_low,
)
from cohortwatch.functions.missing import flag
from cohortwatch.names import STUDENT
from cohortwatch.operators.groups import split_by_size
from cohortwatch.operators.ordered import GROUP_SIZE, POSITION, OrderedGroups

LOW_RUN = "low_run"


def break_position(level: float = WARNING_LEVEL) -> Column:
    """Return the entry's position if it is not low, which ends any streak; otherwise null."""
    return when(~is_low(level=level), col(POSITION))


def streak_length_since(last_break_col: str, level: float = WARNING_LEVEL) -> Column:
    """Return the running streak length, or 0 for entries that are not low."""
    length = col(POSITION) - coalesce(last_break_col, lit(-1))
    return when(is_low(level=level), length).otherwise(0)


def with_low_run(series: OrderedGroups, level: float = WARNING_LEVEL) -> OrderedGroups:
    with_break = series.with_latest_earlier(last_break=break_position(level))
    return with_break.with_columns(low_run=streak_length_since("last_break", level))


def longest_streak_aggregate() -> Column:
    return F.max(LOW_RUN).alias("att_max_streak")


def _streak_aggregates() -> list[Column]:
    return [
        longest_streak_aggregate(),
        count_if(col(LOW_RUN) == 1).alias("att_streak_count"),
        max_by(LOW_RUN, POSITION).alias("att_current_streak"),
    ]


def streaks(attendance: DataFrame, level: float = WARNING_LEVEL) -> DataFrame:
    """Compute each student's longest streak, streak count and current streak."""
    series = with_low_run(order_series(group_by_student(attendance)), level)
    return series.rows().groupBy(STUDENT).agg(*_streak_aggregates())


def low_spells(attendance: DataFrame, level: float = WARNING_LEVEL) -> DataFrame:
    """Return one row per streak, numbered from 1 per student, with start, end, length and mean."""
    is_streak_start = is_low(level=level) & ~is_low("previous", level)
    entries = (
        order_series(group_by_student(attendance))
        .with_lookback("previous", 1, lambda window: lag(VALUE).over(window))
        .with_running_sum("spell_no", flag(is_streak_start))
        .rows()
    )
    return (
        entries.filter(is_low(level=level))
        .groupBy(STUDENT, "spell_no")
        .agg(
            min_by(SEMESTER, POSITION).alias("start_semester"),
            min_by(WEEK, POSITION).alias("start_week"),
            max_by(SEMESTER, POSITION).alias("end_semester"),
            max_by(WEEK, POSITION).alias("end_week"),
            count("*").alias("spell_length"),
            avg(VALUE).alias("spell_mean"),
            bool_or(col(POSITION) == col(GROUP_SIZE) - 1).alias("is_open"),
        )
    )


def semester_sort_key(week: Column, entry: Column) -> Column:
    """Build the sort key for entries within a semester: week (nulls last), then entry ID."""
    return struct(week.isNull().alias("undated"), week.alias(WEEK), entry.alias(ENTRY))


def _sort_key_at(position: Column | int) -> Column:
    # Aggregate each field separately; aggregating structs would make Spark sort all entries again.
    week, entry = (
        F.max(when(col(POSITION) == position, col(c))) for c in (WEEK, ENTRY)
    )
    return semester_sort_key(week, entry)


def semester_streaks(attendance: DataFrame) -> DataFrame:
    """Compute partial streak aggregates per student and semester for ``merge_streak_segments``.

    A late-arriving entry changes only its own semester's row, so a streaming job does not need to
    recompute the others.
    """
    semesters = split_by_size(clean_entries(attendance), [STUDENT, SEMESTER])
    in_opening_streak = col(LOW_RUN) == col(POSITION) + 1
    return (
        with_low_run(order_series(semesters))
        .rows()
        .groupBy(STUDENT, SEMESTER)
        .agg(
            count("*").alias("row_count"),
            count_if(in_opening_streak).alias("opening_streak"),
            *_streak_aggregates(),
            _sort_key_at(0).alias("first_place"),
            _sort_key_at(col(GROUP_SIZE) - 1).alias("last_place"),
        )
    )


def merge_semester_streaks(semesters: DataFrame) -> DataFrame:
    """Merge the output of ``semester_streaks`` into overall streak statistics per student."""
    stat_cols = [
        "row_count",
        "att_max_streak",
        "att_streak_count",
        "att_current_streak",
    ]
    return merge_streak_segments(semesters, [STUDENT], SEMESTER).select(
        STUDENT, *stat_cols
    )


def merge_streak_segments(
    segments: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge consecutive segments, ordered by ``order_col``, into one row per key.

    Each segment is a row of partial aggregates like those returned by ``semester_streaks``.
    """
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(order_col))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    n_rows = col("row_count")
    opening = col("opening_streak")
    closing = col("att_current_streak")

    with_offsets = segments.withColumn("end", F.sum(n_rows).over(window)).withColumn(
        "end_of_last_break", when(closing < n_rows, col("end") - closing).otherwise(0)
    )
    streak_start = coalesce(F.max("end_of_last_break").over(preceding_window), lit(0))
    with_carryover = with_offsets.withColumn(
        "carried_in", col("end") - n_rows - streak_start
    )

    continues_streak = (opening > 0) & (col("carried_in") > 0)
    return with_carryover.groupBy(*keys).agg(
        F.sum(n_rows).alias("row_count"),
        F.sum(when(col("carried_in") == col("end") - n_rows, opening)).alias(
            "opening_streak"
        ),
        F.max(greatest("att_max_streak", opening + col("carried_in"))).alias(
            "att_max_streak"
        ),
        F.sum(col("att_streak_count") - flag(continues_streak)).alias(
            "att_streak_count"
        ),
        (F.max("end") - F.max("end_of_last_break")).alias("att_current_streak"),
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
    )
