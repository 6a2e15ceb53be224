"""Trend features over each student's attendance series.

Entries with a missing value keep their positions in the series. A statistic whose range includes
one is null, unless ``skip_missing`` is set, in which case it uses the non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    regr_slope,
    when,
)

from cohortwatch.attendance.series import ENTRY, VALUE, group_by_student, order_series
from cohortwatch.attendance.streaks import LOW_RUN, break_position, streak_length_since
from cohortwatch.names import STUDENT
from cohortwatch.operators.ordered import GROUP_SIZE, POSITION, OrderedGroups

# Number of entries in the "early" and "recent" windows at either end of a series.
EARLY_RECENT_ENTRIES = 4
# Minimum series lengths for the rolling drop and mid-series dip; shorter series get 0.
MIN_ENTRIES_FOR_DROP = 4
MIN_ENTRIES_FOR_DIP = 6


def _mean(in_range: Column, skip_missing: bool) -> Column:
    """Return the mean of the entries where ``in_range`` is true."""
    mean = avg(when(in_range, col(VALUE)))
    return (
        mean
        if skip_missing
        else when(count_if(in_range & col(VALUE).isNull()) == 0, mean)
    )


def trend_aggregate(skip_missing: bool = False) -> Column:
    required_count = count(VALUE) if skip_missing else count("*")
    return (
        when(required_count < 2, 0.0)
        .when(count(VALUE) < required_count, None)
        .when(F.min(VALUE) == F.max(VALUE), 0.0)
        .otherwise(regr_slope(VALUE, POSITION))
        .alias("att_trend")
    )


def recent_vs_early_aggregates(
    window_size: int = EARLY_RECENT_ENTRIES, skip_missing: bool = False
) -> list[Column]:
    early = _mean(col(POSITION) < window_size, skip_missing)
    recent = _mean(col(POSITION) >= col(GROUP_SIZE) - window_size, skip_missing)
    return [
        early.alias("att_early"),
        recent.alias("att_recent"),
        (recent - early).alias("att_recent_vs_early"),
    ]


def mid_dip_aggregate(skip_missing: bool = False) -> Column:
    in_middle = expr(
        f"{POSITION} >= {GROUP_SIZE} div 4 and {POSITION} < 3 * {GROUP_SIZE} div 4"
    )
    dip = _mean(lit(True), skip_missing) - _mean(in_middle, skip_missing)
    return (
        when(count("*") < MIN_ENTRIES_FOR_DIP, 0.0).otherwise(dip).alias("att_mid_dip")
    )


def rolling_drop_aggregate() -> Column:
    too_short = count("*") < MIN_ENTRIES_FOR_DROP
    return (
        when(too_short, 0.0).otherwise(F.min("rolling_change")).alias("att_roll_drop")
    )


def with_rolling_stats(series: OrderedGroups) -> OrderedGroups:
    """Add the two-entry ``rolling_mean``, ``rolling_change`` and ``low_run`` columns.

    ``rolling_change`` is the difference from the previous non-null rolling mean.
    """
    mean = col("rolling_mean")
    return (
        series.with_lookback("previous", 1, lambda window: lag(VALUE).over(window))
        .with_columns(rolling_mean=(col("previous") + col(VALUE)) / 2)
        .with_latest_earlier(earlier_mean=mean, last_break=break_position())
        .with_columns(
            rolling_change=mean - col("earlier_mean"),
            low_run=streak_length_since("last_break"),
        )
    )


def _aggregate_by_student(series: OrderedGroups, *aggregates: Column) -> DataFrame:
    return series.rows().groupBy(STUDENT).agg(*aggregates)


def trend(attendance: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Compute the least-squares slope of each student's attendance against series position."""
    series = order_series(group_by_student(attendance))
    return _aggregate_by_student(
        series, count("*").alias("row_count"), trend_aggregate(skip_missing)
    )


def recent_vs_early(
    attendance: DataFrame,
    window_size: int = EARLY_RECENT_ENTRIES,
    skip_missing: bool = False,
) -> DataFrame:
    """Compare each student's first and last ``window_size`` entries.

    Returns both means and their difference (recent minus early).
    """
    series = order_series(group_by_student(attendance))
    return _aggregate_by_student(
        series, *recent_vs_early_aggregates(window_size, skip_missing)
    )


def mid_dip(attendance: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Compute the overall mean of each series minus the mean of its middle half."""
    return _aggregate_by_student(
        order_series(group_by_student(attendance)), mid_dip_aggregate(skip_missing)
    )


def rolling_drop(attendance: DataFrame) -> DataFrame:
    """Compute the largest drop in each student's two-entry moving average."""
    series = with_rolling_stats(order_series(group_by_student(attendance)))
    return _aggregate_by_student(series, rolling_drop_aggregate())


def rolling_series(attendance: DataFrame) -> DataFrame:
    """Return every entry with its position, moving average, step change and streak length."""
    series = with_rolling_stats(order_series(group_by_student(attendance)))
    position = col(POSITION).alias("series_position")
    stat_cols = ["rolling_mean", "rolling_change", LOW_RUN]
    return series.rows().select(STUDENT, position, ENTRY, VALUE, *stat_cols)
