"""Build the full set of attendance features for each student."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from cohortwatch.attendance import levels, semesters, streaks, trends
from cohortwatch.attendance.series import (
    ENTRY,
    SEMESTER,
    SUBJECT,
    VALUE,
    WEEK,
    group_by_student,
    order_series,
)
from cohortwatch.attendance.subjects import (
    SUBJECT_VECTOR,
    list_subjects,
    subject_features,
)
from cohortwatch.names import STUDENT
from cohortwatch.operators.groups import Groups, union_groups, repartition_for_reuse
from cohortwatch.operators.quantiles import with_quantiles
from cohortwatch.sources.scratch import materialize

# Scalar feature columns, in model input order.
SCALAR_FEATURES = (
    *("att_mean", "att_std", "att_min", "att_max"),
    *("att_median", "att_q10", "att_q25", "att_q75", "att_q90"),
    *("att_skew", "att_kurt", "att_count"),
    *levels.BELOW_THRESHOLDS,
    *levels.AT_LEAST_THRESHOLDS,
    *("att_trend", "att_max_streak"),
    *("att_recent", "att_early", "att_recent_vs_early"),
    *("att_first_sem", "att_last_sem", "att_sem_decline"),
    *("att_is_declining", "att_decline_severe", "att_num_semesters"),
    *("att_worst_subject", "att_best_subject", "att_subject_spread"),
    *("att_vol_mean", "att_vol_max", "att_vol_std"),
    *("att_roll_drop", "att_mid_dip"),
)
ROW_COUNT = "row_count"


def build_features(
    attendance: DataFrame,
    subjects: Sequence[str] | None = None,
    count_rows: bool = False,
) -> DataFrame:
    """Return one row per student with ``SCALAR_FEATURES`` and the ``att_subj`` array.

    ``subjects`` fixes the array order, as a saved model requires, and defaults to all subjects in
    the log. ``count_rows`` adds the student's ``row_count``. Except for oversized groups, entries
    are shuffled once, and the series, semester and subject aggregations reuse that partitioning.
    """
    subjects = list_subjects(attendance) if subjects is None else subjects
    entries = group_by_student(
        attendance.select(STUDENT, SEMESTER, WEEK, ENTRY, SUBJECT, VALUE)
    )
    small = repartition_for_reuse(entries.small, entries.keys)
    large = (
        None if entries.large is None else materialize(entries.large, "large-accounts")
    )
    series = trends.with_rolling_stats(order_series(Groups(entries.keys, small, large)))
    # Add the quantiles last so that no window has to buffer a copy of them with every entry.
    ordered = with_quantiles(
        series, VALUE, list(levels.QUANTILE_LEVELS.values())
    ).groups
    large_features = (
        None if large is None else _aggregate_features(large, ordered.large, subjects)
    )
    features = union_groups(
        _aggregate_features(small, ordered.small, subjects), large_features
    )
    return features if count_rows else features.drop(ROW_COUNT)


def _aggregate_features(
    entries: DataFrame, ordered: DataFrame, subjects: Sequence[str]
) -> DataFrame:
    series_features = ordered.groupBy(STUDENT).agg(
        *levels.moment_aggregates(),
        *levels.quantile_aggregates(),
        *levels.share_aggregates(),
        *trends.recent_vs_early_aggregates(),
        trends.trend_aggregate(),
        trends.rolling_drop_aggregate(),
        trends.mid_dip_aggregate(),
        streaks.longest_streak_aggregate(),
        count("*").alias(ROW_COUNT),
    )
    return (
        series_features.join(
            semesters.semester_features(entries).hint("merge"), STUDENT, "left"
        )
        .join(subject_features(entries, subjects).hint("merge"), STUDENT, "left")
        .select(STUDENT, *SCALAR_FEATURES, SUBJECT_VECTOR, ROW_COUNT)
    )
