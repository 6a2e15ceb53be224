from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, randn, when

from cohortwatch.attendance import levels, streaks, subjects, trends
from cohortwatch.attendance.feature_store import AttendanceFeatureStore
from cohortwatch.attendance.features import build_features
from cohortwatch.sources.tables import read_table
from tests.support import (
    NOON,
    assert_same_rows,
    assert_within_rank_error,
    collect_by_student,
    make_input_table,
)

# Maps each case name to (attendance values, expected features).
SERIES_CASES = {
    "one value": (
        [0.5],
        {
            "att_std": None,
            "att_trend": 0,
            "att_skew": 0,
            "att_roll_drop": 0,
            "att_max_streak": 1,
        },
    ),
    "one missing value": ([None], {"att_count": 0, "att_trend": 0, "att_median": None}),
    "constant": (
        [0.83] * 7,
        {"att_std": 0, "att_trend": 0, "att_skew": None, "att_kurt": None},
    ),
    "a gap ends a streak": (
        [0.5, None, 0.5],
        {
            "att_max_streak": 1,
            "att_count": 2,
            "att_pct_below_75": 2 / 3,
            "att_trend": None,
        },
    ),
    "NaN is not perfect": ([math.nan, 1.0], {"att_pct_perfect": 0.5, "att_max": 1.0}),
    "three values": (
        [0.3, 0.6, 0.9],
        {"att_early": 0.6, "att_recent_vs_early": 0, "att_trend": 0.3},
    ),
    "only rising": (
        [1.0, 2.0, 3.0, 4.0],
        {"att_roll_drop": 1.0, "att_mid_dip": 0, "att_q10": 1.3},
    ),
    "six values": (
        [1.0, 2.0, 3.0, 4.0, 5.0, 6.0],
        {"att_mid_dip": 0.5, "att_recent": 4.5},
    ),
    "a drop across a gap": (
        [1.0, 0.8, None, 0.4, 0.2],
        {"att_roll_drop": -0.6, "att_early": None},
    ),
    "a single moving average": ([1.0, 0.8, None, 0.4], {"att_roll_drop": None}),
    "on the warning level": ([0.75, 0.75], {"att_max_streak": 0, "att_sem_decline": 0}),
}


@pytest.fixture(scope="module")
def features_by_case(spark):
    rows = [
        (100 * student_id + week, student_id, 1, week, "Algebra", value, NOON)
        for student_id, (values, _) in enumerate(SERIES_CASES.values())
        for week, value in enumerate(values)
    ]
    features = collect_by_student(
        build_features(make_input_table(spark, "attendance_series", rows[::-1]))
    )
    return {case: features[student_id] for student_id, case in enumerate(SERIES_CASES)}


@pytest.fixture
def odd_log(spark, odd_dir):
    return read_table(spark, odd_dir, "attendance_series")


@pytest.mark.parametrize("case", SERIES_CASES)
def test_series_features_match_expected_values(features_by_case, case):
    expected = SERIES_CASES[case][1]
    assert {name: features_by_case[case][name] for name in expected} == pytest.approx(
        expected
    )


def test_all_null_first_semester_does_not_fall_back_to_next(spark):
    rows = [
        (1, 1, 1, 1, "Law", None, NOON),
        (2, 1, 2, 1, "Law", 0.9, NOON),
        (3, 1, 3, 1, "Law", 0.1, NOON),
    ]
    features = build_features(
        make_input_table(spark, "attendance_series", rows)
    ).first()
    assert features.att_first_sem is None and features.att_sem_decline is None
    assert features.att_is_declining == 0


def test_empty_input_returns_empty_results(odd_log):
    empty_df = odd_log.limit(0)
    assert build_features(empty_df).isEmpty()
    assert subjects.unpivot_subjects(subjects.pivot(empty_df, []), []).isEmpty()


def test_pivot_creates_distinct_columns_for_similar_subject_names(odd_log):
    subject_names = subjects.list_subjects(odd_log)
    fields = subjects.pivot(odd_log, subject_names).schema.fields[1:]
    assert {"Algebra", "algebra", "Algebra "} <= set(subject_names)
    assert [field.metadata["subject"] for field in fields] == subject_names
    assert len({field.name.lower() for field in fields}) == len(subject_names)


@pytest.mark.usefixtures("any_plan")
def test_merged_semester_streaks_match_full_series_streaks(odd_log):
    merged = streaks.merge_semester_streaks(streaks.semester_streaks(odd_log))
    assert_same_rows(merged.drop("row_count"), streaks.streaks(odd_log))


def test_approximate_quantiles_are_within_one_percent_rank_error(spark, odd_log):
    skewed_df = spark.range(50_000).select(
        lit(77_777).alias("student_id"), randn(1).alias("attendance_pct")
    )
    attendance = odd_log.unionByName(skewed_df, allowMissingColumns=True)
    values_by_student = attendance.toPandas().groupby("student_id")["attendance_pct"]
    for student_id, row in collect_by_student(
        levels.approximate_quantiles(attendance)
    ).items():
        non_null_values = values_by_student.get_group(student_id).dropna().to_numpy()
        assert row.att_count == len(non_null_values)
        for name, level in levels.QUANTILE_LEVELS.items():
            assert_within_rank_error(row[name], non_null_values, level, 0.01)


def test_approximate_student_counts_are_within_tolerance_and_ignore_duplicates(spark):
    attendance = spark.range(300_000).select(
        col("id").alias("student_id"),
        lit(1).alias("semester"),
        when(col("id") < 3, "Law").otherwise("Algebra").alias("subject"),
        when(col("id") % 10 == 9, 0.5).otherwise(math.nan).alias("attendance_pct"),
    )
    algebra, law = sorted(subjects.approximate_students_at_risk(attendance).collect())
    assert law == (1, "Law", 3, 3, 0)
    np.testing.assert_allclose(algebra[2:], (299_997, 299_997, 30_000), rtol=0.05)
    algebra_with_duplicates, _ = sorted(
        subjects.approximate_students_at_risk(
            attendance.union(attendance).repartition(5)
        ).collect()
    )
    assert algebra_with_duplicates[3:] == algebra[3:]


def test_refresh_upserts_only_affected_students_and_is_idempotent(
    spark, odd_log, tmp_path
):
    late_rows = [
        (11, 2, 1, 1, "Law", 0.1, NOON),
        (12, 500, 1, 1, "Law", 0.2, NOON),
        (13, None, 1, 1, "Law", 0.2, NOON),
    ]
    increment = make_input_table(spark, "attendance_series", late_rows)
    store = AttendanceFeatureStore(spark, str(tmp_path))
    store.initialise(odd_log)
    store.refresh(odd_log, increment)
    changes = store.table.read_batch(1).select("student_id", "change_kind")
    assert sorted(changes.collect()) == [(2, "updated"), (500, "inserted")]
    after_first_refresh = store.read().toArrow()
    store.refresh(odd_log, increment)
    assert_same_rows(store.read(), after_first_refresh)


def test_skip_missing_preserves_series_positions(spark):
    values = [0.0, None, 0.2, 0.3, math.nan, 0.5]
    rows = [(week, 1, 1, week, "Law", value, NOON) for week, value in enumerate(values)]
    attendance = make_input_table(spark, "attendance_series", rows)
    assert trends.trend(
        attendance, skip_missing=True
    ).first().att_trend == pytest.approx(0.1)
    assert trends.mid_dip(
        attendance, skip_missing=True
    ).first().att_mid_dip == pytest.approx(0)
    assert trends.recent_vs_early(attendance, 2, skip_missing=True).first() == (
        1,
        0.0,
        0.5,
        0.5,
    )
