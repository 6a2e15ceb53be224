from __future__ import annotations

import math

import pytest

from cohortwatch.operators.small_tables import local_table
from cohortwatch.roster import queries
from cohortwatch.roster.codes import CategoryCodes
from cohortwatch.roster.columns import align_to_schema, union_rosters, role_of
from cohortwatch.roster.features import build_features
from cohortwatch.sources.tables import read_table
from tests.support import assert_within_rank_error, collect_by_student


def test_column_roles_are_inferred_by_type_then_name(spark):
    schema = (
        "student_id long, grade_band string, Final_CGPA double, "
        "attend_score int, Attended int, age int"
    )
    roles = [role_of(field) for field in local_table(spark, [], schema).schema]
    assert roles == ["id", "category", "grade", "grade", "attendance", "numeric"]


def test_features_adapt_to_different_roster_schema(spark):
    rows = [
        (1, 10.0, math.nan, 30, True),
        (2, None, None, None, None),
        (3, 0.1, 0.1, None, False),
    ]
    roster_df = local_table(
        spark,
        rows,
        "student_id long, `gpa.1` double, gpa2 double, marks int, hostel boolean",
    )
    features_df = build_features(union_rosters(roster_df))
    students = collect_by_student(features_df)
    assert "risk_score" not in features_df.columns
    improving, ungraded = students[1], students[2]
    assert (
        improving.grade_trend,
        improving.grade_median,
        improving.grade_improving,
    ) == (20, 20, 1)
    assert (ungraded.grade_mean, ungraded.grade_std, ungraded.grade_failing_count) == (
        None,
        0,
        0,
    )
    assert students[3].grade_improving == 0


def test_alignment_zero_fills_missing_columns_drops_extras_and_preserves_nulls(spark):
    training_df = local_table(
        spark, [], "student_id long, age int, income double, town string"
    )
    drifted_df = local_table(
        spark, [("x", None, 1, 7)], "town string, age long, batch int, student_id int"
    )
    aligned_df = align_to_schema(drifted_df, training_df.schema)
    assert aligned_df.dtypes == training_df.dtypes
    assert aligned_df.collect() == [(7, None, 0.0, "x")]


def test_unseen_category_gets_next_unused_code(spark):
    schema = "student_id long, `home.town` string"
    encoder = CategoryCodes.fit(
        local_table(spark, enumerate(["b", "a", None, "a"]), schema)
    )
    encoded_df = encoder.apply(
        local_table(spark, enumerate(["a", "nan", None, "A", "b"]), schema)
    )
    assert [code for _, code in sorted(encoded_df.collect())] == [0, 2, 2, 3, 1]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    roster_pdf = read_table(spark, data_dir, "students_train").toPandas()
    rows = queries.approx_scaler_stats(spark, data_dir).collect()
    assert len(rows) == 12
    for row in rows:
        values = roster_pdf[row.column_name].dropna().to_numpy()
        assert (row.value_count, row.missing_count) == (
            len(values),
            len(roster_pdf) - len(values),
        )
        for estimate, quantile in ((row.q25, 0.25), (row.q50, 0.5), (row.q75, 0.75)):
            assert_within_rank_error(estimate, values, quantile, 0.001)


def test_every_labelled_student_gets_stratified_cv_and_tuning_folds(spark, medium_dir):
    folds_pdf = queries.stratified_folds(spark, medium_dir).toPandas()
    labelled_df = read_table(spark, medium_dir, "students_train")
    assert folds_pdf["student_id"].nunique() == len(folds_pdf) == labelled_df.count()
    for fold_col, num_folds in (("fold", 10), ("tuning_fold", 5)):
        fold_sizes = folds_pdf.groupby(["dropout_risk", fold_col]).size().unstack()
        assert list(fold_sizes.columns) == list(range(1, num_folds + 1))
        assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
