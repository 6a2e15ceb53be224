from __future__ import annotations

import json

import pytest

from cohortwatch import limits
from cohortwatch.operators.small_tables import local_table
from cohortwatch.scores import blending, evaluation, multipliers, pseudo_labels
from cohortwatch.scores.meta_features import fold_scaler_statistics, meta_features
from cohortwatch.scores.submission import write_submission
from tests.support import make_input_table, session_settings

SCORED_SCHEMA = "dropout_risk int, p_low double, p_medium double, p_high double"


def test_ties_resolve_to_lowest_class(spark):
    rows = [(0, 0.4, 0.4 + 1e-13, 0.2), (1, 0.0, 0.5, 0.5), (2, 0.0, 0.5, 0.5 + 1e-9)]
    predictions = blending.with_predicted_risk(
        local_table(spark, rows, SCORED_SCHEMA)
    ).collect()
    assert [row.predicted_risk for row in predictions] == [0, 1, 2]


def test_macro_f1_includes_absent_classes(spark):
    scored_df = local_table(
        spark,
        [(0, 1.0, 0.0, 0.0), (1, 0.0, 1.0, 0.0), (None, 0.0, 0.0, 1.0)],
        SCORED_SCHEMA,
    )
    assert evaluation.macro_f1_by(scored_df).first() == pytest.approx((2, 2 / 3, 1))


def test_tied_multipliers_resolve_to_smallest(spark):
    scored_df = local_table(spark, [(1, 0.51, 0.49, 0.0)], SCORED_SCHEMA)
    best = multipliers.select_best_point(multipliers.search(scored_df))
    assert (best.medium_percent, best.high_percent) == (105, 90)


def test_jobs_handle_empty_labels(spark):
    scores_df = make_input_table(
        spark, "prior_scores", [(1, "forest", 1, 0.2, 0.3, 0.5)]
    )
    empty_labels_df = make_input_table(spark, "prior_outcomes", [])
    assert meta_features(scores_df, empty_labels_df).collect() == [
        (1, None, [0.2, 0.3, 0.5], None, [2])
    ]
    assert fold_scaler_statistics(scores_df, empty_labels_df).isEmpty()
    cv_results = multipliers.cross_validate_multipliers(
        scores_df, empty_labels_df
    ).collect()
    assert [row[1:] for row in cv_results] == [(90, 90, 0, 0, 0, 0)] * 2
    report = evaluation.classification_report(
        blending.join_labels(scores_df, empty_labels_df)
    ).collect()
    assert [row[1:] for row in report] == [(0, 0, 0, 0)] * 6


def test_scaler_statistics_are_null_without_scores_from_other_folds(spark):
    scores_df = make_input_table(
        spark, "prior_scores", [(1, "forest", 4, 0.2, 0.3, 0.5)]
    )
    stats_df = fold_scaler_statistics(
        scores_df, make_input_table(spark, "prior_outcomes", [(1, 0)])
    )
    assert sorted(stats_df.collect()) == [
        (4, "forest", risk, 0, None, None, None, None) for risk in range(3)
    ]


@pytest.mark.parametrize(("confident", "added"), [(100, 0), (101, 101)])
def test_pseudo_labels_require_more_than_100_confident_predictions(
    spark, confident, added
):
    rows = [
        (student_id, "forest", 1, 0.05, 0.1, 0.85)
        for student_id in range(confident + 1)
    ]
    labels = pseudo_labels.build_training_set(
        make_input_table(spark, "prior_scores", rows),
        make_input_table(spark, "prior_outcomes", [(0, 0)]),
    ).collect()
    assert [row.dropout_risk for row in labels if row.label_source == "true"] == [0]
    assert [row.dropout_risk for row in labels if row.label_source == "pseudo"] == [
        2
    ] * added
    assert sum(row.class_weight for row in labels) == pytest.approx(len(labels))


def test_deduplication_keeps_partitions_within_row_limit(spark):
    rows = [(student_id, "forest", 1, 0.2, 0.3, 0.5) for student_id in range(1000)]
    with session_settings(spark, {limits.TASK_ROWS: 100}):
        deduped_df = blending.deduplicate_scores(
            make_input_table(spark, "prior_scores", rows * 2)
        )
    partition_sizes = dict(
        deduped_df.selectExpr("spark_partition_id() task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(partition_sizes.values()) == 1000 and max(partition_sizes.values()) <= 100
    )
