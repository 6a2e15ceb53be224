"""Tests for the model jobs with default hyperparameters, evaluated on held-out students."""

from __future__ import annotations

import json
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from cohortwatch.models import queries
from cohortwatch.models.boosting import BoostedModels
from cohortwatch.operators.matrices import to_matrix
from cohortwatch.plans.queries import dropout_risk_end_to_end, scaled_feature_vectors
from cohortwatch.scores.queries import equal_blend
from tests.support import assert_valid_scores, macro_f1

LABELLED, UNLABELLED = 1200, 300
HAS_LABEL = pc.field("dropout_risk").is_valid()


@pytest.mark.parametrize(
    "job",
    [
        queries.boosted_trees_risk,
        queries.whole_cohort_boosting,
        queries.random_forest_risk,
        queries.extra_trees_risk,
    ],
)
def test_single_models_generalise_to_stratified_holdout(spark, medium_dir, job):
    scored = job(spark, medium_dir).toArrow()
    held_out = scored.filter(pc.field("held_out"))
    assert_valid_scores(scored)
    assert len(scored) == LABELLED + UNLABELLED
    for label, count in Counter(scored["dropout_risk"].drop_null().to_pylist()).items():
        assert abs(held_out["dropout_risk"].to_pylist().count(label) - count / 5) < 1
    assert macro_f1(held_out) > 0.6


def test_early_stopping_keeps_best_round(spark, medium_dir, tmp_path):
    history = sorted(
        queries.boosted_early_stopping(spark, medium_dir, str(tmp_path)).collect()
    )
    best = min(history, key=lambda row: row.validation_loss)
    assert [row.round_no for row in history] == list(
        range(1, min(best.round_no + 100, 2000) + 1)
    )
    assert [row for row in history if row.is_best] == [best]
    assert best.validation_loss < 0.8 and history[-1].train_loss < history[
        0
    ].train_loss < np.log(3)
    assert (
        BoostedModels.load(spark, str(tmp_path / "classifier")).rounds.count()
        == best.round_no
    )


def test_hyperparameter_searches_list_all_trials_and_flag_best(spark, medium_dir):
    trials = queries.tune_boosted_trees(spark, medium_dir).toPandas()
    for name, num_trials in (("weighted", 40), ("unweighted", 30)):
        search = trials[trials["search_name"] == name]
        assert search["trial_no"].tolist() == list(range(1, num_trials + 1))
        assert search["max_leaves"].isna().all() == (name == "unweighted")
        np.testing.assert_allclose(search["fold_f1"].map(np.mean), search["mean_f1"])
        assert search.index[search["is_best"]].tolist() == [search["mean_f1"].idxmax()]
        assert search["mean_f1"].max() > 0.62


def test_oversampling_interpolates_nearest_neighbours_in_scaled_space(
    spark, medium_dir
):
    all_students = scaled_feature_vectors(spark, medium_dir).toArrow()
    labelled = all_students.filter(HAS_LABEL).sort_by("student_id")
    vectors = np.hstack(
        [to_matrix(labelled["features"]), to_matrix(labelled["topic_features"])]
    )
    labels = np.asarray(labelled["dropout_risk"])
    synthetic = queries.minority_oversample(spark, medium_dir).toArrow()
    base_idx, neighbour_idx = (
        np.searchsorted(labelled["student_id"], synthetic[name])
        for name in ("base_id", "neighbour_id")
    )
    gaps = np.asarray(synthetic["gap"])[:, None]
    interpolated = vectors[base_idx] + gaps * (
        vectors[neighbour_idx] - vectors[base_idx]
    )
    np.testing.assert_allclose(
        to_matrix(synthetic["features"]), interpolated, rtol=1e-9, atol=1e-9
    )
    assert len(set(np.bincount([*labels, *synthetic["dropout_risk"].to_pylist()]))) == 1
    for base, neighbour in zip(base_idx, neighbour_idx, strict=True):
        distances = np.square(vectors - vectors[base]).sum(axis=1)
        assert np.sum(distances[labels == labels[base]] < distances[neighbour]) <= 5


def test_oversampled_folds_score_real_students_only(spark, medium_dir):
    scored = queries.oversampled_cross_validation(spark, medium_dir).toArrow()
    assert_valid_scores(scored)
    assert len(scored) == len(scored["student_id"].unique()) == LABELLED
    students = scored.to_pandas()
    for (fold, num_real, num_synthetic), _ in students.groupby(
        ["fold", "real_rows", "synthetic_rows"]
    ):
        class_counts = students[students["fold"] != fold]["dropout_risk"].value_counts()
        assert (num_real, num_synthetic) == (
            class_counts.sum(),
            (class_counts.max() - class_counts).sum(),
        )
    assert macro_f1(scored) > 0.62


def test_end_to_end_run_writes_accurate_submission_and_report(
    spark, medium_dir, tmp_path
):
    scored = dropout_risk_end_to_end(spark, medium_dir, str(tmp_path)).toArrow()
    assert_valid_scores(scored)
    assert len(scored) == LABELLED + UNLABELLED
    submission_df = spark.read.csv(
        str(tmp_path / "submission"), header=True, inferSchema=True
    )
    unlabelled = scored.filter(~HAS_LABEL)
    predictions = (
        unlabelled.select(["student_id", "predicted_risk"]).to_pydict().values()
    )
    assert sorted(submission_df.collect()) == sorted(zip(*predictions, strict=True))

    report = json.loads((tmp_path / "report.json").read_text())
    assert report["inputs"]["students_train"] == {"rows": LABELLED, "columns": 18}
    assert set(report["best_settings"]) == {"boost_a", "boost_c"}
    assert len(report["classes_before_multipliers"]) == 6
    assert report["multipliers"]["macro_f1"] == pytest.approx(
        macro_f1(scored.filter(HAS_LABEL))
    )
    assert report["multipliers"]["macro_f1"] > 0.65
