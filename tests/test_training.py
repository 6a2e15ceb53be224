from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    least,
    lit,
    pmod,
    transform,
    when,
    xxhash64,
)

from cohortwatch.models import boosting, tuning
from cohortwatch.models.boosting import BoostedModels
from cohortwatch.models.logistic import LogisticModel
from cohortwatch.models.queries import logistic_meta_model
from cohortwatch.models.scoring import with_predicted_risk
from cohortwatch.models.settings import (
    BOOSTED_TREES,
    EXTRA_TREES,
    BoostingSettings,
    ForestSettings,
)
from cohortwatch.models.training import fit
from cohortwatch.models.trees import softmax
from cohortwatch.models.validation import (
    cross_validate,
    fold_splits,
    assign_folds,
    shuffle_students,
)
from cohortwatch.operators.matrices import to_list_array, to_matrix
from cohortwatch.scores.queries import meta_feature_matrix
from tests.support import (
    assert_same_rows,
    assert_valid_scores,
    macro_f1,
    to_probability_matrix,
)

LABELLED, UNLABELLED = 1500, 200
SMALL_FOREST = ForestSettings(trees=20)
SMALL_EXTRA_TREES = replace(EXTRA_TREES, trees=20, trees_per_part=10)
SHORT_BOOSTING = BoostingSettings(rounds=12, learning_rate=0.25)
ALL_LEARNERS = [SHORT_BOOSTING, SMALL_FOREST, SMALL_EXTRA_TREES]


def make_cohort(num_students, seed):
    """Generate six features and risk labels based on two; the rest hold noise, a constant and an outlier."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(num_students, 6)).round(3)
    features[:, 4], features[0, 5] = 7.0, 1e4
    noise = rng.normal(0, 0.5, num_students)
    return features, np.digitize(features[:, 0] + features[:, 1] + noise, [0.4, 1.5])


@pytest.fixture(scope="module")
def students(spark):
    num_students = LABELLED + UNLABELLED
    features, labels = make_cohort(num_students, seed=0)
    is_unlabelled = np.arange(num_students) >= LABELLED
    columns = {
        "roster": np.where(is_unlabelled, "test", "train"),
        "student_id": np.arange(num_students) * 3 - 10,
        "dropout_risk": pa.array(labels, pa.int32(), mask=is_unlabelled),
        "features": to_list_array(features),
    }
    return shuffle_students(spark.createDataFrame(pa.table(columns)))


def collect_labelled_arrays(students_df):
    table = students_df.dropna(subset="dropout_risk").toArrow().sort_by("student_id")
    return table, to_matrix(table["features"]), np.asarray(table["dropout_risk"])


def predict_probabilities(model, students_df):
    return to_probability_matrix(
        model.score(students_df).toArrow().sort_by("student_id")
    )


def extract_splits(model):
    if isinstance(model, BoostedModels):
        return model.rounds.sort("round_no").select("feature", "threshold").collect()
    lines = [
        line for forest, _ in model.parts for line in forest.toDebugString.splitlines()
    ]
    return [line for line in lines if "If" in line]


class TestFitting:
    def test_forest_leaf_probabilities_match_weighted_class_proportions(self, students):
        model = fit(students, ForestSettings(trees=1, max_depth=3, bootstrap=False))
        _, _, labels = collect_labelled_arrays(students)
        leaf_probs, leaf_ids = np.unique(
            predict_probabilities(model, students.dropna()), False, True, axis=0
        )
        assert len(leaf_probs) > 1
        for leaf_id, probabilities in enumerate(leaf_probs):
            weighted_counts = np.bincount(
                labels[leaf_ids == leaf_id], minlength=3
            ) / np.bincount(labels)
            np.testing.assert_allclose(
                probabilities, weighted_counts / weighted_counts.sum(), atol=1e-5
            )

    def test_stored_trees_reproduce_reported_training_loss(self, students):
        model = fit(assign_folds(students, 5), replace(BOOSTED_TREES, rounds=30))
        _, _, labels = collect_labelled_arrays(students)
        true_class_probs = predict_probabilities(model, students.dropna())[
            np.arange(LABELLED), labels
        ]
        last_round = model.rounds.filter("round_no = 30").first()
        assert last_round.train_loss == pytest.approx(-np.log(true_class_probs).mean())
        assert last_round.validation_loss is None

    @pytest.mark.parametrize("settings", ALL_LEARNERS)
    def test_corrupting_either_half_of_labels_changes_splits(self, students, settings):
        single_tree = replace(
            settings, **{"rounds" if settings is SHORT_BOOSTING else "trees": 1}
        )
        folds_df = assign_folds(students, 5)
        baseline_splits = extract_splits(fit(folds_df, single_tree))
        for parity in (0, 1):
            corrupted_label = (
                col("dropout_risk") + (pmod("student_id", 2) == parity).cast("int")
            ) % 3
            assert (
                extract_splits(
                    fit(
                        folds_df.withColumn("dropout_risk", corrupted_label),
                        single_tree,
                    )
                )
                != baseline_splits
            )

    @pytest.mark.parametrize("rare_value", [0, 1])
    @pytest.mark.parametrize("settings", ALL_LEARNERS)
    def test_learns_rare_binary_feature(self, students, settings, rare_value):
        is_rare = col("student_id") % 25 == 0
        flag = when(is_rare, rare_value).otherwise(1 - rare_value).cast("double")
        label = when(is_rare, 2).otherwise(least("dropout_risk", lit(1)))
        flagged_df = assign_folds(students.dropna(), 5).withColumns(
            {"features": array_append("features", flag), "dropout_risk": label}
        )
        scored_df = fit(flagged_df.filter("fold > 2"), settings).score(
            flagged_df.filter("fold <= 2")
        )
        is_misclassified = (col("predicted_risk") == 2) != is_rare
        assert with_predicted_risk(scored_df).filter(is_misclassified).isEmpty()

    @pytest.mark.parametrize("settings", ALL_LEARNERS)
    def test_trees_do_not_depend_on_partitioning(self, students, settings):
        folds_df = assign_folds(students, 5)
        assert extract_splits(fit(folds_df, settings)) == extract_splits(
            fit(folds_df.repartition(3), settings)
        )

    def test_boosting_samples_lowest_hashes_above_max_students(self, students):
        folds_df = assign_folds(students, 5).dropna()
        capped_model = fit(folds_df, replace(SHORT_BOOSTING, max_students=200))
        sample_df = folds_df.orderBy(xxhash64("student_id")).limit(200)
        assert extract_splits(capped_model) == extract_splits(
            fit(sample_df, SHORT_BOOSTING)
        )
        assert (
            macro_f1(with_predicted_risk(capped_model.score(folds_df)).toArrow()) > 0.6
        )

    def test_early_stopping_triggers_patience_rounds_after_best_round(self, students):
        model = fit(
            assign_folds(students, 5),
            BoostingSettings(learning_rate=0.5, min_leaf=2, patience=5),
        )
        history = model.rounds.sort("round_no").collect()
        best_round = np.argmin([row.validation_loss for row in history]) + 1
        assert [row.is_kept for row in history] == [True] * best_round + [False] * 5

    @pytest.mark.parametrize("size", [1, 3])
    def test_handles_tiny_training_sets(self, students, size):
        sample_df = students.filter(f"dropout_risk = 1 and shuffled_rank < {size}")
        scores_df = cross_validate(
            sample_df, dict(zip("abc", ALL_LEARNERS, strict=True)), 2
        )
        assert_valid_scores(with_predicted_risk(scores_df).toArrow())
        assert scores_df.count() == 3 * size

    def test_fit_without_labels_raises(self, students):
        with pytest.raises(ValueError, match="no labelled"):
            fit(students.filter("roster = 'test'"), SMALL_FOREST)

    @pytest.mark.parametrize("settings", ALL_LEARNERS)
    def test_save_load_round_trip_preserves_model(
        self, spark, students, tmp_path, settings
    ):
        model = fit(assign_folds(students, 5), settings)
        model.save(spark, str(tmp_path))
        loaded = type(model).load(spark, str(tmp_path))
        assert extract_splits(loaded) == extract_splits(model)
        np.testing.assert_array_equal(
            predict_probabilities(loaded, students),
            predict_probabilities(model, students),
        )


class TestDistributedBoosting:
    UNBOUNDED = BoostingSettings(
        rounds=2, learning_rate=0.5, max_depth=2, max_students=None
    )

    def test_matches_single_task_training(self, students):
        discretized_features = transform("features", lambda value: F.round(2 * value))
        folds_df = (
            assign_folds(students, 5)
            .dropna()
            .withColumn("features", discretized_features)
        )
        no_subsampling = replace(self.UNBOUNDED, row_share=1.0, feature_share=1.0)
        settings = replace(
            no_subsampling, rounds=6, max_depth=3, max_leaves=6, patience=3
        )
        models = BoostedModels.fit(
            [folds_df], [settings, replace(settings, max_students=LABELLED)]
        )
        losses_df = models.rounds.sort("fit", "round_no").select(
            "train_loss", "validation_loss"
        )
        np.testing.assert_allclose(*np.split(np.array(losses_df.collect()), 2))
        scores_table = models.score_sets([folds_df]).sort("fit", "student_id").toArrow()
        np.testing.assert_allclose(
            *np.split(to_probability_matrix(scores_table), 2), atol=1e-6
        )

    def test_trees_reproduce_reported_loss_regardless_of_partitioning(self, students):
        folds_df = assign_folds(students, 5)
        model = fit(folds_df, self.UNBOUNDED)
        assert extract_splits(model) == extract_splits(
            fit(folds_df.repartition(3), self.UNBOUNDED)
        )
        _, _, labels = collect_labelled_arrays(students)
        true_class_probs = predict_probabilities(model, students.dropna())[
            np.arange(LABELLED), labels
        ]
        last_round = model.rounds.filter("round_no = 2").first()
        assert last_round.train_loss == pytest.approx(-np.log(true_class_probs).mean())

    def test_predicts_uniform_probabilities_without_training_data(self, students):
        model = BoostedModels.fit(
            [assign_folds(students, 5).limit(0)], [self.UNBOUNDED]
        )
        np.testing.assert_allclose(predict_probabilities(model, students), 1 / 3)


class TestCrossValidation:
    @pytest.mark.parametrize("name", ["forest", "boosted"])
    def test_students_are_scored_out_of_fold(self, students, name):
        models = {
            "other": BoostingSettings(rounds=2),
            "forest": SMALL_FOREST,
            "boosted": SHORT_BOOSTING,
        }
        scores_df = cross_validate(students, models, 3).filter(
            col("model_name") == name
        )
        scores_table = scores_df.toArrow().sort_by("student_id")
        splits = fold_splits(assign_folds(students, 3), 3)
        fold_models = [fit(split.training, models[name]) for split in splits]
        fold_probs = np.array(
            [predict_probabilities(model, students) for model in fold_models]
        )
        expected = [
            (
                fold_probs[:, index].mean(axis=0)
                if fold is None
                else fold_probs[fold - 1, index]
            )
            for index, fold in enumerate(scores_table["fold"].to_pylist())
        ]
        assert scores_table["fold"].null_count == UNLABELLED
        np.testing.assert_allclose(
            to_probability_matrix(scores_table), expected, atol=1e-12
        )

    def test_held_out_labels_do_not_leak_into_training(self, students):
        corrupted_label = when(col("fold") == 2, 2).otherwise(col("dropout_risk"))
        corrupted_df = assign_folds(students, 2).withColumn(
            "dropout_risk", corrupted_label
        )
        models = {
            "boosted": replace(SHORT_BOOSTING, patience=3),
            "forest": SMALL_FOREST,
        }
        score_dfs = [
            cross_validate(df, models, 2).filter("fold = 2")
            for df in (students, corrupted_df)
        ]
        assert_same_rows(*[df.drop("dropout_risk") for df in score_dfs])

    def test_models_are_batched_to_fit_broadcast_limit(self, students, monkeypatch):
        models = {"first": SHORT_BOOSTING, "second": replace(SHORT_BOOSTING, seed=1)}
        expected = cross_validate(students, models, 2).toArrow()
        monkeypatch.setattr(boosting, "MAX_BROADCAST_BYTES", 25_000)
        assert_same_rows(cross_validate(students, models, 2), expected)
        monkeypatch.setattr(boosting, "MAX_BROADCAST_BYTES", 100)
        with pytest.raises(ValueError, match="too large to broadcast"):
            cross_validate(students, models, 2)


class TestTuning:
    @pytest.mark.parametrize(
        "search", [tuning.WEIGHTED_SEARCH, tuning.UNWEIGHTED_SEARCH]
    )
    def test_candidates_are_unique_and_cover_parameter_ranges(self, search):
        candidates = search.candidates()
        assert len(set(candidates)) == search.trials
        for name, param_range in search.spans.items():
            values = [getattr(candidate, name) for candidate in candidates]
            assert param_range.low <= min(values) <= param_range.at(0.05)
            assert param_range.at(0.95) <= max(values) <= param_range.high

    def test_search_does_not_select_underfitting_settings(self, students):
        search = tuning.Search(
            "leaves", 4, SHORT_BOOSTING, {"min_leaf": tuning.ParamRange(1, 400)}
        )
        trials = tuning.run_searches(students, [search], folds=2)
        best = tuning.best_trial(trials, "leaves")
        assert [len(trial.fold_f1) for trial in trials] == [2] * 4
        assert best.settings.min_leaf <= 200
        assert best.mean_f1 > min(trial.mean_f1 for trial in trials) + 0.2


class TestLogisticModel:
    @staticmethod
    def solve_by_newton(features, labels):
        """Minimize the model's objective with Newton's method and return the fitted probabilities."""
        classes, targets, counts = np.unique(
            labels, return_inverse=True, return_counts=True
        )
        weights = (len(labels) / (len(classes) * counts))[targets]
        inputs = np.column_stack([features, np.ones(len(labels))])
        l2_mask = np.tile([*[1.0] * features.shape[1], 0.0], len(classes))
        parameters = np.zeros(len(l2_mask))
        for _ in range(25):
            probs = softmax(inputs @ parameters.reshape(len(classes), -1).T)
            errors = (probs - np.eye(len(classes))[targets]) * weights[:, None]
            jacobian = probs[:, :, None] * (np.eye(len(classes)) - probs[:, None, :])
            hessian = np.einsum(
                "n,nab,ni,nj->aibj", weights, jacobian, inputs, inputs, optimize=True
            )
            hessian = hessian.reshape(len(l2_mask), -1) + np.diag(l2_mask)
            gradient = (errors.T @ inputs).ravel() + l2_mask * parameters
            parameters -= np.linalg.lstsq(hessian, gradient)[0]
        result = np.zeros((len(labels), 3))
        result[:, classes] = probs
        return result

    @pytest.mark.parametrize("classes", [(0, 1, 2), (0, 2), (1,)])
    def test_matches_newton_reference_solution(self, students, classes):
        subset_df = students.filter(col("dropout_risk").isin(*classes))
        _, features, labels = collect_labelled_arrays(subset_df)
        actual = predict_probabilities(LogisticModel.fit(subset_df), subset_df)
        np.testing.assert_allclose(
            actual, self.solve_by_newton(features, labels), atol=1e-3
        )

    def test_predicts_uniform_probabilities_without_labels(self, students):
        model = LogisticModel.fit(students.filter("roster = 'test'"))
        np.testing.assert_allclose(predict_probabilities(model, students), 1 / 3)

    @pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "odd_dir"])
    def test_converges_on_strongly_correlated_model_scores(
        self, spark, request, tables
    ):
        data_dir = request.getfixturevalue(tables)
        features_df = meta_feature_matrix(spark, data_dir).select(
            "student_id", col("scaled_features").alias("features")
        )
        table, features, labels = collect_labelled_arrays(
            logistic_meta_model(spark, data_dir).join(features_df, "student_id")
        )
        assert_valid_scores(table)
        np.testing.assert_allclose(
            to_probability_matrix(table),
            self.solve_by_newton(features, labels),
            atol=1e-3,
        )
