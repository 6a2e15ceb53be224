"""End-to-end pipeline that reads rosters, attendance and notes and writes a submission."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortwatch.functions.probabilities import from_array, alias_probabilities
from cohortwatch.models import tuning
from cohortwatch.models.oversampling import oversampled
from cohortwatch.models.self_training import refine_with_pseudo_labels
from cohortwatch.models.settings import (
    BASE_MODELS,
    EARLY_STOPPED_TREES,
    STACKING_BOOSTER,
    TreeSettings,
)
from cohortwatch.models.stacking import stack
from cohortwatch.models.validation import cross_validate, report_folds
from cohortwatch.names import LABEL, ROSTER, SEED, STUDENT
from cohortwatch.operators.folds import TRAINING_FOLDS, class_sizes
from cohortwatch.plans.feature_matrix import FeatureOptions, join_features
from cohortwatch.plans.inputs import StudentRecords, WordLists
from cohortwatch.report import Report
from cohortwatch.scores import submission
from cohortwatch.scores.evaluation import classification_report
from cohortwatch.sources.exports import Exports, import_exports
from cohortwatch.sources.scratch import create_temp_folder
from cohortwatch.sources.tables import read_table

_INPUTS = ("students_train", "students_test", "attendance_series", "counsellor_notes")


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a pipeline run.

    Attributes:
        searches: Hyperparameter search per base model; the best trial replaces its settings.
        oversample: Train all base models with class weights, on folds that are balanced with
            synthetic samples and then rescaled.
        hard_predictions: Also pass each base model's predicted class to the meta-learners.
        shown: Features to return alongside the scores, with their values before imputation.
    """

    base_models: Mapping[str, TreeSettings] = field(default_factory=lambda: BASE_MODELS)
    searches: Mapping[str, tuning.Search] = field(
        default_factory=lambda: {
            "boost_a": tuning.WEIGHTED_SEARCH,
            "boost_c": tuning.UNWEIGHTED_SEARCH,
        }
    )
    stacking_booster: TreeSettings = STACKING_BOOSTER
    retrained_model: TreeSettings = EARLY_STOPPED_TREES
    folds: int = TRAINING_FOLDS
    seed: int = SEED
    features: FeatureOptions = FeatureOptions()
    oversample: bool = False
    hard_predictions: bool = False
    shown: Sequence[str] = ()


FULL_METHOD = RunSettings(
    features=FeatureOptions(
        extra_features=True, full_rule_sentiment=True, fit_text_on_labelled=True
    ),
    oversample=True,
    hard_predictions=True,
)


def predict_dropout_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: RunSettings | None = None,
    word_lists_dir: str | None = None,
) -> DataFrame:
    """Build features, tune, cross-validate, stack, self-train and choose class multipliers.

    Writes ``submission`` and ``report.json`` to ``output_dir`` and returns every student's final
    scores. Scores for labelled students are out-of-fold.
    """
    settings = settings or RunSettings()
    report = Report()
    train_df = read_table(spark, data_dir, "students_train")
    report.add(
        "inputs", {name: _shape(read_table(spark, data_dir, name)) for name in _INPUTS}
    )
    report.add("class_weights", class_sizes(train_df))
    options = {
        "oversample": settings.oversample,
        "hard_predictions": settings.hard_predictions,
    }
    report.add("choices", asdict(settings.features) | options)

    word_lists = WordLists.read(spark, word_lists_dir or data_dir)
    matrix = join_features(
        StudentRecords.read(spark, data_dir),
        word_lists,
        settings.seed,
        settings.features,
    )
    report.add("features", matrix.layout.names)
    students = matrix.imputed().rows

    models = {**settings.base_models, **_tune_models(students, settings, report)}
    oversampler = None
    if settings.oversample:
        models = {name: replace(model, balanced=True) for name, model in models.items()}
        oversampler = partial(oversampled, width=len(matrix.layout.names))
    base_scores = cross_validate(students, models, settings.folds, oversampler)
    report_folds(base_scores, report)

    stacking_args = settings.stacking_booster, settings.hard_predictions, settings.seed
    stacked = stack(base_scores, train_df, report, *stacking_args)
    initial = stacked.withColumnRenamed("p_stacked", "p_first")
    refined = refine_with_pseudo_labels(
        students, initial, report, settings.retrained_model, settings.folds
    )
    final = refined.select(
        ROSTER, STUDENT, LABEL, *alias_probabilities(from_array(col("p_final")))
    )
    report.add("classes_before_multipliers", classification_report(final))

    predictions = submission.tune_and_predict(final, report)
    submission.write_submission(
        submission.select_submission_rows(predictions), output_dir, report
    )
    report.save(spark, output_dir)
    if not settings.shown:
        return predictions
    score_cols = predictions.drop(ROSTER, STUDENT, LABEL).columns
    enriched_df = predictions.join(matrix.scalars(settings.shown), STUDENT)
    return enriched_df.select(ROSTER, STUDENT, LABEL, *settings.shown, *score_cols)


def predict_from_exports(
    spark: SparkSession,
    exports: Exports,
    output_dir: str,
    settings: RunSettings | None = None,
    word_lists_dir: str | None = None,
) -> DataFrame:
    """Import a college's four CSV exports and run ``predict_dropout_risk`` on them."""
    staging_dir = create_temp_folder(spark, "imported-tables")
    import_exports(spark, exports, staging_dir)
    return predict_dropout_risk(
        spark, staging_dir, output_dir, settings, word_lists_dir
    )


def _shape(df: DataFrame) -> dict[str, int]:
    return {"rows": df.count(), "columns": len(df.columns)}


def _tune_models(
    students: DataFrame, settings: RunSettings, report: Report
) -> dict[str, TreeSettings]:
    if not settings.searches:
        return {}
    trials = tuning.run_searches(
        students, list(settings.searches.values()), seed=settings.seed
    )
    best_trials = {
        name: tuning.best_trial(trials, search.name)
        for name, search in settings.searches.items()
    }
    summary = {
        name: {**asdict(trial), "mean_f1": trial.mean_f1}
        for name, trial in best_trials.items()
    }
    report.add("best_settings", summary)
    return {name: trial.settings for name, trial in best_trials.items()}
