"""Model validation with an 80/20 holdout split or k-fold cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortwatch.limits import compute_bound_partition_count
from cohortwatch.models.scoring import average_fold_scores, with_predicted_risk
from cohortwatch.models.settings import TreeSettings
from cohortwatch.models.training import Split, fit, require_labels, score_splits
from cohortwatch.names import (
    FOLD,
    LABEL,
    MODEL,
    PREDICTED,
    PROBABILITIES,
    ROSTER,
    SEED,
    STUDENT,
    VALIDATES,
)
from cohortwatch.operators.folds import (
    fold_number,
    is_validation_row,
    with_shuffled_rank,
)
from cohortwatch.report import Report
from cohortwatch.scores import evaluation
from cohortwatch.session import run_concurrently
from cohortwatch.sources.scratch import materialize

HELD_OUT = "held_out"
# The holdout set is the first of five folds.
_FIFTHS, _HELD_OUT_FIFTH = 5, 1


def shuffle_students(students: DataFrame, seed: int = SEED) -> DataFrame:
    """Add the ``shuffled_rank`` column used by every split below, and materialize the result."""
    ranked = with_shuffled_rank(
        students.repartition(compute_bound_partition_count(students), STUDENT), seed
    )
    return materialize(ranked, "shuffled-students")


def assign_folds(students: DataFrame, folds: int) -> DataFrame:
    """Add the ``fold`` and ``validates`` training columns to the output of ``shuffle_students``."""
    return students.withColumns(
        {FOLD: fold_number(folds), VALIDATES: is_validation_row()}
    )


def with_holdout_split(students: DataFrame) -> DataFrame:
    """Apply ``assign_folds`` and flag a stratified 20% sample as ``held_out``."""
    return assign_folds(students, _FIFTHS).withColumn(
        HELD_OUT, col(FOLD).eqNullSafe(_HELD_OUT_FIFTH)
    )


def held_out_scores(students: DataFrame, settings: TreeSettings) -> DataFrame:
    """Train on 80% of the labelled rows from ``shuffle_students`` and score all students."""
    flagged = with_holdout_split(students)
    scored = with_predicted_risk(
        fit(flagged.filter(~col(HELD_OUT)), settings).score(flagged)
    )
    return scored.select(ROSTER, STUDENT, HELD_OUT, LABEL, *PROBABILITIES, PREDICTED)


def fold_splits(students: DataFrame, folds: int) -> list[Split]:
    """Build one train/test split per fold.

    Each trains on the labelled students outside the fold, and scores the fold plus any students
    with no fold.
    """
    labelled = students.filter(col(LABEL).isNotNull())
    fold = col(FOLD)
    return [
        Split(
            labelled.filter(~fold.eqNullSafe(k)),
            students.filter(fold.isNull() | (fold == k)),
        )
        for k in range(1, folds + 1)
    ]


def cross_validate(
    students: DataFrame,
    models: Mapping[str, TreeSettings],
    folds: int,
    prepare: Callable[[Split], Split] | None = None,
) -> DataFrame:
    """Return out-of-fold scores, one row per student and ``model_name``.

    ``students`` must come from ``shuffle_students``. Students without a rank have no fold and get
    the mean of the fold models' scores. If they have a label, such as a pseudo-label, they are also
    included in every training set. ``prepare`` optionally transforms each split, e.g. to oversample.
    """
    require_labels(students)
    splits = fold_splits(assign_folds(students, folds), folds)
    if prepare is not None:
        splits = run_concurrently(
            students.sparkSession, [partial(prepare, s) for s in splits]
        )
    return average_fold_scores(score_splits(splits, models))


def report_folds(scores: DataFrame, report: Report) -> None:
    """Report per-fold and overall macro F1 for each model scored by ``cross_validate``."""
    report.add("fold_macro_f1", evaluation.evaluate_by_fold(scores))
    report.add("model_macro_f1", evaluation.macro_f1_by(scores, MODEL))
