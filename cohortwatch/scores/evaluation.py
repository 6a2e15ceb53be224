"""Classification metrics, always computed over all three classes, with 0/0 defined as 0."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline_outer,
    lit,
    map_from_arrays,
    struct,
)

from cohortwatch.functions.numeric import ratio_or_zero
from cohortwatch.functions.probabilities import (
    from_array,
    mean_probabilities,
    alias_probabilities,
)
from cohortwatch.names import (
    FOLD,
    LABEL,
    MODEL,
    PREDICTED,
    RISK_CLASSES,
    RISK_NAMES,
    STUDENT,
)
from cohortwatch.scores import blending


def _count_confusion_cell(actual: int, predicted: int) -> Column:
    return count_if((col(LABEL) == actual) & (col(PREDICTED) == predicted))


@dataclass(frozen=True)
class _ClassMetrics:
    """Aggregate expressions for one class, over ``dropout_risk`` and ``predicted_risk``."""

    risk: int

    def support(self) -> Column:
        return count_if(col(LABEL) == self.risk)

    def precision(self) -> Column:
        return ratio_or_zero(self._hits(), self._predictions())

    def recall(self) -> Column:
        return ratio_or_zero(self._hits(), self.support())

    def f1(self) -> Column:
        return ratio_or_zero(2 * self._hits(), self.support() + self._predictions())

    def _hits(self) -> Column:
        return _count_confusion_cell(self.risk, self.risk)

    def _predictions(self) -> Column:
        return count_if(col(PREDICTED) == self.risk)


_CLASSES = [_ClassMetrics(risk) for risk in RISK_CLASSES]


def macro_f1() -> Column:
    """Return the unweighted mean of per-class F1 as an aggregate. Spark ML weights by support."""
    return reduce(add, [metrics.f1() for metrics in _CLASSES]) / len(_CLASSES)


def recall(risk: int) -> Column:
    return _ClassMetrics(risk).recall()


def accuracy() -> Column:
    return ratio_or_zero(count_if(col(LABEL) == col(PREDICTED)), count("*"))


def macro_f1_by(scored_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``student_count``, ``macro_f1`` and ``accuracy`` of labelled rows by ``keys``."""
    return (
        blending.with_predicted_risk(scored_df.filter(col(LABEL).isNotNull()))
        .groupBy(*keys)
        .agg(
            count("*").alias("student_count"),
            macro_f1().alias("macro_f1"),
            accuracy().alias("accuracy"),
        )
    )


def macro_f1_by_stage(scored_df: DataFrame, stages: Sequence[str]) -> DataFrame:
    """Compute the ``macro_f1_by`` metrics for each probability array column in ``stages``."""
    by_stage = map_from_arrays(lit(list(stages)), array(*stages))
    long_df = scored_df.select(
        LABEL, explode(by_stage).alias("stage", "probabilities")
    ).dropna()
    probabilities = alias_probabilities(from_array(col("probabilities")))
    return macro_f1_by(long_df.select("stage", LABEL, *probabilities), "stage")


def evaluate_by_model(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute each model's macro F1 and accuracy across all folds."""
    return macro_f1_by(
        blending.join_labels(blending.average_scores_by_model(scores), outcomes), MODEL
    )


def evaluate_by_fold(labelled_df: DataFrame) -> DataFrame:
    """Compute per-fold macro F1 for each model and for the equal blend.

    Expects deduplicated scores joined to their labels.
    """
    blend_df = labelled_df.groupBy(STUDENT, FOLD, LABEL).agg(
        *alias_probabilities(mean_probabilities())
    )
    blend_f1 = macro_f1_by(blend_df, FOLD).select(
        FOLD, col("macro_f1").alias("blend_macro_f1")
    )
    return macro_f1_by(labelled_df, FOLD, MODEL).drop("accuracy").join(blend_f1, FOLD)


def classification_report(scored_df: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    total = count("*")
    supports = [metrics.support() for metrics in _CLASSES]
    by_class = [
        (metrics.precision(), metrics.recall(), metrics.f1()) for metrics in _CLASSES
    ]
    by_metric = list(zip(*by_class, strict=True))

    def weighted_average(values: tuple[Column, ...]) -> Column:
        weighted_values = [
            value * support for value, support in zip(values, supports, strict=True)
        ]
        return ratio_or_zero(reduce(add, weighted_values), total)

    report_rows = [
        *zip([f"{name} Risk" for name in RISK_NAMES], by_class, supports, strict=True),
        ("accuracy", [accuracy()] * len(by_metric), total),
        (
            "macro avg",
            [reduce(add, values) / len(values) for values in by_metric],
            total,
        ),
        ("weighted avg", [weighted_average(values) for values in by_metric], total),
    ]
    structs = [
        struct(
            lit(title).alias("report_row"),
            precision.alias("precision_score"),
            recall.alias("recall_score"),
            f1.alias("f1_score"),
            support.alias("support"),
        )
        for title, (precision, recall, f1), support in report_rows
    ]
    predictions = blending.with_predicted_risk(scored_df.filter(col(LABEL).isNotNull()))
    return predictions.agg(array(*structs).alias("lines")).select(inline_outer("lines"))


def confusion_counts(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each model's 3x3 confusion matrix, with each cell's share of its true class."""

    def build_cell(actual: _ClassMetrics, predicted: int) -> Column:
        student_count = _count_confusion_cell(actual.risk, predicted)
        return struct(
            lit(actual.risk).alias(LABEL),
            lit(predicted).alias(PREDICTED),
            student_count.alias("student_count"),
            ratio_or_zero(student_count, actual.support()).alias("share_of_class"),
        )

    cells = [
        build_cell(actual, predicted)
        for actual in _CLASSES
        for predicted in RISK_CLASSES
    ]
    labelled_df = blending.join_labels(
        blending.average_scores_by_model(scores), outcomes
    )
    predictions = blending.with_predicted_risk(labelled_df)
    matrices = predictions.groupBy(MODEL).agg(array(*cells).alias("cells"))
    return matrices.select(MODEL, inline_outer("cells"))
