"""Class-balanced multinomial logistic regression, fitted with Spark ML."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    exp,
    lit,
    size,
    zip_with,
)

from cohortwatch.functions.constants import double_array_literal
from cohortwatch.names import FEATURES, LABEL, PROBABILITIES, RISK_CLASSES
from cohortwatch.operators.folds import balanced_weights, class_counts

# Regularisation zeroes components whose summed squared deviations are below this times the penalty.
_NEGLIGIBLE_SCATTER = 1e-3


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: ``steps`` adds decorrelated ``coordinates`` along the columns of ``axes``.

    Rotating changes neither the loss nor the penalty, but base model scores are so correlated that
    the optimiser needs several times as many passes over the data without it. Label values are unused.
    """

    steps: PipelineModel
    axes: np.ndarray

    @classmethod
    def fit(cls, students: DataFrame, penalty: float = 1.0) -> Rotation:
        labelled = students.filter(col(LABEL).isNotNull())
        num_rows, num_features = labelled.agg(count("*"), F.max(size(FEATURES))).first()
        vectors = labelled.select(array_to_vector(FEATURES).alias(FEATURES))
        pca = PCA(k=num_features, inputCol=FEATURES, outputCol="rotated").fit(vectors)
        variances = (
            pca.transform(vectors)
            .select(Summarizer.variance(col("rotated")))
            .first()[0]
        )
        components = np.flatnonzero(
            variances.toArray() * num_rows > _NEGLIGIBLE_SCATTER * penalty
        ).tolist()
        slicer = VectorSlicer(
            inputCol="rotated", outputCol="coordinates", indices=components or [0]
        )
        return cls(
            PipelineModel([pca, slicer]), pca.pc.toArray()[:, slicer.getIndices()]
        )


@dataclass(frozen=True)
class LogisticModel:
    """A row of coefficients and an intercept for each of the ``classes`` seen in training.

    With fewer than two observed classes, as in a fold of a tiny cohort, ``classes`` are equally likely.
    """

    classes: list[int]
    coefficients: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        students: DataFrame,
        penalty: float = 1.0,
        max_iterations: int = 1000,
        tolerance: float = 1e-7,
        rotation: Rotation | None = None,
    ) -> LogisticModel:
        """Minimise the class-weighted log loss, summed over the labelled rows, plus ``penalty``
        times half the squared coefficients. Features are not standardised and intercepts are not
        regularised. Fits on subsets of the same students can reuse one ``rotation``.
        """
        counts = class_counts(students)
        classes = sorted(counts)
        num_rows = sum(counts.values())
        if len(classes) < 2:
            return cls(classes or list(RISK_CLASSES))
        training = students.filter(col(LABEL).isNotNull()).select(
            array_to_vector(FEATURES).alias(FEATURES),
            (array_position(lit(classes), col(LABEL)) - 1).alias("label"),
            double_array_literal(balanced_weights(counts))[col(LABEL)].alias("weight"),
        )
        rotation = rotation or Rotation.fit(students, penalty)
        # Spark divides the loss by the total weight (the row count), so scale the penalty to match.
        model = LogisticRegression(
            family="multinomial",
            featuresCol="coordinates",
            weightCol="weight",
            regParam=penalty / num_rows,
            standardization=False,
            maxIter=max_iterations,
            tol=tolerance,
        ).fit(rotation.steps.transform(training))
        coefficients = model.coefficientMatrix.toArray() @ rotation.axes.T
        return cls(classes, coefficients, model.interceptVector.toArray())

    def score(self, students: DataFrame) -> DataFrame:
        """Replace ``features`` with the three class probabilities. Unseen classes get 0."""
        margins = array(*map(self._margin, RISK_CLASSES))
        exp_margins = [
            exp(col(FEATURES)[risk] - array_max(FEATURES)) for risk in RISK_CLASSES
        ]
        probabilities = {
            name: value / sum(exp_margins)
            for name, value in zip(PROBABILITIES, exp_margins, strict=True)
        }
        return (
            students.withColumn(FEATURES, margins)
            .withColumns(probabilities)
            .drop(FEATURES)
        )

    def _margin(self, risk: int) -> Column:
        if risk not in self.classes:
            return lit(-np.inf)
        if self.coefficients is None:
            return lit(0.0)
        row = self.classes.index(risk)
        terms = zip_with(
            FEATURES,
            double_array_literal(self.coefficients[row].tolist()),
            lambda x, c: x * c,
        )
        return aggregate(
            terms, lit(float(self.intercepts[row])), lambda acc, x: acc + x
        )
