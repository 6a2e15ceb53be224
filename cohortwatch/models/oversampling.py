"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al. 2002)."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, get, lit, xxhash64, zip_with

from cohortwatch.functions.numeric import uniform_hash
from cohortwatch.models.scoring import with_predicted_risk
from cohortwatch.models.settings import ForestSettings, TreeSettings
from cohortwatch.models.training import Split, require_labels, score_splits
from cohortwatch.models.validation import fold_splits, assign_folds
from cohortwatch.names import (
    FEATURES,
    FOLD,
    LABEL,
    PREDICTED,
    PROBABILITIES,
    RISK_CLASSES,
    SEED,
    STUDENT,
    VALIDATES,
)
from cohortwatch.operators.folds import (
    SHUFFLED_RANK,
    TRAINING_FOLDS,
    class_counts,
    shuffle_within_classes,
)
from cohortwatch.operators.neighbours import NEIGHBOURS, nearest_neighbours
from cohortwatch.operators.scaling import RobustScaler
from cohortwatch.session import run_concurrently
from cohortwatch.sources.scratch import materialize

NEIGHBOUR_COUNT = 5
# The synthetic rows already balance the classes, so the classifier needs no class weights.
OVERSAMPLED_FOREST = ForestSettings(trees=300, balanced=False)


def generate_synthetic_students(
    students: DataFrame, neighbour_count: int = NEIGHBOUR_COUNT, seed: int = SEED
) -> DataFrame:
    """Generate rows that bring each class with at least two students up to the majority class size.

    Each row interpolates by a random fraction ``gap`` from a random student of the class,
    ``base_id``, towards one of their nearest same-class neighbours, ``neighbour_id``. ``features``
    should be scaled so that distances are meaningful.
    """
    spark = students.sparkSession
    class_sizes = class_counts(students)
    majority_size = max(class_sizes.values(), default=0)
    minority_sizes = {
        risk: size for risk, size in class_sizes.items() if 2 <= size < majority_size
    }

    def draw_uniform(salt: str) -> Column:
        return uniform_hash(lit(seed), lit(salt), LABEL, "synthetic_no")

    def sample_base_ranks(risk: int) -> DataFrame:
        size = minority_sizes.get(risk, majority_size)
        row_numbers = spark.range(1, majority_size - size + 1).toDF("synthetic_no")
        labelled = row_numbers.withColumn(LABEL, lit(risk))
        return labelled.withColumn(SHUFFLED_RANK, floor(draw_uniform("base") * size))

    def select_features(role: str) -> DataFrame:
        return students.select(
            col(STUDENT).alias(f"{role}_id"), col(FEATURES).alias(role)
        )

    students = students.filter(col(LABEL).isin(list(minority_sizes)))
    base_students = shuffle_within_classes(students.select(STUDENT, LABEL), seed).join(
        nearest_neighbours(students, minority_sizes, neighbour_count), STUDENT
    )
    neighbour = get(
        NEIGHBOURS, floor(draw_uniform("neighbour") * F.size(NEIGHBOURS)).cast("int")
    )
    gap = col("gap")
    interpolated = zip_with(
        "base", "neighbour", lambda start, end: start + gap * (end - start)
    )
    return (
        reduce(DataFrame.unionByName, map(sample_base_ranks, RISK_CLASSES))
        .join(base_students, [LABEL, SHUFFLED_RANK])
        .withColumns(
            {
                "base_id": col(STUDENT),
                "neighbour_id": neighbour,
                "gap": draw_uniform("gap"),
            }
        )
        .join(select_features("base"), "base_id")
        .join(select_features("neighbour"), "neighbour_id")
        .select(
            LABEL,
            "synthetic_no",
            "base_id",
            "neighbour_id",
            "gap",
            interpolated.alias(FEATURES),
        )
    )


def cross_validate_oversampled(
    students: DataFrame,
    width: int,
    settings: TreeSettings = OVERSAMPLED_FOREST,
    num_folds: int = TRAINING_FOLDS,
) -> DataFrame:
    """Return out-of-fold scores for ``shuffle_students`` output with ``width`` features.

    Neighbours, synthetic rows and scaling are all computed from the training folds only.
    Oversampling before the split would leak held-out students into training via the synthetic rows.
    """
    splits = fold_splits(assign_folds(require_labels(students), num_folds), num_folds)

    def score_fold(split: Split) -> DataFrame:
        balanced = oversampled(split, width)
        real_count = split.training.count()
        row_counts = {
            "real_rows": real_count,
            "synthetic_rows": balanced.training.count() - real_count,
        }
        scored = with_predicted_risk(
            score_splits([balanced], {"oversampled": settings})
        )
        count_columns = [
            lit(count).cast("long").alias(name) for name, count in row_counts.items()
        ]
        return scored.select(
            STUDENT, LABEL, FOLD, *count_columns, *PROBABILITIES, PREDICTED
        )

    scores = run_concurrently(
        students.sparkSession, [partial(score_fold, split) for split in splits]
    )
    return reduce(DataFrame.unionByName, scores)


def oversampled(split: Split, width: int) -> Split:
    """Oversample the training set, then scale it and the held-out set with a scaler fitted on it."""

    def fit_scaling(df: DataFrame) -> Column:
        return RobustScaler.fit(df, col(FEATURES), width).apply(col(FEATURES))

    scaled_features = fit_scaling(split.training)
    real = split.training.select(
        STUDENT, LABEL, VALIDATES, scaled_features.alias(FEATURES)
    )
    real = materialize(real, "scaled-students")
    synthetic_id = xxhash64(LABEL, "synthetic_no").cast(real.schema[STUDENT].dataType)
    synthetic = generate_synthetic_students(real).select(
        synthetic_id, LABEL, lit(False), FEATURES
    )
    balanced = materialize(real.union(synthetic), "balanced-students")
    rescaled = fit_scaling(balanced)
    held_out = split.unseen.withColumn(FEATURES, scaled_features)
    return Split(
        balanced.withColumn(FEATURES, rescaled), held_out.withColumn(FEATURES, rescaled)
    )
