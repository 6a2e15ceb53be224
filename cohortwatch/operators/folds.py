"""Seeded, class-stratified splits and balanced class weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from cohortwatch.names import LABEL, RISK_CLASSES, SEED, STUDENT
from cohortwatch.operators.ordered import GROUP_SIZE, POSITION, with_positions
from cohortwatch.operators.small_tables import collect_rows

SHUFFLED_RANK = "shuffled_rank"
TRAINING_FOLDS = 10
TUNING_FOLDS = 5


def shuffle_within_classes(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``shuffled_rank``, each student's 0-based pseudorandom rank within their class.

    Rows are ordered by a hash of the seed and student ID, so ranks do not depend on data layout.
    """
    hashed_df = labelled_df.withColumn("_draw", xxhash64(lit(seed), STUDENT))
    ranked_df = with_positions(hashed_df, [LABEL], ["_draw", STUDENT])
    return ranked_df.withColumnRenamed(POSITION, SHUFFLED_RANK).drop(
        "_draw", GROUP_SIZE
    )


def with_shuffled_rank(students: DataFrame, seed: int = SEED) -> DataFrame:
    """Join the ranks from ``shuffle_within_classes`` to a wide table; unlabelled rows get null."""
    labels = students.filter(col(LABEL).isNotNull()).select(STUDENT, LABEL)
    return students.join(
        shuffle_within_classes(labels, seed).drop(LABEL), STUDENT, "left"
    )


def fold_number(num_folds: int) -> Column:
    """Assign shuffled students to folds 1 to ``num_folds``, round-robin within each class.

    Each round is offset by one more fold, so that 5-fold and 10-fold splits are not nested.
    """
    return expr(
        f"int(({SHUFFLED_RANK} + {SHUFFLED_RANK} div {num_folds}) % {num_folds}) + 1"
    )


def is_validation_row() -> Column:
    """Flag 10% of each class for validation, evenly across both 5-fold and 10-fold splits."""
    return coalesce(col(SHUFFLED_RANK) % 10 == 4, lit(False))


def class_sizes(labelled_df: DataFrame) -> DataFrame:
    """Return ``student_count``, ``class_share`` and balanced ``class_weight`` per observed class.

    The weight calculation counts every class up to the highest label, including empty classes.
    """
    counts = array(*[count_if(col(LABEL) == risk) for risk in RISK_CLASSES])
    totals = labelled_df.agg(
        counts.alias("counts"),
        F.count(LABEL).alias("total"),
        (F.max(LABEL) + 1).alias("classes"),
    )
    count = col("student_count")
    total = col("total")
    return (
        totals.select("*", posexplode("counts").alias(LABEL, "student_count"))
        .filter(count > 0)
        .select(
            LABEL,
            count,
            (count / total).alias("class_share"),
            (total / (col("classes") * count)).alias("class_weight"),
        )
    )


def class_counts(labelled_df: DataFrame, label_col: str = LABEL) -> dict[int, int]:
    """Return the row count of each observed class."""
    counts = labelled_df.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    return dict(collect_rows(counts, "risk classes", len(RISK_CLASSES)))


def balanced_weights(counts: Mapping[int, int]) -> list[float]:
    """Return weights that give each observed risk class the same total; absent classes get 0."""
    present = {risk: count for risk, count in counts.items() if count}
    total = sum(present.values())
    return [
        total / (len(present) * present[risk]) if risk in present else 0.0
        for risk in RISK_CLASSES
    ]
