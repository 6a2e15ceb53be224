"""Convert classifier probabilities into one prediction per student."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortwatch.functions.probabilities import (
    argmax_class,
    mean_probabilities,
    alias_probabilities,
    probability_columns,
)
from cohortwatch.names import FOLD, PREDICTED, PROBABILITIES


def average_fold_scores(scores: DataFrame) -> DataFrame:
    """Return one row per student and model, averaging across fold models where the fold is null."""
    unassigned = scores.filter(col(FOLD).isNull())
    group_columns = scores.drop(*PROBABILITIES).columns
    averaged = unassigned.groupBy(group_columns).agg(
        *alias_probabilities(mean_probabilities())
    )
    return scores.filter(col(FOLD).isNotNull()).unionByName(averaged)


def with_predicted_risk(scored: DataFrame) -> DataFrame:
    """Add ``predicted_risk``, the most probable class, with no tolerance for near ties."""
    return scored.withColumn(
        PREDICTED, argmax_class(probability_columns(), tolerance=0.0)
    )
