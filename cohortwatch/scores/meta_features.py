"""Stacking meta-features built from base-model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode_outer,
    flatten,
    lit,
    map_from_arrays,
    posexplode,
    transform,
    when,
)

from cohortwatch.functions.probabilities import from_array, argmax_class
from cohortwatch.limits import repartition_by_row_limit
from cohortwatch.names import FEATURES, FOLD, LABEL, MODEL, PROBABILITIES, STUDENT
from cohortwatch.operators.quantiles import QUANTILES, QUARTILES, quantiles_from_counts
from cohortwatch.operators.scaling import MIN_SPREAD, RobustScaler
from cohortwatch.operators.small_tables import collect_values
from cohortwatch.scores import blending
from cohortwatch.sources.scratch import materialize

SCALED_FEATURES = "scaled_features"
HARD_PREDICTIONS = "hard_predictions"

# Capped because each model and fold adds expressions to the query plan.
_MAX_MODELS = _MAX_FOLDS = 1_000


def meta_features(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pivot scores to one row per scored student, with models ordered by name.

    ``features`` holds each model's three probabilities, with missing scores imputed from the
    student's equal blend. ``scaled_features`` applies a robust scaler fitted on the labelled
    students and is null if there are none. ``hard_predictions`` holds each model's predicted class.
    """
    models = collect_values(scores.select(MODEL).distinct(), "models", _MAX_MODELS)
    by_model = array(
        *[array(*blending.model_score_or_blend(model)) for model in models]
    )
    pivoted_df = materialize(
        blending.average_scores_by_model(scores)
        .groupBy(STUDENT)
        .agg(by_model.cast("array<array<double>>").alias("by_model"))
        .join(outcomes.select(STUDENT, LABEL), STUDENT, "left"),
        "meta-features",
    )
    features = flatten("by_model")
    labelled_df = pivoted_df.filter(col(LABEL).isNotNull())
    scaled_features = lit(None).cast("array<double>")
    if not labelled_df.isEmpty():
        scaler = RobustScaler.fit(
            labelled_df, features, len(models) * len(PROBABILITIES)
        )
        scaled_features = scaler.apply(features)
    hard_predictions = transform(
        "by_model", lambda probs: argmax_class(from_array(probs))
    )
    return pivoted_df.select(
        STUDENT,
        LABEL,
        features.alias(FEATURES),
        scaled_features.alias(SCALED_FEATURES),
        hard_predictions.alias(HARD_PREDICTIONS),
    )


def fold_scaler_statistics(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Compute quartiles per fold, model and class from the labelled scores of all other folds.

    Scores are pre-aggregated by value, so only the counts are replicated for each fold.
    Unrounded scores are all distinct, so the input is repartitioned to bound the rows per task.
    """
    df = blending.join_labels(blending.deduplicate_scores(scores), outcomes)
    df = materialize(df.drop(LABEL), "fold-scores")
    folds = collect_values(df.select(FOLD).distinct(), "folds", _MAX_FOLDS)
    counts = array(*[count_if(col(FOLD) != fold) for fold in folds])
    by_value = materialize(
        repartition_by_row_limit(df, STUDENT)
        .select(
            MODEL, FOLD, posexplode(array(*PROBABILITIES)).alias("risk_class", "value")
        )
        .groupBy(MODEL, "risk_class", "value")
        .agg(
            map_from_arrays(lit(folds), counts).cast("map<int,long>").alias("outside")
        ),
        "value-tallies",
    )
    value_counts = by_value.select(
        "*", explode_outer("outside").alias(FOLD, "count")
    ).drop("outside")
    keys = [FOLD, MODEL, "risk_class"]
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("count").alias("value_count"))
    quartiles = quantiles_from_counts(value_counts, keys, "value", QUARTILES)
    q25, q50, q75 = from_array(col(QUANTILES))
    return group_sizes.join(quartiles, keys).select(
        *keys,
        "value_count",
        q25.alias("q25"),
        q50.alias("q50"),
        q75.alias("q75"),
        when(q75 - q25 < MIN_SPREAD, 1.0).otherwise(q75 - q25).alias("divisor"),
    )
