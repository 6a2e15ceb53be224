"""Class multipliers that rescale medium-risk and high-risk probabilities to improve macro F1."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cohortwatch.functions.probabilities import (
    TIE_TOLERANCE,
    rescale_probabilities,
    probability_columns,
)
from cohortwatch.names import FOLD, PROBABILITIES, STUDENT
from cohortwatch.operators.small_tables import local_table
from cohortwatch.scores import blending
from cohortwatch.scores.evaluation import macro_f1_by

# Candidate multipliers for the medium-risk and high-risk classes, in percent.
PERCENTS = (90, 95, 100, 105, 110)


@dataclass(frozen=True)
class GridPoint:
    """A pair of multipliers and its evaluation metrics."""

    medium_percent: int
    high_percent: int
    macro_f1: float = 0.0
    student_count: int = 0

    def apply(self, scored_df: DataFrame) -> DataFrame:
        return apply_multipliers(
            scored_df, self.medium_percent / 100, self.high_percent / 100
        )


def apply_multipliers(
    scored_df: DataFrame, medium: Column | float, high: Column | float
) -> DataFrame:
    adjusted = rescale_probabilities(probability_columns(), medium, high)
    return scored_df.withColumns(dict(zip(PROBABILITIES, adjusted, strict=True)))


def search(scored_df: DataFrame, percents: Sequence[int] = PERCENTS) -> list[GridPoint]:
    """Evaluate every pair of multipliers on the labelled students in a single pass."""
    return _grid_search_by_group(scored_df, lit("all"), ["all"], percents)["all"]


def select_best_point(grid: Sequence[GridPoint]) -> GridPoint:
    """Return the point with the best macro F1; break ties by lower medium, then high multiplier."""
    best_f1 = max(point.macro_f1 for point in grid)
    tied_points = [point for point in grid if point.macro_f1 >= best_f1 - TIE_TOLERANCE]
    return min(
        tied_points, key=lambda point: (point.medium_percent, point.high_percent)
    )


def cross_validate_multipliers(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Tune on the odd folds and evaluate on the even folds, and vice versa.

    Metrics on the tuning set are optimistically biased, so this measures the gain on held-out data.
    """
    first_folds = scores.groupBy(STUDENT).agg(F.min(FOLD).alias(FOLD))
    scored_df = blending.join_labels(blending.equal_blend(scores), outcomes).join(
        first_folds, STUDENT
    )
    fold_parity = when(col(FOLD) % 2 == 0, "even").otherwise("odd")
    grids = _grid_search_by_group(scored_df, fold_parity, ["odd", "even"], PERCENTS)

    rows = []
    for tuning_split, holdout_split in (("odd", "even"), ("even", "odd")):
        best_point = select_best_point(grids[tuning_split])
        pair = (best_point.medium_percent, best_point.high_percent)
        holdout_grid = {
            (point.medium_percent, point.high_percent): point
            for point in grids[holdout_split]
        }
        tuned = holdout_grid[pair]
        untuned = holdout_grid[100, 100]
        holdout_metrics = (tuned.student_count, tuned.macro_f1, untuned.macro_f1)
        rows.append((tuning_split, *pair, best_point.macro_f1, *holdout_metrics))
    schema = (
        "tuned_on string, medium_percent int, high_percent int, tuned_macro_f1 double, "
        "holdout_count long, holdout_macro_f1 double, untuned_macro_f1 double"
    )
    return local_table(scores.sparkSession, rows, schema)


def _grid_search_by_group(
    scored_df: DataFrame,
    group_key: Column,
    groups: Sequence[Hashable],
    percents: Sequence[int],
) -> dict[Hashable, list[GridPoint]]:
    pairs = list(product(percents, repeat=2))
    grid = array(*[struct(*map(lit, pair)) for pair in pairs])
    exploded_df = scored_df.select(
        "*", group_key.alias("part"), inline(grid).alias("medium", "high")
    )
    adjusted_df = apply_multipliers(exploded_df, col("medium") / 100, col("high") / 100)
    results = {
        (row["part"], row["medium"], row["high"]): (
            row["macro_f1"],
            row["student_count"],
        )
        for row in macro_f1_by(adjusted_df, "part", "medium", "high").collect()
    }
    return {
        group: [GridPoint(*pair, *results.get((group, *pair), ())) for pair in pairs]
        for group in groups
    }
