"""Median imputation and robust scaling of feature arrays.

Both transformers are fitted on one DataFrame and can be applied to any other. They are exact,
unlike the Spark ML versions, which use approximate quantiles, do not interpolate the median and
reject empty columns. The fitted per-feature statistics are embedded in the query plan as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, posexplode, transform, zip_with

from cohortwatch.functions.constants import double_array_literal
from cohortwatch.functions.missing import nan_to_null
from cohortwatch.operators.coarse_tallies import coarse_tallies
from cohortwatch.operators.groups import split_by_known_size
from cohortwatch.operators.quantiles import (
    QUANTILES,
    QUARTILES,
    exact_quantiles,
    quantiles_from_counts,
)

# Features with an interquartile range below this are treated as constant: centred but not scaled.
MIN_SPREAD = 1e-12
# Above this many values, bracketing the quantiles first is faster than shuffling every value.
_MAX_COLLECTED_VALUES = 2_000_000


def _quantiles_by_position(
    rows: DataFrame, vector: Column, width: int, levels: Sequence[float]
) -> dict[int, list[float]]:
    """Return the quantiles at each index of ``vector`` that has non-missing values."""
    cells = rows.select(posexplode(vector).alias("place", "value")).filter(
        ~isnan("value")
    )
    num_rows = rows.count()
    groups = split_by_known_size(cells, ["place"], num_rows)
    if groups.large is None and num_rows * width <= _MAX_COLLECTED_VALUES:
        quantiles = exact_quantiles(groups, "value", levels)
    else:
        value_counts = coarse_tallies(rows, vector, levels)
        quantiles = quantiles_from_counts(value_counts, ["place"], "value", levels)
    return {
        row["place"]: row[QUANTILES] for row in quantiles.collect() if row[QUANTILES]
    }


@dataclass(frozen=True)
class MedianImputer:
    """Replaces null and NaN with the feature's median, or 0 if no value was seen during fitting."""

    medians: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, vector: Column, width: int) -> MedianImputer:
        quantiles = _quantiles_by_position(rows, vector, width, [0.5])
        return cls(
            [
                quantiles[index][0] if index in quantiles else 0.0
                for index in range(width)
            ]
        )

    def apply(self, vector: Column) -> Column:
        def impute(value: Column, median: Column) -> Column:
            return coalesce(nan_to_null(value), median)

        return zip_with(vector, double_array_literal(self.medians), impute)


@dataclass(frozen=True)
class RobustScaler:
    """Centres each feature on its median and scales it by its interquartile range."""

    centres: list[float]
    spreads: list[float]

    @classmethod
    def fit(cls, rows: DataFrame, vector: Column, width: int) -> RobustScaler:
        quartiles_by_index = _quantiles_by_position(rows, vector, width, QUARTILES)
        quartiles = [
            quartiles_by_index.get(index, (0.0, 0.0, 0.0)) for index in range(width)
        ]
        return cls(
            centres=[median for _, median, _ in quartiles],
            spreads=[
                q3 - q1 if q3 - q1 >= MIN_SPREAD else 1.0 for q1, _, q3 in quartiles
            ],
        )

    def apply(self, vector: Column) -> Column:
        centres = double_array_literal(self.centres)
        spreads = double_array_literal(self.spreads)
        return transform(
            vector, lambda value, index: (value - centres[index]) / spreads[index]
        )
