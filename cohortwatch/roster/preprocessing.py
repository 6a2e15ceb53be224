"""Imputation and scaling of numeric roster columns, fitted on the training roster only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
)

from cohortwatch.functions.missing import column, nan_to_null
from cohortwatch.functions.numeric import non_missing_values
from cohortwatch.names import ROSTER, STUDENT, TRAIN
from cohortwatch.operators.quantiles import QUARTILES
from cohortwatch.operators.scaling import MedianImputer, RobustScaler
from cohortwatch.roster.columns import NUMERIC_ROLES, columns_with_role


def _filter_train_rows(rosters: DataFrame) -> DataFrame:
    return rosters.filter(col(ROSTER) == TRAIN)


def _impute_vector(rosters: DataFrame, names: list[str]) -> Column:
    vector = array(*[column(name).cast("double") for name in names])
    return MedianImputer.fit(_filter_train_rows(rosters), vector, len(names)).apply(
        vector
    )


def _expand_vector(
    rosters: DataFrame, vector: Column, names: list[str], *extra_cols: Column
) -> DataFrame:
    values = [col("_vector")[i].alias(name) for i, name in enumerate(names)]
    return rosters.withColumn("_vector", vector).select(
        ROSTER, STUDENT, *values, *extra_cols
    )


def impute_medians(rosters: DataFrame) -> DataFrame:
    """Return the median-imputed numeric columns with an ``imputed_count`` for each row."""
    names = columns_with_role(rosters, *NUMERIC_ROLES)
    imputed_count = (len(names) - size(non_missing_values(names))).alias(
        "imputed_count"
    )
    return _expand_vector(rosters, _impute_vector(rosters, names), names, imputed_count)


def apply_robust_scaling(rosters: DataFrame) -> DataFrame:
    """Impute the numeric columns, then scale them by median and interquartile range."""
    names = columns_with_role(rosters, *NUMERIC_ROLES)
    imputed_vector = _impute_vector(rosters, names)
    scaler = RobustScaler.fit(_filter_train_rows(rosters), imputed_vector, len(names))
    return _expand_vector(rosters, scaler.apply(imputed_vector), names)


def approximate_quartiles(roster: DataFrame, relative_error: float = 1e-4) -> DataFrame:
    """Compute exact counts and approximate quartiles for every numeric column in a single pass."""
    summaries = []
    for name in columns_with_role(roster, *NUMERIC_ROLES):
        value = nan_to_null(column(name).cast("double"))
        summaries.append(
            struct(
                lit(name).alias("column_name"),
                count(value).alias("value_count"),
                (count("*") - count(value)).alias("missing_count"),
                percentile_approx(value, QUARTILES, round(1 / relative_error)).alias(
                    "quartiles"
                ),
            )
        )
    column_stats = roster.agg(array(*summaries).alias("columns")).select(
        inline("columns")
    )
    indexed_names = enumerate(("q25", "q50", "q75"))
    quartiles = {name: col("quartiles")[i] for i, name in indexed_names}
    return column_stats.withColumns(quartiles).drop("quartiles")
