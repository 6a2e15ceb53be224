"""Per-student attendance statistics that do not depend on entry order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    kurtosis,
    percentile_approx,
    skewness,
    stddev_samp,
    when,
)

from cohortwatch.attendance.series import VALUE, group_by_student, clean_entries
from cohortwatch.names import STUDENT
from cohortwatch.operators.quantiles import QUANTILES, exact_quantiles

# Feature names mapped to their quantile levels or attendance thresholds.
QUANTILE_LEVELS = {
    "att_q10": 0.1,
    "att_q25": 0.25,
    "att_median": 0.5,
    "att_q75": 0.75,
    "att_q90": 0.9,
}
BELOW_THRESHOLDS = {
    "att_pct_below_75": 0.75,
    "att_pct_below_60": 0.6,
    "att_pct_below_50": 0.5,
    "att_pct_below_40": 0.4,
}
AT_LEAST_THRESHOLDS = {"att_pct_perfect": 1.0, "att_pct_above_90": 0.9}


def summary_aggregates() -> list[Column]:
    return [
        count(VALUE).alias("att_count"),
        avg(VALUE).alias("att_mean"),
        stddev_samp(VALUE).alias("att_std"),
        F.min(VALUE).alias("att_min"),
        F.max(VALUE).alias("att_max"),
    ]


def moment_aggregates() -> list[Column]:
    def guard_moment(moment: Column) -> Column:
        # Detect a constant series by comparing min and max; rounding may make its variance 1e-33.
        return when(count(VALUE) <= 2, 0.0).when(F.min(VALUE) < F.max(VALUE), moment)

    return [
        *summary_aggregates(),
        guard_moment(skewness(VALUE)).alias("att_skew"),
        guard_moment(kurtosis(VALUE)).alias("att_kurt"),
    ]


def share_aggregates() -> list[Column]:
    conditions = {
        **{
            name: col(VALUE) < threshold for name, threshold in BELOW_THRESHOLDS.items()
        },
        **{
            name: col(VALUE) >= threshold
            for name, threshold in AT_LEAST_THRESHOLDS.items()
        },
    }
    return [
        (count_if(cond) / count("*")).alias(name) for name, cond in conditions.items()
    ]


def quantile_aggregates() -> list[Column]:
    """Return one aggregate per quantile. Every row must contain its student's ``quantiles``."""
    indexed_names = enumerate(QUANTILE_LEVELS)
    return [first(col(QUANTILES)[index]).alias(name) for index, name in indexed_names]


def moments(attendance: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max, skewness and excess kurtosis per student.

    Skewness and kurtosis are 0 with two or fewer values and null for a longer constant series.
    """
    return clean_entries(attendance).groupBy(STUDENT).agg(*moment_aggregates())


def threshold_shares(attendance: DataFrame) -> DataFrame:
    """Compute the fraction of each student's entries that meet each threshold condition.

    The denominator includes entries with a missing value.
    """
    return clean_entries(attendance).groupBy(STUDENT).agg(*share_aggregates())


def _expand_quantile_columns(df: DataFrame) -> DataFrame:
    columns = {
        name: col(QUANTILES)[index] for index, name in enumerate(QUANTILE_LEVELS)
    }
    return df.withColumns(columns).drop(QUANTILES)


def quantiles(attendance: DataFrame) -> DataFrame:
    """Compute each student's exact 10th, 25th, 50th, 75th and 90th percentiles."""
    levels = list(QUANTILE_LEVELS.values())
    return _expand_quantile_columns(
        exact_quantiles(group_by_student(attendance), VALUE, levels)
    )


def approximate_quantiles(
    attendance: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate ``quantiles`` with a mergeable sketch, in one pass and bounded memory per student."""
    sketch = percentile_approx(
        VALUE, list(QUANTILE_LEVELS.values()), round(1 / rank_error)
    )
    aggregates = [count(VALUE).alias("att_count"), sketch.alias(QUANTILES)]
    return _expand_quantile_columns(
        clean_entries(attendance).groupBy(STUDENT).agg(*aggregates)
    )
