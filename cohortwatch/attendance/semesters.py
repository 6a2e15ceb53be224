"""Per-semester attendance statistics and changes across semesters.

Entries with a null semester are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, stddev_samp

from cohortwatch.attendance.series import SEMESTER, VALUE, clean_entries
from cohortwatch.functions.missing import flag
from cohortwatch.functions.numeric import NOISE
from cohortwatch.names import STUDENT

# A drop in mean attendance greater than this threshold is a severe decline.
SEVERE_DECLINE = 0.15


def semester_summaries(attendance: DataFrame) -> DataFrame:
    """Compute entry counts, mean and sample standard deviation per student and semester."""
    return (
        clean_entries(attendance)
        .filter(col(SEMESTER).isNotNull())
        .groupBy(STUDENT, SEMESTER)
        .agg(
            count("*").alias("row_count"),
            count(VALUE).alias("value_count"),
            avg(VALUE).alias("sem_att"),
            stddev_samp(VALUE).alias("sem_vol"),
        )
    )


def _decline_aggregates(severe_threshold: float) -> list[Column]:
    first = min_by("sem_att", SEMESTER)
    last = max_by("sem_att", SEMESTER)
    decrease = first - last
    return [
        count("*").alias("att_num_semesters"),
        first.alias("att_first_sem"),
        last.alias("att_last_sem"),
        decrease.alias("att_sem_decline"),
        flag(decrease > NOISE).alias("att_is_declining"),
        flag(decrease > severe_threshold + NOISE).alias("att_decline_severe"),
    ]


def _volatility_aggregates() -> list[Column]:
    return [
        avg("sem_vol").alias("att_vol_mean"),
        F.max("sem_vol").alias("att_vol_max"),
        stddev_samp("sem_vol").alias("att_vol_std"),
    ]


def decline(
    attendance: DataFrame, severe_threshold: float = SEVERE_DECLINE
) -> DataFrame:
    """Compute the drop in mean attendance from each student's first semester to their last."""
    return (
        semester_summaries(attendance)
        .groupBy(STUDENT)
        .agg(*_decline_aggregates(severe_threshold))
    )


def volatility(attendance: DataFrame) -> DataFrame:
    """Compute the mean, max and stddev of each student's within-semester standard deviations."""
    return (
        semester_summaries(attendance).groupBy(STUDENT).agg(*_volatility_aggregates())
    )


def semester_features(attendance: DataFrame) -> DataFrame:
    """Compute the ``decline`` and ``volatility`` features in a single aggregation."""
    aggregates = [*_decline_aggregates(SEVERE_DECLINE), *_volatility_aggregates()]
    return semester_summaries(attendance).groupBy(STUDENT).agg(*aggregates)
