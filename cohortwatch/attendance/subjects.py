"""Per-subject attendance features.

Subject matching is case- and whitespace-sensitive. Entries with a null subject are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    map_from_arrays,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from cohortwatch.attendance.series import (
    SEMESTER,
    SUBJECT,
    VALUE,
    clean_entries,
    is_low,
)
from cohortwatch.functions.constants import string_array_literal
from cohortwatch.names import STUDENT
from cohortwatch.operators.small_tables import collect_values

SUBJECT_VECTOR = "att_subj"

# Capped because every subject becomes a feature. Matches Spark's own limit on pivot values.
MAX_SUBJECTS = 10_000
# Distinct-count sketches keep 2**14 hashes: exact up to that cardinality, within about 1% above it.
_SKETCH_BITS = 14


def _subject_entries(attendance: DataFrame) -> DataFrame:
    return clean_entries(attendance).filter(col(SUBJECT).isNotNull())


def list_subjects(
    attendance: DataFrame, students: DataFrame | None = None
) -> list[str]:
    """Return the distinct subjects in code-point order, optionally only those of ``students``."""
    enrolments = _subject_entries(attendance).select(STUDENT, SUBJECT)
    if students is not None:
        enrolments = enrolments.distinct().join(students, STUDENT, "left_semi")
    return collect_values(
        enrolments.select(SUBJECT).distinct(), "subjects", MAX_SUBJECTS
    )


def subject_means(attendance: DataFrame) -> DataFrame:
    per_subject = _subject_entries(attendance).groupBy(STUDENT, SUBJECT)
    return per_subject.agg(avg(VALUE).alias("subject_mean"))


def _spread_aggregates() -> list[Column]:
    worst = F.min("subject_mean")
    best = F.max("subject_mean")
    return [
        count("subject_mean").alias("subject_count"),
        worst.alias("att_worst_subject"),
        best.alias("att_best_subject"),
        (best - worst).alias("att_subject_spread"),
    ]


def _mean_for_subject(subject: str) -> Column:
    return F.max(when(col(SUBJECT) == subject, col("subject_mean")))


def spread(attendance: DataFrame) -> DataFrame:
    """Compute each student's lowest and highest subject means and their difference."""
    return subject_means(attendance).groupBy(STUDENT).agg(*_spread_aggregates())


def subject_features(attendance: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Compute ``spread`` plus ``att_subj``, the student's mean (or null) in each of ``subjects``."""
    vector = (
        array(*map(_mean_for_subject, subjects))
        .cast("array<double>")
        .alias(SUBJECT_VECTOR)
    )
    return subject_means(attendance).groupBy(STUDENT).agg(*_spread_aggregates(), vector)


def column_names(subjects: Sequence[str]) -> list[str]:
    """Return a sanitised column name for each subject.

    The index prevents collisions between subjects such as 'Algebra' and 'algebra '.
    """
    slugs = [re.sub(r"\W+", "_", subject.lower()).strip("_") for subject in subjects]
    return [f"{SUBJECT_VECTOR}_{index}_{slug}" for index, slug in enumerate(slugs)]


def pivot(attendance: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Pivot mean attendance to one row per student and one column per subject.

    Each column's metadata holds the original subject name.
    """
    wide = (
        _subject_entries(attendance)
        .groupBy(STUDENT)
        .pivot(SUBJECT, list(subjects))
        .avg(VALUE)
    )
    names = column_names(subjects)
    cols_with_metadata = [
        col(f"`{name}`").alias(name, metadata={SUBJECT: subject})
        for name, subject in zip(names, subjects, strict=True)
    ]
    return wide.toDF(STUDENT, *names).select(STUDENT, *cols_with_metadata)


def unpivot_subjects(wide: DataFrame, subjects: Sequence[str]) -> DataFrame:
    """Unpivot the output of ``pivot`` to long format, keeping null values."""
    means = array(*[f"`{name}`" for name in column_names(subjects)]).cast(
        "array<double>"
    )
    means_by_subject = map_from_arrays(string_array_literal(subjects), means)
    return wide.select(
        STUDENT, explode(means_by_subject).alias(SUBJECT, "subject_mean")
    )


def approximate_students_at_risk(attendance: DataFrame) -> DataFrame:
    """Estimate distinct students, overall and with any low entry, per semester and subject.

    Theta sketches keep the smallest hashes seen, so duplicates and row order do not affect them.
    """

    def estimate_distinct(students: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(students, _SKETCH_BITS))

    return (
        _subject_entries(attendance)
        .filter(col(SEMESTER).isNotNull())
        .groupBy(SEMESTER, SUBJECT)
        .agg(
            count("*").alias("row_count"),
            estimate_distinct(col(STUDENT)).alias("student_count"),
            estimate_distinct(when(is_low(), col(STUDENT))).alias("low_student_count"),
        )
    )
