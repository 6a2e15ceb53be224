"""Numeric features derived from roster columns only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortwatch.functions.missing import field_nan_to_null
from cohortwatch.roster import grades
from cohortwatch.roster.codes import code_within_rosters
from cohortwatch.roster.columns import ATTENDANCE, GRADE, columns_with_role


def build_features(
    roster: DataFrame, encode: Callable[[DataFrame], DataFrame] = code_within_rosters
) -> DataFrame:
    """Encode categorical columns, replace NaN with null and append the derived features.

    Features that depend on grade or attendance columns are omitted if the roster has no such
    columns.
    """
    has_grades = bool(columns_with_role(roster, GRADE))
    has_attendance = bool(columns_with_role(roster, ATTENDANCE))
    features = [field_nan_to_null(field).alias(field.name) for field in roster.schema]
    if has_grades:
        features += grades.grade_features()
    if has_attendance:
        features += grades.reported_attendance_features()
    if has_grades and has_attendance:
        features += grades.interaction_features()
    return encode(grades.with_value_arrays(roster).select(features))
