"""Row-wise features of a student's grades and reported attendance. Missing values are skipped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, size

from cohortwatch.functions import numeric
from cohortwatch.functions.missing import flag
from cohortwatch.roster.columns import ATTENDANCE, GRADE, columns_with_role

# Grades range from 0 to MAX_GRADE; only those strictly below a threshold are counted.
MAX_GRADE = 100
FAILING_THRESHOLD = 40
WARNING_THRESHOLD = 50

_GRADES = "_grades"
_REPORTED = "_reported_attendance"


def with_value_arrays(roster: DataFrame) -> DataFrame:
    """Add the grade and attendance array columns required by the feature expressions below."""
    return roster.withColumns(
        {
            _GRADES: numeric.non_missing_values(columns_with_role(roster, GRADE)),
            _REPORTED: numeric.non_missing_values(
                columns_with_role(roster, ATTENDANCE)
            ),
        }
    )


def _count_below(threshold: float) -> Column:
    return size(F.filter(_GRADES, lambda grade: grade < threshold))


def grade_features(failing_threshold: float = FAILING_THRESHOLD) -> list[Column]:
    """Return grade summary statistics and trend, assuming grades are ordered oldest first."""
    grades = col(_GRADES)
    mean = numeric.array_mean(grades)
    std = numeric.array_std(grades)
    trend = numeric.array_slope(grades)
    min_grade = array_min(grades)
    max_grade = array_max(grades)
    return [
        mean.alias("grade_mean"),
        std.alias("grade_std"),
        min_grade.alias("grade_min"),
        max_grade.alias("grade_max"),
        (max_grade - min_grade).alias("grade_range"),
        numeric.array_median(grades).alias("grade_median"),
        trend.alias("grade_trend"),
        flag(trend > numeric.NOISE).alias("grade_improving"),
        _count_below(failing_threshold).alias("grade_failing_count"),
        numeric.smoothed_ratio(std, mean).alias("grade_cv"),
    ]


def warning_count(warning_threshold: float = WARNING_THRESHOLD) -> Column:
    return _count_below(warning_threshold).alias("grade_warning_count")


def reported_attendance_features() -> list[Column]:
    attendance = col(_REPORTED)
    return [
        numeric.array_mean(attendance).alias("tab_att_mean"),
        array_min(attendance).alias("tab_att_min"),
        numeric.array_std(attendance).alias("tab_att_std"),
    ]


def interaction_features() -> list[Column]:
    """Return grade-attendance interactions; ``risk_score`` sums their normalized shortfalls."""
    grade = numeric.array_mean(col(_GRADES))
    attendance = numeric.array_mean(col(_REPORTED))
    return [
        (grade * attendance).alias("grade_x_att"),
        numeric.smoothed_ratio(grade, attendance).alias("grade_div_att"),
        ((1 - attendance) + (1 - grade / MAX_GRADE)).alias("risk_score"),
    ]
