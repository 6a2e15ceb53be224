"""Clean, group and order attendance entries into per-student time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cohortwatch.functions.missing import nan_to_null
from cohortwatch.names import STUDENT
from cohortwatch.operators.groups import Groups, split_by_size
from cohortwatch.operators.ordered import OrderedGroups

ENTRY = "entry_id"
SEMESTER = "semester"
WEEK = "week"
SUBJECT = "subject"
VALUE = "attendance_pct"
RECORDED_AT = "recorded_at"

# Attendance strictly below this threshold is "low".
WARNING_LEVEL = 0.75


def clean_entries(attendance: DataFrame) -> DataFrame:
    """Drop entries with a null student ID and convert NaN to null. Duplicates are kept."""
    valid_entries = attendance.filter(col(STUDENT).isNotNull())
    return valid_entries.withColumn(VALUE, nan_to_null(col(VALUE)))


def group_by_student(attendance: DataFrame) -> Groups:
    """Group cleaned entries by student, isolating skewed groups too large for one task."""
    return split_by_size(clean_entries(attendance), [STUDENT])


def order_series(entries: Groups) -> OrderedGroups:
    """Order entries by semester and week, nulls last, then by entry ID (export order)."""
    order_cols = [SEMESTER, WEEK, ENTRY]
    required_cols = list(dict.fromkeys([*entries.keys, *order_cols, VALUE]))
    return OrderedGroups.of(
        entries.transform(lambda df: df.select(required_cols)), order_cols
    )


def is_low(value_col: str = VALUE, level: float = WARNING_LEVEL) -> Column:
    """Return whether the value is below ``level``, or false if it is null."""
    return coalesce(col(value_col) < level, lit(False))
