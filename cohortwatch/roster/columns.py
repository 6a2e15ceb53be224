"""Infer roster column roles from the schema, and union the train and test rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import BooleanType, NumericType, StructField, StructType

from cohortwatch.functions.missing import column
from cohortwatch.names import LABEL, ROSTER, STUDENT, TEST, TRAIN
from cohortwatch.sources.tables import read_table

CATEGORY = "category"
GRADE = "grade"
ATTENDANCE = "attendance"
OTHER_NUMBER = "numeric"
NUMERIC_ROLES = (GRADE, ATTENDANCE, OTHER_NUMBER)

# Name substrings that identify a numeric column's role, in order of precedence.
NAME_HINTS = {
    GRADE: ("grade", "gpa", "score", "mark", "result"),
    ATTENDANCE: ("attend",),
}

_FIXED_ROLES = {STUDENT: "id", LABEL: "label", ROSTER: "roster"}


def role_of(field: StructField) -> str:
    name = field.name.lower()
    if name in _FIXED_ROLES:
        return _FIXED_ROLES[name]
    if not isinstance(field.dataType, (NumericType, BooleanType)):
        return CATEGORY
    matches = (
        role
        for role, hints in NAME_HINTS.items()
        if any(hint in name for hint in hints)
    )
    return next(matches, OTHER_NUMBER)


def columns_with_role(roster: DataFrame, *roles: str) -> list[str]:
    """Return the names of the columns with any of the given roles, in schema order."""
    return [field.name for field in roster.schema if role_of(field) in roles]


def align_to_schema(roster: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with 0."""
    return roster.select(
        [
            (column(field.name) if field.name in roster.columns else lit(0))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def union_rosters(train: DataFrame, test: DataFrame | None = None) -> DataFrame:
    """Union the rosters using the training schema, recording each row's source in ``roster``."""
    rosters = train.select(lit(TRAIN).alias(ROSTER), "*")
    if test is None:
        return rosters
    aligned_test = align_to_schema(test, train.drop(LABEL).schema).withColumn(
        ROSTER, lit(TEST)
    )
    return rosters.unionByName(aligned_test, allowMissingColumns=True)


def read_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    train = read_table(spark, data_dir, "students_train")
    return union_rosters(train, read_table(spark, data_dir, "students_test"))
