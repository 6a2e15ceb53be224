"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT, _INSTANT = StringType(), TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_ROSTER_COLUMNS = {
    "student_id": _LONG,
    "programme": _TEXT,
    "housing": _TEXT,
    "home_district": _TEXT,
    "intake_remark": _TEXT,
    "age": _INT,
    "household_income": _DOUBLE,
    "open_backlogs": _INT,
    "bursary_amount": _DOUBLE,
    "entry_score": _DOUBLE,
    "grade_year1": _DOUBLE,
    "grade_year2": _DOUBLE,
    "lab_marks": _DOUBLE,
    "exam_result": _DOUBLE,
    "attend_lectures": _DOUBLE,
    "attend_labs": _DOUBLE,
    "attend_tutorials": _DOUBLE,
}

SCHEMAS = {
    "students_train": _schema(**_ROSTER_COLUMNS, dropout_risk=_INT),
    "students_test": _schema(**_ROSTER_COLUMNS),
    "submission_template": _schema(student_id=_LONG, dropout_risk=_INT),
    "attendance_series": _schema(
        entry_id=_LONG,
        student_id=_LONG,
        semester=_INT,
        week=_INT,
        subject=_TEXT,
        attendance_pct=_DOUBLE,
        recorded_at=_INSTANT,
    ),
    "attendance_upload": _schema(line_id=_LONG, file_name=_TEXT, raw_line=_TEXT),
    "counsellor_notes": _schema(
        note_id=_LONG, student_id=_LONG, note_text=_TEXT, written_at=_INSTANT
    ),
    "prior_scores": _schema(
        student_id=_LONG,
        model_name=_TEXT,
        fold=_INT,
        p_low=_DOUBLE,
        p_medium=_DOUBLE,
        p_high=_DOUBLE,
    ),
    "prior_outcomes": _schema(student_id=_LONG, dropout_risk=_INT),
    "cue_terms": _schema(term=_TEXT, kind=_TEXT),
    "stop_words": _schema(word=_TEXT),
    "sentiment_lexicon": _schema(term=_TEXT, kind=_TEXT, weight=_DOUBLE),
}


class MissingInputError(ValueError):
    """Raised when an input or one of its required columns is missing."""


def require_columns(source: str, actual: list[str], required: list[str]) -> None:
    missing = [name for name in required if name not in actual]
    if missing:
        raise MissingInputError(f"{source} lacks the required columns {missing}")
