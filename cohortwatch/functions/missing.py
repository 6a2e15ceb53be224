"""Column expressions for handling missing values.

Spark sorts NaN above every number and propagates it through sums, so NaN is converted to null
wherever data enters a computation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, lit, nullif, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return col(quote_identifier(name))


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def field_nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    value = column(field.name)
    return (
        nan_to_null(value)
        if isinstance(field.dataType, (DoubleType, FloatType))
        else value
    )


def blank_to_null(field: StructField) -> Column:
    """Return the field's column with NaN and empty strings replaced by null."""
    if isinstance(field.dataType, StringType):
        return nullif(column(field.name), lit(""))
    return field_nan_to_null(field)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)
