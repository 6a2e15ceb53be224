"""UTF-8 CSV I/O with headers that round-trips strings, numbers and timestamps losslessly."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cohortwatch import limits
from cohortwatch.functions.missing import blank_to_null, column
from cohortwatch.functions.text import character_count
from cohortwatch.sources import files
from cohortwatch.sources.schemas import MissingInputError, require_columns

# RFC 4180 quoting, no whitespace trimming, and microsecond-precision timestamps.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_NUMERIC_NULL_VALUES = ["", "NA"]
# Files up to this size are not worth an extra scan to check whether they are splittable.
_WHOLE_FILE_BYTES = 128 << 20


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with headers, capping rows per file so one task can parse a whole file."""
    has_strings = any(isinstance(field.dataType, StringType) for field in rows.schema)
    writer = rows.write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=limits.task_rows(rows.sparkSession)
    )
    writer.options(quoteAll=has_strings, timestampFormat=_TIMESTAMP_FORMAT).csv(folder)


def _has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Detect multiline fields by looking for lines with an odd number of quotes."""
    return (
        not spark.read.text(path)
        .filter(character_count(col("value"), '"') % 2 == 1)
        .isEmpty()
    )


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with an unknown schema, keeping every field as a raw string.

    Checks for multiline fields first, because Spark can only split a large file across tasks if
    it has none.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=_has_line_breaks(spark, path))
    return reader.csv(path, enforceSchema=False, mode="FAILFAST")


def number_text(name: str) -> Column:
    """Return a column of numeric strings with missing-value markers replaced by null."""
    return when(~trim(column(name)).isin(_NUMERIC_NULL_VALUES), column(name))


def infer_numeric_columns(raw_df: DataFrame) -> set[str]:
    """Return the names of string columns whose values are all numeric or missing."""
    if not raw_df.columns:
        return set()
    values = map(number_text, raw_df.columns)
    non_numeric_counts = raw_df.agg(
        *[F.count(v) - F.count(v.try_cast("double")) for v in values]
    ).first()
    return {
        name
        for name, count in zip(raw_df.columns, non_numeric_counts, strict=True)
        if count == 0
    }


def read_roster_csv(spark: SparkSession, path: str, known: StructType) -> DataFrame:
    """Read all columns, using the types in ``known`` and inferring double or string for the rest."""
    raw_df = read_csv_as_text(spark, path)
    types = {field.name: field.dataType for field in known}
    types |= dict.fromkeys(infer_numeric_columns(raw_df.drop(*types)), DoubleType())
    return cast_columns(raw_df, types)


def cast_columns(raw_df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast the numeric columns in ``types``. Empty strings and NaN become null in all columns."""
    numeric_casts = {
        name: number_text(name).cast(data_type)
        for name, data_type in types.items()
        if name in raw_df.columns and isinstance(data_type, NumericType)
    }
    df = raw_df.withColumns(numeric_casts)
    return df.select([blank_to_null(field).alias(field.name) for field in df.schema])


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_breaks: bool = True
) -> DataFrame:
    """Read a CSV file or folder with ``schema``, matching columns by header name.

    NaN and empty strings load as null. A missing file or column, inconsistent headers across
    files, or a value of the wrong type fails the job instead of loading as null.

    Large files are splittable unless they have multiline fields; supply such input as multiple
    files. ``line_breaks=False`` assumes there are no multiline fields and skips the check.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"{path} does not exist")
    if line_breaks and files.largest_file_bytes(spark, path) > _WHOLE_FILE_BYTES:
        line_breaks = _has_line_breaks(spark, path)
    options = {**_CSV_OPTIONS, "multiLine": line_breaks}
    header = spark.read.options(**options).csv(path).columns
    require_columns(path, header, schema.names)
    fields = {name: StructField(name, StringType()) for name in header}
    fields |= {field.name: field for field in schema}
    reader = spark.read.options(**options, mode="FAILFAST", enforceSchema=False)
    df = reader.csv(path, StructType(list(fields.values())))
    return df.select([blank_to_null(field).alias(field.name) for field in schema])
