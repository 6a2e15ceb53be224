"""Exact per-column profiling statistics for a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from cohortwatch.functions.missing import field_nan_to_null

_SLOT_TYPES = {"whole": "long", "fraction": "double", "text": "string"}


def _to_typed_cell(field: StructField) -> Column:
    """Wrap a value in a struct with one slot per type, so mixed-type columns can be unpivoted."""
    value = field_nan_to_null(field)
    if isinstance(field.dataType, TimestampType):
        slots = {"whole": unix_micros(value)}
    elif isinstance(field.dataType, IntegralType):
        slots = {"whole": value}
    elif isinstance(field.dataType, FractionalType):
        slots = {"fraction": value}
    else:
        slots = {"text": value}
    return struct(
        *[
            slots.get(slot, lit(None)).cast(dtype).alias(slot)
            for slot, dtype in _SLOT_TYPES.items()
        ]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column from a single scan. Null and NaN count as missing.

    ``column_position`` is 1-based. ``min_value`` and ``max_value`` are populated for numeric
    columns, and ``char_total`` for string columns.
    """
    fields = df.schema.fields
    cells = df.select(
        posexplode(array(*map(_to_typed_cell, fields))).alias("place", "cell")
    )
    value_counts = (
        cells.select("place", "cell.*").groupBy("place", *_SLOT_TYPES).count()
    )

    numeric_value = coalesce("fraction", col("whole").cast("double"))
    is_missing = numeric_value.isNull() & col("text").isNull()
    stats_df = value_counts.groupBy("place").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_missing, col("count"))).alias("missing_count"),
        count_if(~is_missing).alias("distinct_count"),
        F.sum(length("text") * col("count")).alias("char_total"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )

    def build_metadata(index: int, field: StructField) -> Column:
        return struct(
            lit(index).alias("place"),
            lit(field.name).alias("column_name"),
            lit(isinstance(field.dataType, StringType)).alias("is_text"),
            lit(isinstance(field.dataType, NumericType)).alias("is_numeric"),
        )

    metadata = array(
        *[build_metadata(index, field) for index, field in enumerate(fields)]
    )
    metadata_df = df.sparkSession.range(1, numPartitions=1).select(inline(metadata))
    count_cols = ["row_count", "missing_count", "distinct_count"]
    return (
        metadata_df.join(stats_df, "place", "left")
        .fillna(0, [*count_cols, "char_total"])
        .select(
            "column_name",
            (col("place") + 1).alias("column_position"),
            *count_cols,
            when(col("is_text"), col("char_total")).alias("char_total"),
            when(col("is_numeric"), col("min_value")).alias("min_value"),
            when(col("is_numeric"), col("max_value")).alias("max_value"),
        )
    )
