"""Size guards for collecting or broadcasting tables whose size depends on the data."""

from __future__ import annotations

import copy
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    count,
    lit,
    octet_length,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cohortwatch import limits
from cohortwatch.functions.missing import column
from cohortwatch.sources.scratch import ScratchTable

MAX_ROWS = 100_000
MAX_BYTES = 32 * 1024 * 1024


def _value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType | MapType | StructType):
        value = value.cast("string")
    elif not isinstance(dtype, StringType | BinaryType):
        return lit(8).cast("long")
    return coalesce(octet_length(value), lit(0)).cast("long") + 8


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = sum(
        _value_bytes(column(field.name), field.dataType) for field in df.schema
    )
    return coalesce(F.sum(row_bytes), lit(0))


def measure_table_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated in-memory size in bytes."""
    return tuple(df.agg(count("*"), _total_bytes(df)).first())


def collect_rows(
    df: DataFrame, description: str, max_rows: int = MAX_ROWS
) -> list[tuple]:
    """Collect and sort the rows of a small table used to build a query plan, such as a word list.

    The size is checked on an executor before any rows are sent to the driver. An oversized table
    raises ``ValueError``; it is never truncated.
    """
    is_small = (count("*") <= max_rows) & (_total_bytes(df) <= MAX_BYTES)
    rows = (
        df.limit(max_rows + 1)
        .agg(when(is_small, collect_list(F.struct("*"))))
        .first()[0]
    )
    if rows is None:
        raise ValueError(f"too many {description}: at most {max_rows} are supported")
    return sorted(map(tuple, rows))


def collect_values(df: DataFrame, description: str, max_rows: int = MAX_ROWS) -> list:
    """Collect the sorted values of a single-column table using ``collect_rows``."""
    return [value for (value,) in collect_rows(df, description, max_rows)]


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it starts no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class JoinSide:
    """A materialized join input that is broadcast if small enough and shuffled otherwise.

    The table is written to scratch storage first. Unless the file size already exceeds the limit,
    its row count and in-memory size are then measured on the executors.
    """

    def __init__(self, df: DataFrame):
        scratch_table = ScratchTable(df, "join-side")
        self.table = scratch_table.rows
        self.is_small = False
        self.is_empty = False
        if scratch_table.file_bytes() <= MAX_BYTES:
            num_rows, size = measure_table_size(self.table)
            self.is_small = (
                num_rows <= limits.broadcast_rows(df.sparkSession) and size <= MAX_BYTES
            )
            self.is_empty = num_rows == 0
        if self.is_empty:
            self.table = self.table.limit(0)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame to join, with a broadcast hint if it is small."""
        return broadcast(self.table) if self.is_small else self.table

    def select(self, *columns: Column | str) -> JoinSide:
        """Return a copy with columns selected or renamed, without measuring its size again."""
        projected = copy.copy(self)
        projected.table = self.table.select(*columns)
        return projected
