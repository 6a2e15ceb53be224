"""Shared helpers for corpus operators: row keys, materialisation and size-bounded side inputs.

Documents are keyed by ``doc_id`` and a hash of their text, so results can be joined back to rows
with null or duplicate ids. Operators read only the columns they reference; all other columns,
regardless of name, are ignored or passed through unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from cohortwatch.operators.groups import join_on_keys, union_groups
from cohortwatch.operators.small_tables import JoinSide, measure_table_size
from cohortwatch.sources.scratch import materialize

DOC_ID = "doc_id"
TEXT = "text"
TEXT_KEY = "text_key"
ROW_KEY = (DOC_ID, TEXT_KEY)
ROW = "row"
N_ROWS = "n_rows"

_SHUFFLE_CLEANUP_CONFIG = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str = TEXT) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def row_key() -> list[Column]:
    return [
        col(DOC_ID).cast("long").alias(DOC_ID),
        xxhash64(text_or_empty()).alias(TEXT_KEY),
    ]


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the row key and text, replacing null text with an empty string."""
    return documents.select(*row_key(), text_or_empty().alias(TEXT))


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the row key and a ``row`` struct containing all input columns."""
    return documents.select(*row_key(), struct("*").alias(ROW))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of shuffle files, which otherwise waits for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG, previous_value)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise an intermediate result to shared storage and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label)


def store_with_size(df: DataFrame) -> JoinSide:
    """Like ``store``, but return a ``JoinSide`` so callers can choose a plan by table size."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return JoinSide(df)


def join_one_row_per_key(
    df: DataFrame, lookup_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Join each ``lookup_df`` row to one of its ``n_rows`` matches in ``df`` on ``join_key``.

    Nearly all keys are unique, so only rows with duplicate keys are shuffled for deduplication.
    """
    lookup = store_with_size(lookup_df)
    duplicates = store_with_size(lookup.table.filter(col(N_ROWS) > 1))
    if duplicates.is_empty:
        return join_on_keys(df, lookup.rows, join_key, "inner")
    unique_df = join_on_keys(df, duplicates.rows, join_key, "left_anti")
    return union_groups(
        join_on_keys(unique_df, lookup.rows, join_key, "inner"),
        join_on_keys(df, duplicates.rows, join_key, "inner").dropDuplicates(
            list(join_key)
        ),
    )


def task_count(spark: SparkSession) -> int:
    """Return a partition count for a stage whose compute cost far outweighs its shuffle size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets))


def required_partitions(total_size: int, partition_size: int) -> int:
    return max(1, math.ceil(total_size / partition_size))


def iter_distinct_blocks(df: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct rows of a side input as Arrow tables of about ``block_bytes`` each.

    At least one block is always yielded, even if it is empty.
    """
    distinct_df = store(df.distinct(), "side-input")
    num_blocks = required_partitions(measure_table_size(distinct_df)[1], block_bytes)
    for block_id in range(num_blocks):
        yield distinct_df.filter(
            hash_bucket(num_blocks, *df.columns) == block_id
        ).toArrow()
