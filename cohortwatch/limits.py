"""Size limits, read from the Spark session config so they can be tuned per cluster.

These limits only affect the choice of execution plan, never the results.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

GROUP_ROWS = "spark.cohortwatch.groupRows"
BROADCAST_ROWS = "spark.cohortwatch.broadcastRows"
TASK_ROWS = "spark.cohortwatch.taskRows"


def group_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows per group that one task may sort or hold in memory."""
    return int(spark.conf.get(GROUP_ROWS, "200000"))


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a computed table."""
    return int(spark.conf.get(BROADCAST_ROWS, "1000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the approximate row limit for a task that buffers its input or cannot split it."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def compute_bound_partition_count(df: DataFrame) -> int:
    """Return a partition count for compute-bound work on a materialised table.

    The count scales with the table and is at least the default parallelism, so no core is idle.
    """
    return max(
        df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    )


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialised table by a unique key if it has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, key)
    )


def repartition_by_row_limit(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialised table by ``key``, targeting at most ``task_rows`` per partition.

    Spark sizes partitions by compressed bytes, which underestimates the memory a hash table needs.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() / task_rows(spark))
    if num_partitions <= 1:
        return df.repartition(key)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), key
    )
