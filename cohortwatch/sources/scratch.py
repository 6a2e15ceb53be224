"""Scratch folders in the shared storage configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. Unlike cached data they survive executor loss,
and they give downstream steps column pruning and accurate size statistics.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.sources import files

log = logging.getLogger(__name__)

_scoped_tables: ContextVar[list[ScratchTable]] = ContextVar("made_in_scope")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwatch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _create_folder(spark: SparkSession, purpose: str) -> str:
    fs, hadoop_path = files.resolve_hadoop_path(
        spark, f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_output_folder(
    spark: SparkSession, purpose: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise create a new folder for the job's results."""
    folder = output_dir or _create_folder(spark, purpose)
    log.info("%s results are kept in %s", purpose, folder)
    return folder


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = _create_folder(spark, purpose)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


class ScratchTable:
    """A DataFrame materialized to its own temporary folder; ``rows`` reads it back."""

    def __init__(self, rows: DataFrame, purpose: str):
        spark = rows.sparkSession
        self._folder = create_temp_folder(spark, purpose)
        _scoped_tables.get([]).append(self)
        rows.write.parquet(f"{self._folder}/rows")
        self.rows = spark.read.schema(rows.schema).parquet(f"{self._folder}/rows")

    def file_bytes(self) -> int:
        fs, hadoop_path = files.resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        return fs.getContentSummary(hadoop_path).getLength()

    def discard(self) -> None:
        """Delete the files before application exit, e.g. to free a previous iteration's state."""
        fs, hadoop_path = files.resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back to truncate the lineage."""
    return ScratchTable(rows, purpose).rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created within the scope.

    Long-running jobs cannot rely on application exit to free the storage.
    """
    tables: list[ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.discard()
