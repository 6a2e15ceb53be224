"""Publish results so that a job can be safely rerun on the same output folder.

New output replaces the previous output only after the write completes. Nothing is deleted: the
previous output is archived in a sibling ``superseded`` folder.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cohortwatch.sources import files

# Name prefixes of the part files, markers and uncommitted attempts of a Spark write.
_SPARK_PREFIXES = ("part-", "_")


def publish(
    spark: SparkSession, output_dir: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` to create a new folder, and return its final path, ``output_dir/name``.

    If that folder contains non-Spark files, leave it unchanged and raise ``FileExistsError``.
    """
    folder = f"{output_dir}/{name}"
    if not files.exists(spark, folder):
        write(folder)
        return folder

    existing_files = files.list_names(spark, folder)
    if unexpected_files := [
        file for file in existing_files if not file.startswith(_SPARK_PREFIXES)
    ]:
        raise FileExistsError(
            f"{folder} holds files that are not an earlier result: {unexpected_files}"
        )
    timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    write(f"{folder}-{timestamp}")
    files.move(spark, folder, f"{output_dir}/superseded/{name}-{timestamp}")
    files.move(spark, f"{folder}-{timestamp}", folder)
    return folder


def publish_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet via ``publish`` and read it back."""
    folder = publish(df.sparkSession, output_dir, name, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
