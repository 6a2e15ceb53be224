"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def largest_file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the largest file in a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return max((status.getLen() for status in fs.listStatus(hadoop_path)), default=0)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2, ensure_ascii=False).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
