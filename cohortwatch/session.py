"""Spark session setup."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cohortwatch.sources import files, scratch

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Folds and stages repeat the same query plans, which overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # See ``operators.groups.union_groups``.
    "spark.sql.unionOutputPartitioning": "false",
}

_CONCURRENT_JOBS = 10

_applications_with_package: set[str] = set()
_ship_package_lock = Lock()


def build_session(
    app_name: str = "cohortwatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts come from the cluster config."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parent
    submitted_as_archive = not package_dir.is_dir()
    with _ship_package_lock:
        if submitted_as_archive or app_id in _applications_with_package:
            return
        path = f"{scratch.create_temp_folder(spark, 'code')}/{package_dir.name}-modules.zip"
        files.write_bytes(spark, path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(path)
        _applications_with_package.add(app_id)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent chains of Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
