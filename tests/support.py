"""Helpers for building inputs and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession

from cohortwatch.names import LABEL, PREDICTED, PROBABILITIES, RISK_CLASSES, STUDENT
from cohortwatch.operators.small_tables import local_table
from cohortwatch.sources.schemas import SCHEMAS

NOON = datetime(2024, 3, 4, 12, tzinfo=UTC)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_input_table(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return local_table(spark, rows, SCHEMAS[name].toDDL())


def collect_by_student(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    rows_by_student = {row[STUDENT]: row for row in rows}
    assert len(rows_by_student) == len(rows), "a student has several rows"
    return rows_by_student


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    inexact_type_checks = (pa.types.is_floating, pa.types.is_list)
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not any(check(f.type) for check in inexact_type_checks)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), err_msg=f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(expected.value_lengths()), name
        _assert_same_values(name, pc.list_flatten(actual), pc.list_flatten(expected))
        return
    assert actual.type == expected.type, name
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-9, atol=1e-10, err_msg=name
        )
    else:
        np.testing.assert_array_equal(
            actual.drop_null(), expected.drop_null(), err_msg=name
        )


def macro_f1(predictions: pa.Table) -> float:
    y_true = np.asarray(predictions[LABEL])
    y_pred = np.asarray(predictions[PREDICTED])
    true_positives = [
        np.sum((y_true == risk) & (y_pred == risk)) for risk in RISK_CLASSES
    ]
    denominators = [
        np.sum(y_true == risk) + np.sum(y_pred == risk) for risk in RISK_CLASSES
    ]
    return float(np.mean(2 * np.array(true_positives) / np.maximum(denominators, 1)))


def to_probability_matrix(predictions: pa.Table) -> np.ndarray:
    return np.column_stack([predictions[name] for name in PROBABILITIES])


def assert_valid_scores(predictions: pa.Table) -> None:
    probabilities = to_probability_matrix(predictions)
    assert probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-12)
    np.testing.assert_array_equal(probabilities.argmax(axis=1), predictions[PREDICTED])


def assert_within_rank_error(
    estimate: float | None, values: np.ndarray, level: float, rank_error: float
) -> None:
    """Assert that the estimate lies between the exact quantiles at ``level`` +/- ``rank_error``."""
    if len(values) == 0:
        assert estimate is None
    else:
        assert np.quantile(values, level - rank_error, method="lower") <= estimate
        assert estimate <= np.quantile(values, level + rank_error, method="higher")
