from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cohortwatch.models.oversampling import generate_synthetic_students
from cohortwatch.operators.matrices import to_list_array
from tests.support import assert_same_rows


def make_students(spark, vectors, labels):
    columns = {
        "student_id": np.arange(len(labels)),
        "dropout_risk": pa.array(labels, pa.int32()),
        "features": to_list_array(np.asarray(vectors, float)),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def count_closer_neighbours(vectors, base_idx, neighbour_idx):
    """Count the other students strictly closer to ``base_idx`` than ``neighbour_idx`` is."""
    distances = np.square(vectors - vectors[base_idx]).sum(axis=1)
    return np.sum(np.delete(distances, base_idx) < distances[neighbour_idx])


def make_cohort_vectors(distribution):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 40))
    if distribution == "distant clusters":
        vectors[:, 0] += 1e6 * rng.integers(0, 12, len(vectors))
        vectors[0, 1] = 1e8
    if distribution == "a third are equal":
        vectors[:500] = 0
    return vectors


def test_large_unclustered_class_is_oversampled_from_nearest_neighbours(spark):
    size, num_synthetic = 30_000, 400
    vectors = np.random.default_rng(3).normal(size=(size, 160))
    majority_df = spark.range(size, 2 * size + num_synthetic).selectExpr(
        "id", "0", "array_repeat(0d, 160)"
    )
    rows = generate_synthetic_students(
        make_students(spark, vectors, [1] * size).union(majority_df)
    ).collect()
    hits = [
        count_closer_neighbours(vectors, row.base_id, row.neighbour_id) < 5
        for row in rows
    ]
    assert len(hits) == num_synthetic and np.mean(hits) >= 0.9


def test_synthetic_students_interpolate_same_class_neighbours(spark):
    labels = np.array([0] * 200 + [1] * 30 + [2])
    vectors = np.random.default_rng(1).normal(size=(len(labels), 4))
    students_df = make_students(spark, vectors, labels)
    synthetic_df = generate_synthetic_students(students_df)
    rows = sorted(synthetic_df.collect())
    assert [row[:2] for row in rows] == [(1, number) for number in range(1, 171)]
    for row in rows:
        base = vectors[row.base_id]
        neighbour = vectors[row.neighbour_id]
        assert row.base_id != row.neighbour_id
        assert labels[row.base_id] == labels[row.neighbour_id] == 1
        assert (
            count_closer_neighbours(
                vectors[200:230], row.base_id - 200, row.neighbour_id - 200
            )
            < 5
        )
        assert row.features == pytest.approx(base + row.gap * (neighbour - base))
    assert len({row.base_id for row in rows}) > 25
    gaps = [row.gap for row in rows]
    assert np.quantile(gaps, [0, 0.5, 1]) == pytest.approx([0, 0.5, 1], abs=0.1)
    assert_same_rows(
        generate_synthetic_students(students_df.repartition(5)), synthetic_df
    )


def test_balanced_classes_produce_no_synthetic_students(spark):
    assert generate_synthetic_students(
        make_students(spark, np.eye(4), [0, 0, 2, 2])
    ).isEmpty()
