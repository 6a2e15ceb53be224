"""Test scoring with groups of features replaced by another student's values."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from cohortwatch.models.settings import BoostingSettings, ForestSettings
from cohortwatch.models.training import fit
from cohortwatch.operators.matrices import to_list_array
from tests.support import to_probability_matrix


@pytest.mark.parametrize(
    "settings", [BoostingSettings(rounds=70, min_leaf=3), ForestSettings(trees=3)]
)
def test_score_swapped_matches_scoring_manually_swapped_features(spark, settings):
    rng, num_students = np.random.default_rng(0), 300
    features = rng.normal(size=(num_students, 4))
    permuted_features = rng.permutation(features)
    group_masks = (
        np.vstack([np.eye(4), [1, 1, 0, 0], [0, 1, 1, 0], np.ones(4), np.zeros(4)]) > 0
    )
    columns = {
        "student_id": np.arange(num_students),
        "dropout_risk": np.digitize(features.sum(axis=1), [0, 1.5]).astype(np.int32),
        "validates": np.zeros(num_students, bool),
        "features": to_list_array(features),
        "donor": to_list_array(permuted_features),
    }
    students_df = spark.createDataFrame(pa.table(columns)).coalesce(1)
    model = fit(students_df, settings)
    actual = model.score_swapped(students_df, group_masks).toArrow()
    actual = actual.sort_by([("student_id", "ascending"), ("group_no", "ascending")])

    swapped = np.where(
        group_masks, permuted_features[:, None], features[:, None]
    ).reshape(-1, 4)
    swapped_table = pa.table(
        {"student_id": np.arange(len(swapped)), "features": to_list_array(swapped)}
    )
    expected = model.score(spark.createDataFrame(swapped_table).coalesce(1)).toArrow()
    expected = to_probability_matrix(expected.sort_by("student_id"))
    np.testing.assert_allclose(
        to_probability_matrix(actual), expected, rtol=0, atol=1e-12
    )
