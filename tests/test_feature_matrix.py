from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from cohortwatch.attendance.queries import attendance_features
from cohortwatch.notes.queries import note_features
from cohortwatch.plans import queries
from cohortwatch.roster.queries import roster_features
from cohortwatch.sources.csv_files import write_csv
from cohortwatch.sources.schemas import SCHEMAS
from cohortwatch.sources.tables import read_table
from tests.support import assert_same_rows, macro_f1

KEYS = ["roster", "dropout_risk"]


def flatten_to_pandas(df) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed by student ID, with one column per array element."""
    pdf = df.toPandas().set_index("student_id").sort_index()
    for name in [name for name, dtype in df.dtypes if dtype.startswith("array")]:
        elements = pd.DataFrame(pdf.pop(name).tolist(), index=pdf.index, dtype=float)
        pdf = pdf.join(elements.add_prefix(f"{name}_"))
    return pdf


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_feature_tables_are_joined_imputed_and_scaled(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    joined = flatten_to_pandas(roster_features(spark, data_dir))
    for feature_query in (attendance_features, note_features):
        joined = joined.join(flatten_to_pandas(feature_query(spark, data_dir)))
    is_train = joined.pop("roster") == "train"
    imputed = joined.fillna(joined[is_train].median()).fillna(0)

    matrix = flatten_to_pandas(queries.feature_matrix(spark, data_dir)).drop(
        columns=KEYS
    )
    assert sorted(matrix.columns) == sorted(imputed.columns)
    np.testing.assert_allclose(matrix, imputed[matrix.columns], atol=1e-8)

    q25, median, q75 = np.quantile(matrix[is_train], [0.25, 0.5, 0.75], axis=0)
    expected = (matrix - median) / np.where(q75 - q25 < 1e-12, 1, q75 - q25)
    vectors_df = queries.scaled_feature_vectors(spark, data_dir, str(tmp_path))
    scaled = flatten_to_pandas(vectors_df).drop(columns=KEYS)
    np.testing.assert_allclose(scaled, expected, atol=1e-6)
    feature_names = json.loads((tmp_path / "feature_names.json").read_text())
    assert len(feature_names) == scaled.shape[1] and feature_names[:87] == list(
        matrix.columns[:87]
    )


def test_csv_and_parquet_inputs_produce_same_features(spark, small_dir, tmp_path):
    for name in SCHEMAS:
        # CSV cannot distinguish an empty string from null.
        df = read_table(spark, small_dir, name).replace("", None)
        write_csv(df, str(tmp_path / "csv" / f"{name}.csv"))
        df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
    csv_df, parquet_df = (
        queries.feature_matrix(spark, str(tmp_path / subdir))
        for subdir in ("csv", "tables")
    )
    assert_same_rows(csv_df, parquet_df)
