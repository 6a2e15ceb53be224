from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortwatch import limits
from cohortwatch.operators import scaling
from cohortwatch.operators.matrices import to_list_array
from cohortwatch.operators.scaling import MedianImputer
from cohortwatch.sources.scratch import materialize
from tests.support import session_settings


def test_imputer_fits_exact_medians_on_large_wide_table_without_percentile_approx(
    spark, monkeypatch
):
    monkeypatch.setattr(
        F, "percentile_approx", lambda *_: pytest.fail("this sorts every cell")
    )
    vectors = np.random.default_rng(0).normal(size=(600, 140))
    vectors[vectors > 1.5] = np.nan
    vectors_with_nulls = pa.array(
        vectors.tolist(), pa.list_(pa.float64()), from_pandas=True
    )
    df = spark.createDataFrame(pa.table({"v": vectors_with_nulls}))
    with session_settings(spark, {limits.GROUP_ROWS: 200}):
        imputer = MedianImputer.fit(df, col("v"), 140)
    np.testing.assert_allclose(
        imputer.medians, np.nanmedian(vectors, axis=0), rtol=1e-12
    )


def test_scaler_fits_wide_table_with_few_rows_without_full_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        scaling, "exact_quantiles", lambda *_: pytest.fail("all are shuffled")
    )
    vectors = np.random.default_rng(0).normal(size=(15_000, 140))
    df = spark.createDataFrame(pa.table({"v": to_list_array(vectors)}))
    scaler = scaling.RobustScaler.fit(materialize(df, "vectors"), col("v"), 140)
    q1, median, q3 = np.quantile(vectors, [0.25, 0.5, 0.75], axis=0)
    np.testing.assert_allclose(
        [scaler.centres, scaler.spreads], [median, q3 - q1], 0, 1e-14
    )
