"""Tests for per-partition pre-aggregation into gradient histograms and coarse value counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cohortwatch.models import histogram_boosting
from cohortwatch.models.settings import BoostingSettings
from cohortwatch.operators.coarse_tallies import coarse_tallies
from cohortwatch.operators.matrices import to_list_array


def test_partitions_emit_histograms_instead_of_raw_rows(spark, monkeypatch):
    input_counts = []
    best_cuts = histogram_boosting._SplitFinder.best_cuts

    def spy_best_cuts(split_finder, histograms_df, *args):
        input_counts.append(
            tuple(histograms_df.agg(count("*"), F.sum("students")).first())
        )
        return best_cuts(split_finder, histograms_df, *args)

    monkeypatch.setattr(histogram_boosting._SplitFinder, "best_cuts", spy_best_cuts)
    students_df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "id as student_id",
        "int(id % 3) as dropout_risk",
        "false as validates",
        "array(double(id % 3), double(id % 7)) as features",
    )
    settings = BoostingSettings(
        rounds=1, max_depth=1, row_share=1.0, feature_share=1.0, max_students=None
    )
    ((tree, _, _),) = histogram_boosting.boost_distributed(students_df, settings)
    assert input_counts == [(2 * (3 + 7), 2 * 30_000)]
    assert tree.feature[0] == 0 and np.isinf(tree.threshold[1:]).all()


@pytest.mark.parametrize("levels", [[0.5], [0, 0.25, 0.2501, 0.999, 1]])
def test_coarse_tallies_are_compact_and_preserve_quantiles_and_rare_values(
    spark, levels
):
    vectors = np.random.default_rng(0).normal(size=(30_000, 6))
    vectors[:, 1] = vectors[:, 1].round()
    vectors[:20_000, 2], vectors[3:, 3], vectors[:, 4], vectors[0, 1] = (
        0,
        np.nan,
        np.nan,
        99,
    )
    vectors[::2, 5] = np.nan
    df = spark.createDataFrame(pa.table({"v": to_list_array(vectors)})).repartition(3)
    value_counts = coarse_tallies(df, col("v"), levels, variety=32).toPandas()
    assert len(value_counts) < vectors.size / 50 and set(value_counts["place"]) == {
        0,
        1,
        2,
        3,
        5,
    }
    for feature_idx, group in value_counts.groupby("place"):
        values = vectors[~np.isnan(vectors[:, feature_idx]), feature_idx]
        actual = np.quantile(np.repeat(group["value"], group["count"]), levels)
        np.testing.assert_array_equal(actual, np.quantile(values, levels))
        assert (
            len(group) > 32
            if len(set(values)) > 32
            else set(group["value"]) == set(values)
        )
