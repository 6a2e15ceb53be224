from __future__ import annotations

import numpy as np
import pytest

from cohortwatch import limits
from cohortwatch.scores import meta_features
from tests.support import make_input_table, session_settings


def test_unrounded_scores_are_counted_once_in_bounded_partitions(
    spark, monkeypatch, capsys
):
    materialize = meta_features.materialize
    num_partitions = spark.sparkContext.defaultParallelism + 1

    def explain_and_materialize(df, purpose):
        if purpose == "value-tallies":
            df.explain()
        return materialize(df, purpose)

    monkeypatch.setattr(meta_features, "materialize", explain_and_materialize)
    probabilities = np.random.default_rng(0).dirichlet([1, 1, 1], 20 * num_partitions)
    rows = [
        (i, "forest", i % 2, *probs) for i, probs in enumerate(probabilities.tolist())
    ]
    scores_df = make_input_table(spark, "prior_scores", rows)
    outcomes_df = make_input_table(
        spark, "prior_outcomes", [(row[0], 0) for row in rows]
    )
    with session_settings(spark, {limits.TASK_ROWS: 20}):
        scaler_stats = meta_features.fold_scaler_statistics(
            scores_df, outcomes_df
        ).collect()
    assert (
        capsys.readouterr().out.count(f", {num_partitions}), REPARTITION_BY_NUM") == 1
    )
    assert len(scaler_stats) == 6
    for row in scaler_stats:
        expected = np.quantile(
            probabilities[1 - row.fold :: 2, row.risk_class], [0.25, 0.5, 0.75]
        )
        assert [row.q25, row.q50, row.q75] == pytest.approx(expected)
