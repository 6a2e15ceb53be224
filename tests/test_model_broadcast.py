from __future__ import annotations

from unittest.mock import Mock

from cohortwatch.models.boosting import BoostedModels
from cohortwatch.models.settings import BoostingSettings


def test_subsequent_batches_reuse_broadcast_model(spark, monkeypatch):
    columns = [
        "id as student_id",
        "int(id / 50) as dropout_risk",
        "array(double(id)) as features",
    ]
    students_df = spark.range(150).selectExpr(*columns, "false as validates")
    model = BoostedModels.fit([students_df], [BoostingSettings(rounds=5)])
    expected = sorted(model.score(students_df).collect())

    monkeypatch.setattr(
        spark.sparkContext, "broadcast", Mock(wraps=spark.sparkContext.broadcast)
    )
    batches = [
        model.score(students_df.filter(f"student_id % 2 = {n}")).collect()
        for n in (0, 1)
    ]
    assert sorted(batches[0] + batches[1]) == expected
    spark.sparkContext.broadcast.assert_not_called()
