from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col

from cohortwatch import limits
from cohortwatch.operators import groups
from cohortwatch.operators.small_tables import local_table
from tests.support import session_settings


def test_id_filter_avoids_shuffle_above_broadcast_row_limit(spark, monkeypatch):
    monkeypatch.setattr(
        groups, "salted_join", lambda *_: pytest.fail("the rows were shuffled")
    )
    df = spark.range(-400, 400)
    keys_df = spark.range(-300, 300, 3)
    with session_settings(spark, {limits.BROADCAST_ROWS: 20}):
        matched_df = groups.rows_with_keys(df, keys_df, col("id"))
        assert sorted(row.id for row in matched_df.collect()) == list(
            range(-300, 300, 3)
        )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_id_filter_handles_boundary_null_and_duplicate_ids(spark, broadcast_rows):
    target_ids = [None, -(2**63), 2**63 - 1, -1, 63]
    other_ids = [0, 1, 64, -64, 127, 2**63 - 2]
    df, keys_df = (
        local_table(spark, [(key,) for key in 2 * values], "id long")
        for values in (target_ids + other_ids, target_ids)
    )
    with session_settings(spark, {limits.BROADCAST_ROWS: broadcast_rows}):
        matched_rows = groups.rows_with_keys(df, keys_df, col("id")).collect()
    assert Counter(matched_rows) == {(key,): 2 for key in target_ids}
