from __future__ import annotations

import pytest

from cohortwatch.llm.corpus import join_one_row_per_key
from cohortwatch.operators.small_tables import local_table
from tests.llm.corpora import assert_rows_equal
from tests.test_plans import get_query_plan

ROWS = "key long, text string"
WANTED = "key long, n_rows long"


@pytest.mark.usefixtures("any_plan")
def test_join_returns_one_row_per_requested_key(spark):
    rows = [
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, "d"),
        (3, "d"),
        (4, "e"),
    ]
    keys_df = local_table(spark, [(1, 1), (2, 2), (None, 2)], WANTED)
    actual = join_one_row_per_key(local_table(spark, rows, ROWS), keys_df, ["key"])
    assert_rows_equal(actual.select("key", "text"), [(1, "a"), (2, "b"), (None, "c")])


def test_join_avoids_shuffle_when_keys_are_unique(spark):
    df = local_table(spark, enumerate("ab"), ROWS)
    keys_df = local_table(spark, [(1, 1)], WANTED)
    assert "hashpartitioning" not in get_query_plan(
        join_one_row_per_key(df, keys_df, ["key"])
    )
