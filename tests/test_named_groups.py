from __future__ import annotations

from collections import Counter

import pytest

from cohortwatch import limits
from cohortwatch.operators.groups import split_by_size
from cohortwatch.operators.small_tables import local_table
from tests.support import session_settings


@pytest.mark.parametrize("crowded", [[7], [None], [7, None]])
def test_split_by_size_avoids_join_for_few_hot_keys(spark, capsys, crowded):
    sizes = {(key,): 30 if key in crowded else 2 for key in (None, 0, 7)}
    df = local_table(spark, Counter(sizes).elements(), "id long")
    with session_settings(spark, {limits.GROUP_ROWS: 16}):
        groups = split_by_size(df, ["id"])
    groups.rows().explain()
    assert "Join" not in capsys.readouterr().out
    for subset_df, size in ((groups.small, 2), (groups.large, 30)):
        assert Counter(subset_df.collect()) == {
            key: size for key in sizes if sizes[key] == size
        }
