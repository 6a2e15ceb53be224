from __future__ import annotations

import math
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from cohortwatch import limits
from cohortwatch.operators import folds
from cohortwatch.operators.groups import (
    lookup_join,
    union_groups,
    rows_with_keys,
    split_by_size,
)
from cohortwatch.operators.matrices import sum_arrays
from cohortwatch.operators.ordered import OrderedGroups
from cohortwatch.operators.quantiles import exact_quantiles
from cohortwatch.operators.scaling import MedianImputer, RobustScaler
from cohortwatch.operators.small_tables import JoinSide, collect_values, local_table
from tests.support import session_settings


def test_only_groups_above_row_limit_are_large(spark):
    df = local_table(
        spark, [("full",)] * 4 + [("over",)] * 5 + [(None,)] * 9, "key string"
    )
    with session_settings(spark, {limits.GROUP_ROWS: 4}):
        groups = split_by_size(df, ["key"])
    assert Counter(key for (key,) in groups.small.collect()) == {"full": 4}
    assert Counter(key for (key,) in groups.large.collect()) == {"over": 5, None: 9}
    assert split_by_size(df, ["key"]).large is None


def test_hot_key_is_detected_without_counting_every_key(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000)
    df = spark.range(1_500_000).select(key.alias("key"))
    groups = split_by_size(df, ["key"])
    assert groups.large.groupBy("key").count().collect() == [(-1, 500_000)]
    assert groups.small.count() == 1_000_000


def test_union_groups_does_not_inherit_input_partitioning(spark):
    small_df, large_df = (
        spark.range(start, start + 100).repartition(4, "id") for start in (0, 100)
    )
    assert union_groups(small_df, large_df).rdd.getNumPartitions() == 8


def test_union_groups_handles_union_output_partitioning_without_changing_config(spark):
    config_key = "spark.sql.unionOutputPartitioning"
    with session_settings(spark, {config_key: "true"}):
        dfs = [
            spark.range(n).repartition(4, "id").groupBy("id").count() for n in (50, 100)
        ]
        assert union_groups(*dfs).rdd.getNumPartitions() == 8
        assert spark.conf.get(config_key) == "true"


def test_join_side_is_broadcast_only_within_row_and_byte_limits(spark):
    narrow_df = spark.range(150_000)
    wide_df = spark.range(40).select(repeat(lit("x"), 1 << 20))
    assert JoinSide(narrow_df).is_small
    assert not JoinSide(wide_df.toDF("text")).is_small
    with session_settings(spark, {limits.BROADCAST_ROWS: 149_999}):
        assert not JoinSide(narrow_df).is_small


@pytest.mark.usefixtures("any_plan")
def test_ordered_groups_match_sequential_reference(spark):
    rng = random.Random(1)
    series = {
        "long": [rng.choice([None, rng.randrange(9)]) for _ in range(150)],
        "mostly empty": [5, *[None] * 70, 6, None],
        "exact pieces": list(range(32)),
        None: list(range(20)),
        "short": [None, 3],
    }
    rows = [
        (key, 7 * step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    df = local_table(
        spark, rng.sample(rows, len(rows)), "key string, step int, value int"
    )
    result = (
        OrderedGroups.of(split_by_size(df, ["key"]), ["step"])
        .with_lookback("two_back", 2, lambda window: lag("value", 2).over(window))
        .with_running_sum("total", coalesce("value", lit(0)))
        .with_latest_earlier(latest=col("value"))
        .rows()
        .orderBy("step")
        .collect()
    )
    for key, values in series.items():
        group_rows = [row for row in result if row.key == key]
        forward_filled = [
            None,
            *accumulate(values, lambda acc, x: acc if x is None else x),
        ]
        assert [row.position for row in group_rows] == list(range(len(values)))
        assert {row.group_size for row in group_rows} == {len(values)}
        assert [row.two_back for row in group_rows] == [None, None, *values[:-2]]
        assert [row.total for row in group_rows] == list(
            accumulate(value or 0 for value in values)
        )
        assert [row.latest for row in group_rows] == forward_filled[:-1]


def test_duplicate_sort_keys_are_spread_across_partitions(spark):
    duplicates_df = spark.range(4000).select(
        lit("one").alias("key"), lit(1).alias("step")
    )
    settings = {
        limits.GROUP_ROWS: 100,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        ordered = OrderedGroups.of(split_by_size(duplicates_df, ["key"]), ["step"])
        for df in (ordered.rows(), ordered.with_running_sum("total", lit(1)).rows()):
            rows = df.withColumn("task", spark_partition_id()).collect()
            assert sorted(row.position for row in rows) == list(range(4000))
            assert max(Counter(row.task for row in rows).values()) < 1500


@pytest.mark.parametrize("group_rows", [200_000, 1000, 20])
def test_quantiles_are_exact_for_groups_of_any_size(spark, group_rows):
    rng = np.random.default_rng(2)
    samples = {
        "all distinct": rng.lognormal(0, 4, 30_001).tolist(),
        "few values": rng.integers(0, 4, 3000).astype(float).tolist(),
        "two clusters": [-1e9] * 1500 + [1e9] * 1500,
        "mostly missing": [1.0, 2.0, 10.0, 11.0] + [None] * 2000,
        "all missing": [None] * 2000,
        "single": [3.0],
    }
    levels = [0.0, 0.1, 0.5, 0.75, 1.0]
    rows = [(key, value) for key, values in samples.items() for value in values]
    with session_settings(spark, {limits.GROUP_ROWS: group_rows}):
        groups = split_by_size(
            local_table(spark, rows, "key string, value double"), ["key"]
        )
        actual = dict(exact_quantiles(groups, "value", levels).collect())
    assert actual.pop("all missing") is None
    assert len(actual) == len(samples) - 1
    for key, quantiles in actual.items():
        non_null_values = [value for value in samples[key] if value is not None]
        assert quantiles == pytest.approx(
            np.quantile(non_null_values, levels), rel=1e-12
        )


@pytest.mark.usefixtures("any_plan")
def test_skewed_lookups_do_not_drop_or_duplicate_fact_rows(spark):
    keys = ["hot"] * 100 + [None] * 40 + ["rare", "unknown"] + ["hot but unknown"] * 30
    facts_df = local_table(spark, enumerate(keys), "id int, key string")
    codes = {"hot": 1, None: 2, "rare": 3, "unused": 4}
    lookup_df = local_table(spark, codes.items(), "key string, code int")
    joined_df = lookup_join(facts_df, JoinSide(lookup_df), ["key"], col("id"))
    assert sorted(joined_df.collect()) == [
        (row_id, key, codes.get(key)) for row_id, key in enumerate(keys)
    ]
    assert rows_with_keys(facts_df, lookup_df.select("key"), col("id")).count() == 141


def test_collect_values_raises_instead_of_truncating(spark):
    assert collect_values(spark.range(3), "ids", max_rows=3) == [0, 1, 2]
    with pytest.raises(ValueError, match="too many ids"):
        collect_values(spark.range(4), "ids", max_rows=3)


def test_arrays_are_summed_per_key_across_partitions(spark):
    def emit_keyed_arrays(batch):
        for row_id in batch["id"].to_pylist():
            yield row_id % 2, row_id * np.arange(10_000)

    totals = sum_arrays(spark.range(10, numPartitions=12), emit_keyed_arrays)
    np.testing.assert_array_equal(totals[0], 20 * np.arange(10_000))
    np.testing.assert_array_equal(totals[1], 25 * np.arange(10_000))


def test_imputer_interpolates_median_and_zero_fills_all_missing_features(spark):
    vectors = [([value, math.nan],) for value in (1.0, 2.0, 3.0, 10.0, None, math.nan)]
    df = local_table(spark, vectors, "v array<double>")
    imputed_df = df.select(MedianImputer.fit(df, col("v"), 2).apply(col("v")))
    assert [vector for (vector,) in imputed_df.collect()] == [
        [x, 0] for x in (1, 2, 3, 10, 2.5, 2.5)
    ]


def test_scaler_centres_constant_feature_without_scaling(spark):
    df = local_table(spark, [([float(x), 7.0],) for x in range(5)], "v array<double>")
    scaler = RobustScaler.fit(df, col("v"), 2)
    assert df.select(scaler.apply(lit([8.0, 9.0]))).first()[0] == [3.0, 2.0]


class TestFolds:
    @staticmethod
    def deal(students, seed=42):
        shuffled_df = folds.shuffle_within_classes(students, seed)
        columns = [
            folds.fold_number(10),
            folds.fold_number(5),
            folds.is_validation_row(),
        ]
        return sorted(
            shuffled_df.select("student_id", "dropout_risk", *columns).collect()
        )

    @pytest.fixture
    def students(self, spark):
        labels = [0] * 1003 + [1] * 57 + [2] * 3
        return local_table(
            spark, enumerate(labels), "student_id long, dropout_risk int"
        )

    def test_folds_are_stratified_by_class(self, students):
        assignments = self.deal(students)
        for label in range(3):
            rows = [row for row in assignments if row[1] == label]
            for column, num_folds in ((2, 10), (3, 5)):
                sizes = [
                    sum(row[column] == fold for row in rows)
                    for fold in range(1, num_folds + 1)
                ]
                assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
            assert abs(sum(row[4] for row in rows) - len(rows) / 10) < 1

    def test_validation_rows_come_from_all_folds(self, students):
        validation_rows = [row for row in self.deal(students) if row[4]]
        assert {row[2] for row in validation_rows} == set(range(1, 11))
        assert {row[3] for row in validation_rows} == set(range(1, 6))

    def test_fold_assignment_depends_only_on_seed(self, spark, students):
        assignments = self.deal(students)
        with session_settings(spark, {limits.GROUP_ROWS: 50}):
            assert (
                self.deal(students.orderBy(desc("student_id")).repartition(3))
                == assignments
            )
        num_reassigned = sum(
            a[2] != b[2]
            for a, b in zip(assignments, self.deal(students, seed=7), strict=True)
        )
        assert num_reassigned > 0.8 * len(assignments)

    def test_balanced_weights_skip_absent_classes(self):
        assert folds.balanced_weights({0: 6, 2: 2}) == pytest.approx([8 / 12, 0, 2])
