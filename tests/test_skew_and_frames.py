"""Tests for the generic DataFrame helpers and hot-key salting."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from outskirts.operators import skew
from outskirts.operators.frames import (
    sum_by_key,
    top_n_per_group,
    add_running_total,
    split_by_range,
    repartition_evenly,
)
from outskirts.sources.scratch import materialize
from tests.support import collect_by_key, make_df, get_physical_plan, collect_multiset


@pytest.fixture
def skewed(spark):
    rows = [("hot", i % 3) for i in range(90)] + [(None, 0)] * 30 + [("a", 1), ("b", 2)]
    return make_df(spark, rows, "key string, n bigint")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, tiny_slices, how):
    lookup_df = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4)],
        "key string, fact bigint",
    )
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], how)
    assert "_slice" in get_physical_plan(joined_df)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "is_hot", ["id % 3 = 0", "id < 300000"], ids=["scattered", "in one partition"]
)
def test_duplicate_rows_of_hot_key_are_distributed_across_salt_buckets(spark, is_hot):
    df = spark.range(0, 900_000, 1, 3).selectExpr(f"if({is_hot}, -1, id) AS key")
    hot_keys = skew.largest_groups(skew.sample_for_skew(df), "key")
    assert [key for key, _ in hot_keys] == [-1]
    salted_df = skew.SaltingPlan(hot_keys).deal(df, "key")
    assert (
        salted_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        <= skew.SLICE_ROWS
    )


def test_salt_bucket_size_is_bounded_with_many_hot_keys(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(skew, "TABLE_PARTS", 20)
    sizes = [1000, 300, *[130] * 5, *[15] * 30]
    df = make_df(
        spark,
        [(key,) for key, size in enumerate(sizes) for _ in range(size)],
        "key bigint",
    )
    hot_keys = skew.largest_groups(skew.sample_for_skew(df), "key")
    assert sorted(key for key, _ in hot_keys) == list(range(7))
    max_bucket_size = (
        skew.SaltingPlan(hot_keys)
        .deal(df, "key")
        .groupBy("key", "_slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_bucket_size <= sum(sizes) / skew.TABLE_PARTS


def test_salting_is_independent_of_row_order_within_partition(spark):
    df = spark.range(0, 500, 1, 1).selectExpr("id % 3 AS key", "id % 7 AS n", "id")
    ascending_df, descending_df = (
        materialize(df.sortWithinPartitions(order).drop("id"))
        for order in ("id", desc("id"))
    )
    salting_plan = skew.SaltingPlan([(1, 10 * skew.SLICE_ROWS)])
    assert collect_multiset(salting_plan.deal(ascending_df, "key")) == collect_multiset(
        salting_plan.deal(descending_df, "key")
    )


@pytest.mark.parametrize("limit", [0, 2, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(0, 4000, 1, 5).withColumn("parity", col("id") % 2)
    ranked_df = top_n_per_group(df, limit, ["id"], ["parity"])
    assert collect_by_key(ranked_df.select("id", "place")) == {
        i: i // 2 + 1 for i in range(2 * limit)
    }


def test_repartition_evenly_balances_partitions_and_supports_caching(skewed):
    repartitioned_df = repartition_evenly(
        materialize(skewed.coalesce(1)), 4, cache=True
    )
    assert repartitioned_df.is_cached and collect_multiset(
        repartitioned_df
    ) == collect_multiset(skewed)
    assert sorted(
        collect_by_key(repartitioned_df.groupBy(spark_partition_id()).count()).values()
    ) == [30, 30, 31, 31]
    repartitioned_df.unpersist()
    with pytest.raises(ValueError, match="partitions"):
        repartition_evenly(skewed, 0)


def test_sum_by_key_keeps_null_keys_and_fills_missing_with_zero(spark, skewed):
    other_df = make_df(spark, [(None, 5), ("c", 7)], "key string, m bigint")
    expected = {"hot": (90, 0), None: (0, 5), "a": (1, 0), "b": (2, 0), "c": (0, 7)}
    assert collect_by_key(sum_by_key(skewed, other_df, by=["key"])) == expected


def test_running_total_accumulates_across_large_position_gaps(spark):
    df = make_df(
        spark,
        [(-5, 1), (0, 2), (7, 3), (10**7, 4), (10**12, 5)],
        "position bigint, n bigint",
    )
    totals_df = add_running_total(df, "position", "n", "so_far")
    assert collect_by_key(totals_df.select("n", "so_far")) == {
        1: 1,
        2: 3,
        3: 6,
        4: 10,
        5: 15,
    }


def test_split_by_range_does_not_drop_or_duplicate_rows(spark):
    splits = [
        sorted(row.id for row in split_df.collect())
        for split_df in split_by_range(spark.range(100), "id", 3)
    ]
    assert all(splits) and sum(splits, []) == list(range(100))
