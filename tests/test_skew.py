"""Test joins and top-N ranking on skewed keys."""

import pytest
from pyspark.sql.functions import (
    array_repeat,
    count_distinct,
    desc,
    expr,
    lit,
    repeat,
    spark_partition_id,
)

from foldwise.operators import joins
from foldwise.operators.joins import LookupTable, can_broadcast
from foldwise.operators.ranking import top_n_per_group, get_window_group_limit
from foldwise.plans.health.messages import check_leakage
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    return spark.range(0, 3_000, numPartitions=24).withColumn("key", key)


@pytest.fixture
def table(spark):
    return spark.range(5, 2_000, 2).selectExpr("id AS key", "string(id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, table, large_data_paths, how):
    salted_df = LookupTable(table, "key").join(skewed, how)
    assert "SortMergeJoin" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(table, "key", how)
    )


def test_salting_spreads_hot_key_and_nulls_across_partitions(
    spark, skewed, table, large_data_paths
):
    joined_df = (
        LookupTable(table, "key")
        .join(skewed, "left")
        .withColumn("task", spark_partition_id())
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partitions_per_key = dict(
            joined_df.groupBy("key").agg(count_distinct("task")).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert partitions_per_key[7] >= 6
    assert partitions_per_key[None] >= 6


def test_broadcast_decision_uses_measured_bytes(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    keys_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in get_physical_plan(
        LookupTable(keys_df, "key").join(skewed)
    )
    assert not can_broadcast(keys_df.withColumn("text", repeat(lit("x"), 1_000)))
    assert not can_broadcast(keys_df.withColumn("list", array_repeat("key", 200)))


def test_leakage_check_does_not_broadcast_ids_even_for_small_files(spark, awkward_dir):
    plan = get_physical_plan(check_leakage(spark, awkward_dir))
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert collect_sorted_rows(top_df.filter("key = 7"), "place", "id") == [
        (1, 2_997),
        (2, 2_994),
    ]


def test_top_n_above_window_group_limit_is_prefiltered_per_partition(spark):
    count = get_window_group_limit(spark) + 1
    df = spark.range(0, 9_000, numPartitions=3).withColumn("key", lit(7))
    top_df = top_n_per_group(df, ["key"], [desc("id")], count)
    assert collect_sorted_rows(top_df, "place", "id") == [
        (rank, 9_000 - rank) for rank in range(1, count + 1)
    ]
    assert get_physical_plan(top_df).count("Window [") == 2
