"""Tests comparing row numbers and running totals across range partitions with plain Python."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, spark_partition_id

from foldwise.operators import ordering
from foldwise.operators.ordering import GlobalOrder
from tests.support import get_physical_plan, collect_sorted_rows

LONGS = st.integers(-(2**63), 2**63 - 1)
GROUP_KEYS = st.sampled_from([None, "", "hot", "hot", "hot", "Hot", 'é "quoted"'])


@settings(
    max_examples=8, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)
@given(
    rows=st.dictionaries(
        LONGS, st.tuples(GROUP_KEYS, st.integers(-9, 9)), min_size=20, max_size=90
    )
)
def test_running_totals_match_python_reference(spark, large_data_paths, rows):
    totals, expected = Counter(), []
    for key, (group, amount) in sorted(rows.items()):
        totals[group] += amount
        expected.append((key, totals[group]))
    df = spark.createDataFrame(
        [(key, *values) for key, values in rows.items()],
        "key BIGINT, name STRING, amount INT",
    )
    totals_df = GlobalOrder(df, ["key"], ["name"]).running_totals(so_far=col("amount"))
    assert collect_sorted_rows(totals_df, "key", "so_far") == expected


def test_skewed_group_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", (10_000, 10_000))
    df = spark.range(120_000).withColumn("user", expr("if(id % 4 = 0, id, -1)"))
    numbered_df = GlobalOrder(df, ["id"], ["user"]).numbered("place")
    partition_sizes = [
        size for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 12
    assert max(partition_sizes) < 15_000
    assert "SinglePartition" not in get_physical_plan(numbered_df)
    max_row_number, distinct_count = numbered_df.agg(
        F.max("place"), count_distinct("user", "place")
    ).first()
    assert (max_row_number, distinct_count) == (90_000, 120_000)


def test_row_numbers_are_stable_across_task_retries(spark, large_data_paths):
    def fail_once(batches):
        context = TaskContext.get()
        if context.partitionId() % 2 and context.attemptNumber() == 0:
            raise OSError("this failure is made up for the test")
        yield from batches

    numbered_df = GlobalOrder(spark.range(0, 900, 3).repartition(5), ["id"]).numbered(
        "place", first=0
    )
    retried_rows = numbered_df.mapInArrow(fail_once, numbered_df.schema).collect()
    assert retried_rows == [(3 * index, index) for index in range(300)]


def test_position_lookup_prunes_ranges_before_shuffle(spark, large_data_paths):
    order = GlobalOrder(spark.range(1_000), ["id"])
    selected_df = order.at_positions("place", [(-5, 2), (500, 501), (1_000, 2_000)])
    assert collect_sorted_rows(selected_df) == [
        (0, 1),
        (1, 2),
        (499, 500),
        (500, 501),
        (999, 1_000),
    ]
    pre_shuffle_plan = get_physical_plan(selected_df).rpartition("Exchange")[2]
    assert "Filter _range" in pre_shuffle_plan


def test_position_lookup_handles_thousands_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", (4, 4))
    selected_df = GlobalOrder(spark.range(20_000), ["id"]).at_positions(
        "place", [(12_345, 12_346)]
    )
    assert collect_sorted_rows(selected_df) == [(12_344, 12_345), (12_345, 12_346)]


def test_range_boundaries_from_multiple_tasks_truncate_long_strings(
    spark, large_data_paths, monkeypatch
):
    monkeypatch.setattr(ordering, "SAMPLED_KEYS_PER_TASK", 150)
    df = spark.range(600).withColumn(
        "name", expr("concat(100 + id % 50, repeat('x', 9000))")
    )
    ranges = ordering.KeyRanges(df.select("name", "id"), 600, 12)
    assert [len(boundary["name"]) for boundary in ranges.cuts] == [
        ordering.BOUNDARY_TEXT_CHARS
    ] * 11
    numbered_df = GlobalOrder(df, ["id"], ["name"]).numbered("place", first=0)
    assert collect_sorted_rows(numbered_df, "id", "place") == [
        (key, key // 50) for key in range(600)
    ]


def test_position_lookup_rejects_grouped_ordering(spark):
    order = GlobalOrder(spark.range(3).withColumn("user", lit(1)), ["id"], ["user"])
    with pytest.raises(ValueError, match="without groups"):
        order.at_positions("place", [(1, 1)])
