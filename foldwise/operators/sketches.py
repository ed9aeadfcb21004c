"""Fixed-size sketches of large groups, built in a single pass.

Each task builds a partial sketch per group. A group's partial sketches are first merged in several
buckets, so no single task has to merge them all.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    floor,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    when,
)

MERGE_BUCKETS = 64
TASKS_PER_LANE_TURN = 16
# The rank error is at most 1 / (2 * QUANTILE_POINTS) + 1 / QUANTILE_ACCURACY = 0.0007.
QUANTILE_POINTS = 1_000
QUANTILE_ACCURACY = 5_000


def merge_bucket() -> Column:
    """Return the bucket in which the current partition's sketches are merged."""
    return pmod(floor(spark_partition_id() / TASKS_PER_LANE_TURN), lit(MERGE_BUCKETS))


def quantile_points(
    rows: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Summarize each group as a bounded number of quantile points, each with a ``weight``.

    Weights are integers that sum to ``QUANTILE_POINTS`` times the group's row count.
    """
    ranks = ",".join(
        str((point + 0.5) / QUANTILE_POINTS) for point in range(QUANTILE_POINTS)
    )
    rank_array = split(lit(ranks), ",").cast("array<double>")
    return (
        rows.select(*group_by, value_col, merge_bucket().alias("_lane"))
        .groupBy(*group_by, "_lane")
        .agg(
            count(value_col).alias("weight"),
            percentile_approx(value_col, rank_array, QUANTILE_ACCURACY).alias(
                "_points"
            ),
        )
        .select(*group_by, explode("_points").alias(value_col), "weight")
    )


def weight_to_row_count(weight: Column | str) -> Column:
    """Convert the total weight of a group's quantile points to its exact row count."""
    return call_function("div", weight, lit(QUANTILE_POINTS))


def estimate_quantiles(
    rows: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return the exact ``row_count`` and an estimate of each named quantile per group."""
    window = Window.partitionBy(*group_by)
    rank = F.sum("weight").over(window.orderBy(value_col)) / F.sum("weight").over(
        window
    )
    estimates = [
        F.min(when(col("_rank") >= quantile, col(value_col))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return (
        quantile_points(rows, value_col, group_by)
        .withColumn("_rank", rank)
        .groupBy(*group_by)
        .agg(weight_to_row_count(F.sum("weight")).alias("row_count"), *estimates)
    )
