"""Ranking and top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

_GROUP_LIMIT_CONF_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"
_SHARE = "_share"


def get_window_group_limit(spark: SparkSession) -> int:
    """Return the largest per-group row limit that Spark pushes down before a shuffle."""
    return int(spark.conf.get(_GROUP_LIMIT_CONF_KEY))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``rank_col``.

    Spark applies a ``row_number`` limit in each task before the shuffle (a partial
    WindowGroupLimit), so even a skewed group shuffles at most ``n`` rows per task. If ``n`` exceeds
    Spark's threshold, an extra shuffle first applies the limit per group and input partition.
    """

    def rank_and_limit(df: DataFrame, *extra_keys: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*group_by, *extra_keys).orderBy(*order_by)
        )
        return (
            df.withColumn(rank_col, rank).filter(col(rank_col) <= n).drop(*extra_keys)
        )

    if n > get_window_group_limit(df.sparkSession):
        df = rank_and_limit(df.withColumn(_SHARE, spark_partition_id()), _SHARE)
    return rank_and_limit(df)


def collect_ranked_lists(
    ranked_df: DataFrame, group_by: Sequence[str], entry: Column, output_col: str
) -> DataFrame:
    """Collect :func:`top_n_per_group` output into a rank-ordered array of ``entry`` per group."""
    entries = sort_array(collect_list(struct("place", entry.alias("entry"))))
    return ranked_df.groupBy(*group_by).agg(entries["entry"].alias(output_col))


def report_rank(*order_by: Column | str) -> Column:
    """Return a 1-based rank for reports whose size is set by parameters, e.g. a row per feature."""
    return row_number().over(Window.orderBy(*order_by))
