"""Dictionary encoding: map values to consecutive indices, at any cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from foldwise.operators.ordering import GlobalOrder
from foldwise.workspace import materialize


def ascending_index(df: DataFrame, value_col: str, index_col: str) -> DataFrame:
    """Return the distinct non-null values, numbered from 1 in ascending order in ``index_col``."""
    distinct_df = materialize(
        df.select(value_col).filter(col(value_col).isNotNull()).distinct()
    )
    return GlobalOrder(distinct_df, [value_col]).numbered(index_col)


def frequency_index(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct non-null values with their ``row_count`` and ``label_index``.

    The index is zero-based and ordered by descending frequency, then by ascending value.
    """
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(count("*").alias("row_count"))
    )
    sort_keys_df = materialize(counts_df).withColumn("_rarity", -col("row_count"))
    order = GlobalOrder(sort_keys_df, ["_rarity", value_col], group_by)
    return order.numbered("label_index", first=0).drop("_rarity")
