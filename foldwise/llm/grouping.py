"""Aggregations that can be joined back to data with skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def aggregate_by_key(df: DataFrame, key_col: str, **aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per key without preventing skew join optimization on ``key_col``.

    Adaptive query execution (AQE) splits a skewed join key across tasks only if both sides come
    directly from a shuffle. After a plain ``groupBy(key_col)``, Spark would reuse the aggregate's
    partitioning and send all rows for that key to one task. Wrapping the grouping key in a struct
    forces another shuffle of the small, aggregated side instead.
    """
    grouped = df.groupBy(struct(key_col).alias("_key"))
    aggregated_df = grouped.agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return aggregated_df.select(col("_key")[key_col].alias(key_col), *aggregates)
