"""Connected components using only DataFrame operations.

Implements the alternating small-star/large-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step increases the edge count, and a chain of n
nodes converges in about log n iterations. Neighbours are aggregated to their minimum and never
collected, so node degree is unrestricted. Each iteration is checkpointed to shared storage,
replacing the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from foldwise.llm.grouping import aggregate_by_key
from foldwise.workspace import ScratchTable


def _find_parents(edges_df: DataFrame) -> DataFrame:
    return aggregate_by_key(edges_df, "high", parent=F.min("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return (
        edges_df.join(_find_parents(edges_df), "high")
        .select(child, "parent")
        .toDF("high", "low")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents_df = _find_parents(edges_df).withColumnRenamed("high", "low")
    joined_df = edges_df.join(parents_df, "low", "left")
    return joined_df.select("high", coalesce("parent", "low").alias("low"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, hangs)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        (bool_or("hangs") & (count("*") > 1)).alias("is_inner")
    )
    return nodes_df.filter("is_inner").count() == 0


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Return ``node, component`` for the two-column edge list ``graph_df``.

    Each component is identified by its smallest node, which has no row of its own. Edge direction,
    duplicate edges, self-loops and edges with a null endpoint are ignored.
    """
    src_col, dst_col = graph_df.columns
    edges_df = graph_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    checkpoint = ScratchTable(edges_df.distinct())
    while not _is_star_forest(checkpoint.rows):
        with checkpoint as edges_df:
            checkpoint = ScratchTable(_large_star(_small_star(edges_df)).distinct())
    return checkpoint.rows.toDF("node", "component")


def with_component(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Set ``component`` by joining on ``node_col``. An isolated node is its own component."""
    lookup_df = components_df.withColumnRenamed("node", node_col)
    joined_df = df.drop("component").join(lookup_df, node_col, "left")
    return joined_df.withColumn("component", coalesce("component", node_col))
