"""Compute validation scores for many decision trees, trained jointly in a few passes over the data.

Large nodes are split level by level, using histograms that Spark aggregates for all trees in one
pass. The rows of each smaller node are then shuffled to one task, which grows the node's entire
subtree (Panda et al., "PLANET", VLDB 2009). Held-out rows are shuffled with the training rows and
counted in the leaves, so a full tree never has to be collected.

Decision tree training is deterministic, and no split depends on the maximum depth. A shallower
tree is therefore exactly the deepest tree truncated to that depth, regardless of data size.
Splitting, tie-breaking and pruning follow MLlib's rules.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from foldwise.functions.draws import uniform_hash
from foldwise.learning import tree_counts
from foldwise.learning.classifiers import TrainingSet
from foldwise.learning.tree_counts import BinEncoding, Tree
from foldwise.parallel import round_up_to_core_multiple, task_count
from foldwise.workspace import checkpoint, materialize

# Approximate sample size for quantile bin edges (MLlib uses 10,000). All rows are then binned.
BINNING_SAMPLE_SIZE = 50_000
ROWS_PER_BLOCK = 100_000
# Nodes with more rows than this are never shuffled to a single task.
ROWS_PER_BRANCH = 1_000_000
ROWS_PER_GROWING_TASK = (20_000, 8_000_000)


class TreeFit(NamedTuple):
    """Parameters for a tree fitted with ``fold`` held out."""

    fold: int
    max_bins: int
    impurity: str


def compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between distinct values that form roughly equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    edge_indices = []
    target = stride = len(values) / max_bins
    for i, (count_before, count_after) in enumerate(pairwise(counts.cumsum().tolist())):
        if abs(count_before - target) < abs(count_after - target):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


def _init_trees(
    tagged_df: DataFrame, row_count: int, fits: Sequence[TreeFit], max_depth: int
) -> tuple[BinEncoding, list[Tree]]:
    """Return a shared bin encoding and empty trees, each with bins from its own training rows."""
    sample = tagged_df.filter(
        uniform_hash("id", 0, "bin edges") < BINNING_SAMPLE_SIZE / row_count
    ).toArrow()
    values = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    folds = sample["tag"].to_numpy() // 2
    edges = {
        (fold, max_bins): [
            compute_bin_edges(feature, max_bins) for feature in values[folds != fold].T
        ]
        for fold, max_bins in {fit[:2] for fit in fits}
    }
    shared_edges = [
        np.unique(np.concatenate(feature)) for feature in zip(*edges.values())
    ]
    feature_of = np.repeat(
        np.arange(len(shared_edges)), [len(feature) + 1 for feature in shared_edges]
    )

    def init_tree(fit: TreeFit) -> Tree:
        end_masks = [
            np.append(mask, True) for mask in map(np.isin, shared_edges, edges[fit[:2]])
        ]
        return Tree(
            fit.fold,
            fit.impurity,
            max_depth,
            feature_of,
            np.flatnonzero(np.hstack(end_masks)),
        )

    max_value = max(len(feature_of), *(2 * fit.fold + 1 for fit in fits))
    return BinEncoding(shared_edges, np.min_scalar_type(max_value)), [
        *map(init_tree, fits)
    ]


def build_binned_blocks(
    training: TrainingSet, fold_of_row: Column, fits: Sequence[TreeFit], max_depth: int
) -> tuple[DataFrame, BinEncoding, list[Tree]]:
    """Bin the rows once for all ``fits``; return the blocks, encoding and an empty tree per fit."""
    tag = (2 * fold_of_row + col("label")).cast("int").alias("tag")
    tagged_df = training.rows.select(
        "id", vector_to_array(col("features")).alias("features"), tag
    )
    coding, trees = _init_trees(tagged_df, training.row_count, fits, max_depth)
    to_blocks = partial(coding.blocks, size=ROWS_PER_BLOCK)
    return (
        checkpoint(
            tagged_df.drop("id").mapInArrow(to_blocks, tree_counts.BLOCK_SCHEMA)
        ),
        coding,
        trees,
    )


def _split_large_nodes(
    blocks_df: DataFrame, coding: BinEncoding, trees: Sequence[Tree]
) -> list[tuple[int, int, int]]:
    """Grow the top levels of ``trees``; return ``tree, depth, node`` for each remaining subtree."""
    active_trees, subtrees = dict(enumerate(trees)), []
    while active_trees:
        count_cells = partial(
            tree_counts.count_cells, coding=coding, trees=active_trees
        )
        partial_counts_df = blocks_df.mapInArrow(
            count_cells, tree_counts.CELL_COUNTS_SCHEMA
        )
        totals = partial_counts_df.groupBy("tree", "cell").sum("count").toArrow()
        tree_ids, cells, counts = (column.to_numpy() for column in totals.columns)
        for tree_id, tree in active_trees.items():
            hist, depth = np.zeros(tree.next_shape(), np.int64), len(tree.cuts)
            hist.put(cells[tree_ids == tree_id], counts[tree_ids == tree_id])
            subtrees += [
                (tree_id, depth, int(node))
                for node in tree.cut_next(hist, ROWS_PER_BRANCH)
            ]
        active_trees = {
            tree_id: tree
            for tree_id, tree in active_trees.items()
            if tree.cuts[-1].max() >= 0
        }
    return subtrees


def _grow_subtrees(
    blocks_df: DataFrame,
    coding: BinEncoding,
    trees: Sequence[Tree],
    subtrees: list[tuple[int, int, int]],
) -> DataFrame:
    """Grow ``subtrees``, assigned to tasks round-robin and largest first; return their nodes."""
    spark = blocks_df.sparkSession
    sizes = [
        int(trees[tree].counts[depth][node].sum()) for tree, depth, node in subtrees
    ]
    num_tasks = round_up_to_core_multiple(
        spark, task_count(spark, sum(sizes), ROWS_PER_GROWING_TASK)
    )
    tasks = defaultdict(dict)
    for rank, (_, (tree, depth, node)) in enumerate(
        sorted(zip(sizes, subtrees), reverse=True)
    ):
        tasks[tree, depth][node] = rank % num_tasks
    split_by_node = partial(
        tree_counts.cut_pieces, coding=coding, trees=trees, tasks=tasks
    )
    partitioned_df = blocks_df.mapInArrow(
        split_by_node, tree_counts.NODE_BLOCK_SCHEMA
    ).repartitionById(num_tasks, "task")
    return partitioned_df.groupBy("task", "tree", "depth", "node").applyInArrow(
        lambda node_blocks: tree_counts.grow_subtree(node_blocks, coding, trees),
        tree_counts.NODES_SCHEMA,
    )


def held_out_counts(
    training: TrainingSet,
    fold_of_row: Column,
    fits: Sequence[TreeFit],
    depths: Sequence[int],
) -> DataFrame:
    """Count held-out ``positives`` and ``negatives`` per ``score``, the probability of label 1.

    ``fit`` is an index into ``fits``, and ``cut`` is an index into ``depths``.
    """
    for fit in fits:
        if (
            fit.max_bins < 2
            or fit.impurity not in tree_counts.IMPURITIES
            or min(depths) < 0
        ):
            raise ValueError(f"no tree can be grown as {fit} to the depths {depths}")
    blocks_df, coding, trees = build_binned_blocks(
        training, fold_of_row, fits, max(depths)
    )
    subtrees = _split_large_nodes(blocks_df, coding, trees)
    subtree_nodes_df = materialize(_grow_subtrees(blocks_df, coding, trees, subtrees))

    subtree_roots = defaultdict(list)
    for root in subtree_nodes_df.filter("node IS NOT NULL").collect():
        subtree_roots[root.tree].append((root.depth, root.node, root.opens))
    upper_tables = [
        tree.leaves(grafts=subtree_roots[tree_id]) for tree_id, tree in enumerate(trees)
    ]
    tree_ids = np.repeat(
        np.arange(len(upper_tables), dtype=np.int32), [*map(len, upper_tables)]
    )
    upper_nodes = pa.concat_tables(upper_tables).append_column("tree", [tree_ids])
    lower_nodes_df = subtree_nodes_df.filter("node IS NULL").select(
        upper_nodes.column_names
    )
    return (
        lower_nodes_df.union(blocks_df.sparkSession.createDataFrame(upper_nodes))
        .select("*", posexplode(lit(list(depths))).alias("cut", "max_depth"))
        .filter(
            "appears <= max_depth AND max_depth < opens AND positives + negatives > 0"
        )
        .groupBy(col("tree").alias("fit"), "cut", "score")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
