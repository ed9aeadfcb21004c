"""Compute validation scores for many tree ensembles, trained together as in ``tree_grid``.

Large nodes of all trees are split level by level, using histograms that Spark aggregates in one
pass. The rows of each smaller node are shuffled to a single task, which grows its entire subtree.
The number of Spark jobs is therefore independent of the number of fits and the subtree depth.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, monotonically_increasing_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from foldwise.functions.draws import hash_bucket
from foldwise.learning import ensemble_sums, tree_grid
from foldwise.learning.classifiers import TrainingSet
from foldwise.learning.ensemble_sums import (
    BaggedMember,
    Bins,
    BoostedMember,
    Subtree,
    EnsembleMember,
)
from foldwise.learning.tree_counts import IMPURITIES, BinEncoding
from foldwise.parallel import round_up_to_core_multiple, task_count
from foldwise.workspace import ScratchTable, release_unused_shuffles, materialize

# Maximum depth supported by MLlib, which refits the best hyperparameters.
MAX_DEPTH = 30

_NODE_BLOCK_SCHEMA = from_arrow_schema(ensemble_sums.NODE_BLOCK_SCHEMA)


class BoostingFit(NamedTuple):
    """Parameters for training gradient-boosted trees with ``fold`` held out."""

    fold: int
    max_bins: int
    max_depth: int
    step: float


class ForestFit(NamedTuple):
    """Parameters for training a random forest with ``fold`` held out."""

    fold: int
    max_bins: int
    impurity: str
    trees: int
    seed: int


def _bin_training_rows(
    training: TrainingSet, fold_of_row: Column, fits: Sequence[tuple]
) -> tuple[DataFrame, BinEncoding, list[Bins]]:
    """Return the binned row blocks with block IDs, their encoding, and the bins for each fit."""
    tree_fits = [tree_grid.TreeFit(fit.fold, fit.max_bins, "gini") for fit in fits]
    blocks_df, coding, trees = tree_grid.build_binned_blocks(
        training, fold_of_row, tree_fits, 0
    )
    bins = [Bins(tree.feature_of, tree.bin_ends) for tree in trees]
    return blocks_df.withColumn("block", monotonically_increasing_id()), coding, bins


def _split_large_nodes(
    blocks_df: DataFrame,
    row_count: int,
    coding: BinEncoding,
    members: Sequence[EnsembleMember],
) -> dict[int, Subtree]:
    """Grow the top levels of each tree until every leaf fits in one task or cannot be split."""
    tops = dict(enumerate(map(Subtree, members)))
    max_rows = tree_grid.ROWS_PER_BRANCH
    large_nodes = {
        tree: top.lowest_level() for tree, top in tops.items() if row_count > max_rows
    }
    while large_nodes:
        sum_partition = partial(
            ensemble_sums.sum_cells, coding=coding, tops=tops, nodes=large_nodes
        )
        partial_sums_df = blocks_df.mapInArrow(
            sum_partition, ensemble_sums.CELL_SUMS_SCHEMA
        )
        cell_sums = partial_sums_df.groupBy("tree", "cell").sum("total").toArrow()
        tree_ids, cells, totals = (column.to_numpy() for column in cell_sums.columns)
        current_nodes, large_nodes = large_nodes, {}
        for tree, nodes in current_nodes.items():
            top, sums = tops[tree], np.zeros(
                (3, len(nodes), len(members[tree].bins.cuts))
            )
            sums.put(cells[tree_ids == tree], totals[tree_ids == tree])
            if len(top.split(nodes, sums)) and top.may_grow:
                level = top.lowest_level()
                if len(nodes := level[top.totals[2, level] > max_rows]):
                    large_nodes[tree] = nodes
    return tops


def _choose_num_tasks(df: DataFrame, total_tree_rows: int) -> int:
    num_tasks = task_count(
        df.sparkSession, total_tree_rows, tree_grid.ROWS_PER_GROWING_TASK
    )
    return round_up_to_core_multiple(df.sparkSession, num_tasks)


def _grow_subtrees(
    blocks_df: DataFrame,
    row_count: int,
    coding: BinEncoding,
    tops: dict[int, Subtree],
    grow_fn: Callable[[pa.Table, dict[int, Subtree]], pa.Table],
) -> DataFrame:
    """Apply ``grow_fn`` to the rows of each leaf in ``tops``, block by block for large leaves."""
    subtrees = []
    for tree, top in tops.items():
        sizes = [row_count] if top.totals is None else top.totals[2]
        for node in np.flatnonzero(top.lefts == np.arange(len(sizes))).tolist():
            if sizes[node] <= tree_grid.ROWS_PER_BRANCH:
                subtrees.append((sizes[node] * (1 + top.member.max_depth), tree, node))
    tasks = {}
    loads = np.zeros(_choose_num_tasks(blocks_df, row_count * len(tops)))
    for cost, tree, node in sorted(subtrees, reverse=True):
        tasks[tree, node] = least_loaded = int(loads.argmin())
        loads[least_loaded] += cost
    split_by_leaf = partial(
        ensemble_sums.cut_pieces, coding=coding, tops=tops, tasks=tasks
    )
    return (
        blocks_df.mapInArrow(split_by_leaf, _NODE_BLOCK_SCHEMA)
        .withColumn(
            "task", coalesce("task", hash_bucket(struct("tree", "part"), len(loads)))
        )
        .repartitionById(len(loads), "task")
        .groupBy("task", "tree", "node", "part")
        .applyInArrow(lambda group: grow_fn(group, tops), _NODE_BLOCK_SCHEMA)
    )


def _sum_score_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("fit", "cut", "score").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def boosted_counts(
    training: TrainingSet,
    fold_of_row: Column,
    fits: Sequence[BoostingFit],
    rounds: Sequence[int],
) -> DataFrame:
    """Count held-out ``positives`` and ``negatives`` per ``score``, the margin for label 1.

    ``fit`` indexes ``fits`` and ``cut`` indexes ``rounds``. Margins are stored with the rows
    between rounds, so trees are not retained. If the training set fits in one task, all rounds
    run there without reshuffling.
    """
    for fit in fits:
        has_valid_shape = fit.max_bins >= 2 and 0 <= fit.max_depth <= MAX_DEPTH
        if not has_valid_shape or not 0 < fit.step <= 1 or min(rounds) < 1:
            raise ValueError(f"no trees can be boosted as {fit} for {rounds} rounds")
    blocks_df, coding, bins = _bin_training_rows(training, fold_of_row, fits)
    members = [
        BoostedMember(fit.fold, fit_bins, fit.max_depth)
        for fit, fit_bins in zip(fits, bins)
    ]
    rounds_per_pass = (
        max(rounds) if training.row_count <= tree_grid.ROWS_PER_BRANCH else 1
    )
    count_dfs = []
    with ExitStack() as scratch_stack:
        for first_round in range(1, max(rounds) + 1, rounds_per_pass):
            current_rounds = range(first_round, first_round + rounds_per_pass)
            boost = partial(
                ensemble_sums.boost_branch,
                steps=[fit.step for fit in fits],
                rounds=current_rounds,
                scored_rounds=rounds,
                block_size=tree_grid.ROWS_PER_BLOCK,
            )
            tops = _split_large_nodes(blocks_df, training.row_count, coding, members)
            boosted_df = _grow_subtrees(
                blocks_df, training.row_count, coding, tops, boost
            )
            scratch = ScratchTable(
                boosted_df.withColumn("block", monotonically_increasing_id())
            )
            scratch_stack.close()
            release_unused_shuffles(blocks_df.sparkSession)
            stored_df = scratch_stack.enter_context(scratch)
            blocks_df = stored_df.where("cut IS NULL")
            if {*current_rounds} & {*rounds}:
                scored_df = stored_df.where("cut IS NOT NULL")
                counts_df = scored_df.mapInArrow(
                    ensemble_sums.count_margins, ensemble_sums.SCORE_COUNTS_SCHEMA
                )
                count_dfs.append(materialize(counts_df))
    return _sum_score_counts(reduce(DataFrame.union, count_dfs))


def forest_counts(
    training: TrainingSet,
    fold_of_row: Column,
    fits: Sequence[ForestFit],
    depths: Sequence[int],
) -> DataFrame:
    """Count held-out ``positives`` and ``negatives`` per ``score``, the probability of label 1.

    ``fit`` indexes ``fits`` and ``cut`` indexes ``depths``. Unlike in MLlib, random sampling is
    independent of depth and node order, so a shallower forest is exactly the deepest forest
    truncated to that depth, regardless of data size.
    """
    for fit in fits:
        has_valid_shape = (
            fit.max_bins >= 2 and 0 <= min(depths) <= max(depths) <= MAX_DEPTH
        )
        if not has_valid_shape or fit.impurity not in IMPURITIES or fit.trees < 1:
            raise ValueError(f"no forest can be grown as {fit} to the depths {depths}")
    blocks_df, coding, bins = _bin_training_rows(training, fold_of_row, fits)
    members = [
        BaggedMember(
            fit.fold, fit_bins, max(depths), fit.impurity, fit.trees, tree_idx, fit.seed
        )
        for fit, fit_bins in zip(fits, bins)
        for tree_idx in range(fit.trees)
    ]
    fit_by_tree = [
        fit_idx for fit_idx, fit in enumerate(fits) for _ in range(fit.trees)
    ]
    tops = _split_large_nodes(blocks_df, training.row_count, coding, members)
    vote = partial(ensemble_sums.vote_branch, fits=fit_by_tree, depths=depths)
    votes_df = materialize(
        _grow_subtrees(blocks_df, training.row_count, coding, tops, vote)
    )

    subtree_roots = defaultdict(list)
    for tree, *root_info in (
        votes_df.select("tree", "node", "opens").distinct().collect()
    ):
        subtree_roots[tree].append(root_info)
    pruned = {
        tree: top.pruned(depths, subtree_roots[tree])
        for tree, top in tops.items()
        if top.splits
    }
    num_tasks = _choose_num_tasks(blocks_df, training.row_count * len(tops))
    votes_by_block = votes_df.repartition(num_tasks, "fit", "block").groupBy(
        "fit", "block"
    )
    counts_df = votes_by_block.applyInArrow(
        lambda group: ensemble_sums.count_votes(group, pruned, depths),
        ensemble_sums.SCORE_COUNTS_SCHEMA,
    )
    return _sum_score_counts(counts_df)
