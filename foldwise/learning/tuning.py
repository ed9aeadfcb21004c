"""Grid search using cross-validated ROC AUC.

Every parameter combination is evaluated on every fold. Boosted models that differ only in their
number of rounds share a fit, since the shorter ones are prefixes of the longest. Built-in trees and
forests that differ only in depth also share a fit, since no random sampling in this implementation
depends on it. Any other learner is fitted separately for each depth.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product
from operator import add

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    collect_set,
    desc,
    lit,
    size,
    sort_array,
    try_divide,
)

from foldwise import paths
from foldwise.errors import TooFewRowsError
from foldwise.learning.classifiers import (
    Classifier,
    TrainingSet,
    boosted_trees,
    decision_tree,
    random_forest,
)
from foldwise.learning.ensemble_grid import (
    BoostingFit,
    ForestFit,
    boosted_counts,
    forest_counts,
)
from foldwise.learning.tree_grid import TreeFit, held_out_counts
from foldwise.learning.validation import margins_after, probabilities
from foldwise.operators.ranking import report_rank
from foldwise.operators.roc import roc_auc, score_counts
from foldwise.operators.splits import FOLDS, assign_random_fold
from foldwise.parallel import map_concurrently
from foldwise.sources.tables import create_literal_df
from foldwise.workspace import materialize, create_scratch_dir

# Concurrent fits already saturate the cores, so each fit performs best with large partitions.
ROWS_PER_TASK = (250_000, 2_000_000)
# Each fit caches its own binned copy of the rows. This is the per-core budget for all copies.
CACHED_BYTES_PER_CORE = 256 * 2**20

_SQL_TYPES = {int: "INT", float: "DOUBLE", str: "STRING"}
_MODEL_KEY = ["fit", "cut"]


def _build_tree_fit(tree: Estimator, fold: int) -> tuple[TreeFit, int]:
    return (
        TreeFit(fold, tree.getMaxBins(), tree.getImpurity().lower()),
        tree.getMaxDepth(),
    )


def _build_forest_fit(forest: Estimator, fold: int) -> tuple[ForestFit, int]:
    tree_fit, depth = _build_tree_fit(forest, fold)
    return ForestFit(*tree_fit, forest.getNumTrees(), forest.getSeed()), depth


def _build_boosting_fit(trees: Estimator, fold: int) -> tuple[BoostingFit, int]:
    fit = BoostingFit(
        fold, trees.getMaxBins(), trees.getMaxDepth(), trees.getStepSize()
    )
    return fit, trees.getMaxIter()


# Per learner: a function that returns a model's shared fit and its cutoff (depth or rounds), and a
# function that scores all such fits.
_JOINT_TRAINERS = {
    decision_tree: (_build_tree_fit, held_out_counts),
    random_forest: (_build_forest_fit, forest_counts),
    boosted_trees: (_build_boosting_fit, boosted_counts),
}


@dataclass(frozen=True)
class ParamGrid:
    """Hyperparameter values to search for ``learner``. Ties go to the first combination listed.

    Up to ``concurrent_fits`` fits run at a time, or fewer if the training set is large.
    """

    learner: Callable[..., Estimator]
    axes: Mapping[str, Sequence]
    concurrent_fits: int = 2 * FOLDS

    @property
    def grows_together(self) -> bool:
        """Whether all models are trained jointly, in shared passes over the data."""
        return self.learner in _JOINT_TRAINERS

    def settings(self) -> list[dict]:
        """Return all parameter combinations, with the last axis varying fastest."""
        return [dict(zip(self.axes, values)) for values in product(*self.axes.values())]

    def schema(self) -> str:
        """Return the DDL schema of the parameter columns."""
        types = (_SQL_TYPES[type(values[0])] for values in self.axes.values())
        return ", ".join(
            f"{name} {data_type}" for name, data_type in zip(self.axes, types)
        )


# Default search spaces.
TREE_AXES = {
    "max_bins": (25, 28, 31, 35),
    "max_depth": (5, 10, 15, 20, 30),
    "impurity": ("entropy", "gini"),
}
BOOSTING_AXES = {"max_bins": (25, 28), "rounds": (5, 10, 15), "max_depth": (5, 10, 15)}

TREE_GRID = ParamGrid(decision_tree, TREE_AXES)
FOREST_GRID = ParamGrid(random_forest, TREE_AXES)
BOOSTING_GRID = ParamGrid(boosted_trees, BOOSTING_AXES)


def choose_fit_parallelism(training: TrainingSet, grid: ParamGrid) -> int:
    """Return how many concurrent fits the cache budget allows, capped at the grid's limit."""
    cache_budget = (
        CACHED_BYTES_PER_CORE
        * training.rows.sparkSession.sparkContext.defaultParallelism
    )
    return max(1, min(grid.concurrent_fits, cache_budget // training.cached_bytes))


def _fit_separately(
    training: TrainingSet, grid: ParamGrid, fold_of_row: Column, folds: Sequence[int]
) -> tuple[DataFrame, list[tuple]]:
    """Return held-out score counts per ``fit`` and ``cut``, and the parameters for each key."""
    spark = training.rows.sparkSession
    rounds = list(grid.axes.get("rounds", ()))
    fits, param_rows = [], []
    for (params_id, params), fold in product(enumerate(grid.settings()), folds):
        fit = ({**params, "rounds": max(rounds)} if rounds else params, fold)
        if fit not in fits:
            fits.append(fit)
        cutoff_id = rounds.index(params["rounds"]) if rounds else 0
        param_rows.append((fits.index(fit), cutoff_id, params_id, *params.values()))

    scores_dir = create_scratch_dir(spark)
    score = partial(margins_after, rounds=rounds) if rounds else probabilities

    def fit_and_write_scores(fit: int) -> None:
        params, fold = fits[fit]
        model = training.fit_trees(grid.learner(**params), fold_of_row != fold)
        validation_df = training.rows.filter(fold_of_row == fold)
        score(model, validation_df).write.parquet(paths.join(scores_dir, f"fit={fit}"))

    deepest_first = sorted(
        range(len(fits)), key=lambda fit: -fits[fit][0].get("max_depth", 0)
    )
    map_concurrently(
        spark,
        fit_and_write_scores,
        deepest_first,
        choose_fit_parallelism(training, grid),
    )

    scores_df = spark.read.parquet(scores_dir).selectExpr(
        "fit", "label AS true_class", "posexplode(scores) AS (cut, score)"
    )
    return score_counts(scores_df, _MODEL_KEY), param_rows


def _fit_jointly(
    training: TrainingSet, grid: ParamGrid, fold_of_row: Column, folds: Sequence[int]
) -> tuple[DataFrame, list[tuple]]:
    """Like :func:`_fit_separately`, for the built-in learners that support joint training."""
    build_fit, count_scores = _JOINT_TRAINERS[grid.learner]
    fits, cutoffs, param_rows = {}, {}, []
    for params_id, params in enumerate(grid.settings()):
        estimator = grid.learner(**params)
        for fit, cutoff in (build_fit(estimator, fold) for fold in folds):
            model_key = fits.setdefault(fit, len(fits)), cutoffs.setdefault(
                cutoff, len(cutoffs)
            )
            param_rows.append((*model_key, params_id, *params.values()))
    return count_scores(training, fold_of_row, list(fits), list(cutoffs)), param_rows


def cross_validate(
    training: TrainingSet, grid: ParamGrid, folds: int = FOLDS
) -> DataFrame:
    """Return one row per parameter combination, with ``mean_auc`` over the folds and ``is_best``.

    All combinations use the same random folds. AUC is undefined for single-class folds, so they are
    excluded from the mean.
    """
    spark = training.rows.sparkSession
    fold_of_row = assign_random_fold("id", folds)
    nonempty_folds = sorted(training.rows.agg(collect_set(fold_of_row)).first()[0])
    if len(nonempty_folds) < 2:
        raise TooFewRowsError("cross-validation needs rows in at least two folds")

    fit_grid = _fit_jointly if grid.grows_together else _fit_separately
    counts_df, param_rows = fit_grid(training, grid, fold_of_row, nonempty_folds)
    auc_df = roc_auc(counts_df, _MODEL_KEY)
    # Sum in sorted order so equivalent parameter combinations get exactly equal means.
    mean_auc = try_divide(aggregate("areas", lit(0.0), add), size("areas"))
    mean_auc_df = (
        create_literal_df(
            spark, param_rows, f"fit INT, cut INT, setting INT, {grid.schema()}"
        )
        .join(auc_df, _MODEL_KEY)
        .groupBy("setting", *grid.axes)
        .agg(sort_array(collect_list("auc")).alias("areas"))
        .withColumn("mean_auc", mean_auc)
    )
    is_best = report_rank(desc("mean_auc"), "setting") == 1
    return materialize(
        mean_auc_df.select(*grid.axes, "mean_auc", is_best.alias("is_best"))
    )


@dataclass(frozen=True)
class TuningResult:
    """The best model refitted to all rows, its parameters and mean AUC, and all grid scores."""

    classifier: Classifier
    setting: dict
    mean_auc: float | None
    scores: DataFrame


def tune(
    df: DataFrame, features: Sequence[str], target: str, grid: ParamGrid
) -> TuningResult:
    """Cross-validate ``grid`` on usable rows in ``df`` and refit the best model to all of them."""
    build_training_set = partial(TrainingSet, df, features, target)
    training = (
        build_training_set()
        if grid.grows_together
        else build_training_set(ROWS_PER_TASK)
    )
    scores_df = cross_validate(training, grid)
    best_row = scores_df.filter("is_best").first()
    best_params = {name: best_row[name] for name in grid.axes}
    best_model = (training if grid.grows_together else build_training_set()).fit(
        grid.learner(**best_params)
    )
    return TuningResult(best_model, best_params, best_row.mean_auc, scores_df)
