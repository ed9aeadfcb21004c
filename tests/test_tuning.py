"""Test grid search against a separate fit for each parameter combination and fold."""

from dataclasses import replace
from fractions import Fraction
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from foldwise.errors import TooFewRowsError
from foldwise.learning import ensemble_grid, tree_grid, tuning
from foldwise.learning.classifiers import (
    Classifier,
    TrainingSet,
    boosted_trees,
    decision_tree,
    random_forest,
)
from foldwise.learning.ensemble_sums import BaggedMember, Bins
from foldwise.learning.tuning import (
    BOOSTING_GRID,
    FOREST_GRID,
    TREE_GRID,
    cross_validate,
)
from foldwise.operators.splits import assign_random_fold
from foldwise.parallel import map_concurrently
from foldwise.plans.health.training import tune_and_report
from foldwise.sources.csv_files import write_csv
from foldwise.sources.tables import create_literal_df, read_table
from tests.support import compute_pairwise_auc, collect_sorted_rows

DEPTH_PARAM_GRID = {"max_bins": (8,), "max_depth": (1, 3, 5, 12), "impurity": ("gini",)}


def forest_in_little_memory(**setting):
    """Build a random forest that splits few nodes per iteration.

    This mimics large datasets, where the maximum depth affects which features are sampled.
    """
    forest = random_forest(**setting)
    return forest.copy({forest.maxMemoryInMB: 0})


def test_default_grids_have_expected_sizes():
    grids = (TREE_GRID, FOREST_GRID, BOOSTING_GRID)
    assert [len(grid.settings()) for grid in grids] == [40, 40, 18]


@pytest.mark.parametrize(
    "grid",
    [
        replace(TREE_GRID, axes=DEPTH_PARAM_GRID),
        replace(FOREST_GRID, axes=DEPTH_PARAM_GRID, learner=forest_in_little_memory),
        replace(BOOSTING_GRID, axes={"rounds": (1, 2, 4), "max_depth": (2,)}),
    ],
    ids=lambda grid: grid.learner.__name__,
)
def test_cross_validation_scores_match_separate_fits(spark, experiment, grid):
    training = TrainingSet(experiment.rows, experiment.features, experiment.target)
    fold_col = assign_random_fold("id", 2)

    def compute_auc(setting, fold):
        model = training.fit_trees(grid.learner(**setting), fold_col != fold)
        scored_df = model.transform(training.rows.filter(fold_col == fold))
        return compute_pairwise_auc(
            collect_sorted_rows(
                scored_df, "label", vector_to_array(scored_df.probability)[1]
            )
        )

    def compute_mean_auc(row):
        return fmean(
            compute_auc({name: row[name] for name in grid.axes}, fold)
            for fold in (1, 2)
        )

    rows = cross_validate(training, grid, folds=2).collect()
    assert len(rows) == len(grid.settings())
    assert [row.mean_auc for row in rows] == pytest.approx(
        map_concurrently(spark, compute_mean_auc, rows)
    )


def test_batched_trees_match_separate_fits_regardless_of_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    features = np.column_stack(
        [rng.normal(size=(900, 2)), rng.integers(-1, 3, (900, 2))]
    )
    # Rows with identical features and mixed labels form a large node that cannot be split.
    features[:200] = 0
    labels = (features.sum(axis=1) + rng.normal(size=900) > 0.5).astype(float)
    rows = [
        (i, *row) for i, row in enumerate(np.column_stack([features, labels]).tolist())
    ]
    schema = "id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, y DOUBLE"
    training = TrainingSet(create_literal_df(spark, rows, schema), list("abcd"), "y")
    axes = {
        "max_bins": (3, 90),
        "max_depth": (0, 4, 30),
        "impurity": ("entropy", "gini"),
    }
    grid = replace(TREE_GRID, axes=axes)
    unbatched_grid = replace(grid, learner=lambda **setting: decision_tree(**setting))
    expected = [
        (*setting, pytest.approx(auc, abs=1e-12), is_best)
        for *setting, auc, is_best in collect_sorted_rows(
            cross_validate(training, unbatched_grid, folds=2)
        )
    ]

    monkeypatch.delattr(TrainingSet, "fit_trees")
    for rows_per_branch in (1_000, 150):
        monkeypatch.setattr(tree_grid, "ROWS_PER_BRANCH", rows_per_branch)
        assert collect_sorted_rows(cross_validate(training, grid, folds=2)) == expected


@pytest.mark.parametrize("label, area", [("1", None), ("id % 2", 0.5)])
def test_trees_with_no_valid_split_are_still_scored(spark, label, area):
    df = spark.range(60).selectExpr("id", "0D AS x", f"double({label}) AS y")
    scores_df = cross_validate(TrainingSet(df, ["x"], "y"), TREE_GRID)
    assert collect_sorted_rows(scores_df, "mean_auc") == [(area,)] * 40


@pytest.fixture(scope="module")
def noisy_rows(spark):
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [rng.normal(size=(3_000, 2)), rng.integers(-1, 3, (3_000, 3))]
    )
    # Rows with identical features and mixed labels form a large node that cannot be split.
    features[:900] = 0
    labels = (features.sum(axis=1) + 3 * rng.normal(size=3_000) > 1).astype(float)
    samples = np.column_stack([features, labels]).tolist()
    rows = [(i // 2 or None, *row) for i, row in enumerate(samples)]
    schema = "id BIGINT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, e DOUBLE, y DOUBLE"
    return TrainingSet(create_literal_df(spark, rows, schema), list("abcde"), "y")


def test_batched_boosted_trees_match_separate_fits(noisy_rows, monkeypatch):
    axes = {
        "max_bins": (3, 8),
        "rounds": (3, 1),
        "max_depth": (0, 3),
        "step": (0.1, 0.7),
    }
    grid = replace(BOOSTING_GRID, axes=axes)
    unbatched_grid = replace(grid, learner=lambda **setting: boosted_trees(**setting))
    expected = [
        (*setting, pytest.approx(auc, abs=1e-12), is_best)
        for *setting, auc, is_best in collect_sorted_rows(
            cross_validate(noisy_rows, unbatched_grid, folds=2)
        )
    ]

    monkeypatch.delattr(TrainingSet, "fit_trees")
    for rows_per_branch in (3_000, 800):
        monkeypatch.setattr(tree_grid, "ROWS_PER_BRANCH", rows_per_branch)
        assert (
            collect_sorted_rows(cross_validate(noisy_rows, grid, folds=2)) == expected
        )


def test_deep_boosted_trees_are_independent_of_partitioning(noisy_rows, monkeypatch):
    grid = replace(BOOSTING_GRID, axes={"rounds": (2,), "max_depth": (15,)})
    expected_auc = cross_validate(noisy_rows, grid, folds=2).first().mean_auc
    monkeypatch.setattr(tree_grid, "ROWS_PER_BRANCH", 1_500)
    monkeypatch.setattr(tree_grid, "ROWS_PER_BLOCK", 200)
    assert cross_validate(noisy_rows, grid, folds=2).first().mean_auc == expected_auc


def predict_with_reference_tree(member, binned, weights, depth, node_id=1):
    """Fit a tree recursively and return each row's probability of label 1 and the node's class.

    The class is ``None`` unless the node is a leaf.
    """
    labels = binned[:, -1] & 1
    node_stats = np.array([weights.sum(), weights @ labels])
    leaf = np.full(len(binned), node_stats[1] / node_stats[0]), bool(
        2 * node_stats[1] > node_stats[0]
    )
    best_gain = 0
    left_mask = None
    is_candidate = member.tries(np.array([node_id]))[0] & (depth > 0)
    for feature, threshold in zip(
        member.bins.features[is_candidate], member.bins.cuts[is_candidate]
    ):
        mask = binned[:, feature] <= threshold
        left_stats = np.array([weights[mask].sum(), weights[mask] @ labels[mask]])
        if (
            0 < left_stats[0] < node_stats[0]
            and (gain := member.gains(left_stats, node_stats)) > best_gain
        ):
            best_gain, left_mask = gain, mask
    if left_mask is None:
        return leaf
    probs = np.empty(len(binned))
    child_classes = set()
    for child_id, mask in enumerate((left_mask, ~left_mask), 2 * node_id):
        probs[mask], child_class = predict_with_reference_tree(
            member, binned[mask], weights[mask], depth - 1, child_id
        )
        child_classes.add(child_class)
    return leaf if child_classes == {leaf[1]} else (probs, None)


def test_batched_forests_match_separate_fit_per_depth(noisy_rows, monkeypatch):
    fits = [ensemble_grid.ForestFit(fold, 6, "gini", 2, 0) for fold in (1, 2)]
    blocks_df, encoding, bins = ensemble_grid._bin_training_rows(
        noisy_rows, assign_random_fold("id", 2), fits
    )
    (block,) = encoding.unpack(blocks_df.toArrow())

    def compute_auc(depth, fold):
        mean_probs = 0
        is_held_out = block[:, -1] // 2 == fold
        for tree_index in (0, 1):
            member = BaggedMember(fold, bins[fold - 1], depth, "gini", 2, tree_index, 0)
            probs, _ = predict_with_reference_tree(
                member, block, member.draws(0, len(block)) * ~is_held_out, depth
            )
            mean_probs += probs[is_held_out] / 2
        return compute_pairwise_auc(
            [*zip((block[is_held_out, -1] & 1).tolist(), mean_probs)]
        )

    depths = (0, 1, 2, 5, 30)
    expected = [
        (d, pytest.approx((compute_auc(d, 1) + compute_auc(d, 2)) / 2, abs=1e-12))
        for d in depths
    ]
    grid = replace(
        FOREST_GRID, axes={"max_bins": (6,), "max_depth": depths, "impurity": ("gini",)}
    )
    monkeypatch.delattr(TrainingSet, "fit_trees")
    for rows_per_branch in (3_000, 300):
        monkeypatch.setattr(tree_grid, "ROWS_PER_BRANCH", rows_per_branch)
        assert (
            collect_sorted_rows(
                cross_validate(noisy_rows, grid, 2), "max_depth", "mean_auc"
            )
            == expected
        )


def test_forest_bootstraps_rows_and_samples_five_of_21_features_per_node():
    bins = Bins(np.repeat(np.arange(21), 2), np.arange(42))
    first_tree, second_tree = (
        BaggedMember(1, bins, 30, "gini", 2, i, 0) for i in (0, 1)
    )
    node_ids = np.arange(1, 20_001)
    binned = np.zeros((20_000, 22), np.uint8)
    feature_mask = first_tree.tries(node_ids)[:, :21]
    assert set(feature_mask.sum(axis=1)) == {5}
    assert feature_mask.mean(axis=0) == pytest.approx([5 / 21] * 21, abs=0.015)
    assert (feature_mask & second_tree.tries(node_ids)[:, :21]).mean() == pytest.approx(
        (5 / 21) ** 2, abs=0.003
    )
    _, weights = first_tree.start(binned, 0)
    assert (len(weights), weights.sum()) == pytest.approx(
        (20_000 * (1 - 1 / np.e), 20_000), rel=0.03
    )
    gain = (
        Fraction(1, 2)
        - Fraction(4, 10) * Fraction(3, 8)
        - Fraction(6, 10) * Fraction(4, 9)
    )
    assert first_tree.gains(
        np.array([4.0, 1.0]), np.array([10.0, 5.0])
    ) == pytest.approx(float(gain))


@pytest.mark.parametrize(
    "grid", [FOREST_GRID, BOOSTING_GRID], ids=["forest", "boosted"]
)
def test_ensembles_handle_tiny_constant_dataset(spark, grid):
    df = spark.range(3).selectExpr("id", "0D AS x", "1D AS y")
    scores_df = cross_validate(TrainingSet(df, ["x"], "y"), grid)
    assert collect_sorted_rows(scores_df, "mean_auc") == [(None,)] * len(
        grid.settings()
    )


def test_tuning_job_reports_all_scores_and_saves_best_model(
    spark, awkward_dir, tmp_path
):
    offline_dir = str(tmp_path / "offline")
    model_dir = str(tmp_path / "model")
    write_csv(read_table(spark, awkward_dir, "survey_rows"), offline_dir)
    grid = replace(TREE_GRID, axes=DEPTH_PARAM_GRID)
    report = tune_and_report(
        spark, offline_dir, grid, str(tmp_path), model_dir=model_dir
    ).collect()

    scores = (
        spark.read.parquet(str(tmp_path / "grid_scores")).orderBy("max_depth").collect()
    )
    best = max(scores, key=lambda row: row.mean_auc)
    assert [row for row in scores if row.is_best] == [best]
    assert Classifier.load(model_dir).trees.getMaxDepth() == best.max_depth > 1
    assert {row.smoker for row in report} == {0, 1}
    for row in report:
        assert (row.max_depth, row.cv_auc) == (best.max_depth, best.mean_auc)
        assert row.f1 > 0.7


def test_fit_parallelism_decreases_with_cached_size(spark, experiment):
    training = TrainingSet(experiment.rows, experiment.features, experiment.target)
    cache_budget = tuning.CACHED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    for size, expected in (
        (training.cached_bytes, 10),
        (cache_budget // 3, 3),
        (9 * cache_budget, 1),
    ):
        training.cached_bytes = size
        assert tuning.choose_fit_parallelism(training, TREE_GRID) == expected


def test_one_row_cannot_be_cross_validated(spark):
    training = TrainingSet(spark.sql("SELECT 1L AS id, 0D AS x, 1D AS y"), ["x"], "y")
    with pytest.raises(TooFewRowsError):
        cross_validate(training, TREE_GRID)
