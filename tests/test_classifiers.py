"""Tests for training, saving and evaluating classifiers."""

import math
from functools import partial

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from foldwise.errors import InvalidRowError
from foldwise.learning.classifiers import (
    Classifier,
    TrainingSet,
    boosted_trees,
    decision_tree,
    random_forest,
)
from foldwise.plans.health.training import Experiment, train_save_and_report
from foldwise.schema import FEATURES
from foldwise.sources.csv_files import write_csv
from foldwise.sources.tables import read_table
from tests.support import compute_pairwise_auc, collect_sorted_rows

small_boosted_trees = partial(boosted_trees, max_depth=3, rounds=4)


def compute_holdout_auc(scored_df):
    return compute_pairwise_auc(
        collect_sorted_rows(scored_df.filter("side = 'test'"), "smoker", "probability")
    )


def assert_valid_classification_report(negative, positive, min_accuracy):
    counts = (positive.tp, positive.fp, positive.fn, positive.tn)
    assert counts == (negative.tn, negative.fn, negative.fp, negative.tp)
    assert abs(sum(counts) - 0.2 * positive.usable_rows) <= 2 * math.sqrt(
        positive.usable_rows
    )
    assert min_accuracy <= (positive.tp + positive.tn) / sum(counts) <= 0.85
    assert positive.precision == pytest.approx(
        positive.tp / (positive.tp + positive.fp)
    )


def test_default_gbt_job_is_accurate_and_saves_model(spark, medium_dir, tmp_path):
    offline_dir = str(tmp_path / "offline")
    model_dir = str(tmp_path / "model")
    survey_df = read_table(spark, medium_dir, "survey_rows")
    write_csv(survey_df, offline_dir)
    with pytest.raises(InvalidRowError):
        train_save_and_report(spark, offline_dir, model_dir, stop_on_unusable=True)

    report_df = train_save_and_report(spark, offline_dir, model_dir, str(tmp_path))
    negative, positive = report_df.orderBy("smoker").collect()
    assert_valid_classification_report(negative, positive, 0.68)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert positive.usable_rows + quarantine_df.count() == survey_df.count()
    saved_model = Classifier.load(model_dir)
    assert (saved_model.features, saved_model.trees.getNumTrees) == (list(FEATURES), 20)
    with pytest.raises(FileExistsError):
        train_save_and_report(spark, offline_dir, model_dir)


@pytest.mark.parametrize("learner", [decision_tree, random_forest, small_boosted_trees])
@pytest.mark.parametrize("smokers", [0, 20, 80, 100])
def test_predictions_match_labels_regardless_of_class_balance(spark, learner, smokers):
    df = spark.range(100).selectExpr(
        "id", f"double(id < {smokers}) AS x", "x AS smoker"
    )
    scored_df = Experiment.of(df).fit(learner()).score(df.drop("smoker"))
    assert (
        scored_df.filter("prediction = x AND abs(probability - x) < 0.5").count() == 100
    )


def test_model_is_independent_of_holdout_labels_and_row_order(experiment):
    flipped_label = when(col("side") == "test", 1 - col("smoker")).otherwise(
        col("smoker")
    )
    flipped_experiment = Experiment.of(
        experiment.rows.withColumn("smoker", flipped_label).drop("side").repartition(5)
    )
    expected_df = experiment.fit(random_forest(4)).score(experiment.rows)
    actual_df = flipped_experiment.fit(random_forest(4)).score(experiment.rows)
    assert collect_sorted_rows(expected_df, "id", "probability") == collect_sorted_rows(
        actual_df, "id", "probability"
    )


def test_training_partition_size_is_bounded_with_low_parallelism(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    df = spark.range(600_000).selectExpr(
        "id", "double(id % 7) AS x", "double(id % 2) AS y"
    )
    partition_counts_df = (
        TrainingSet(df, ["x"], "y").rows.groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) <= 500_000
