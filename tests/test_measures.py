"""Tests comparing metrics with MLlib evaluators and definitions, and estimates with exact values."""

import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RegressionEvaluator,
)

from foldwise.operators import roc, sketches
from foldwise.operators.confusion import (
    per_class_metrics,
    confusion_counts,
    overall_metrics,
)
from foldwise.operators.errors import prediction_error, rmse
from foldwise.plans.ratings.dataset import estimate_distinct_counts
from foldwise.plans.ratings.forecasts import error_quantiles
from foldwise.plans.scores.reports import approximate_auc
from foldwise.plans.scores.sql import ROC_AUC
from tests.support import compute_pairwise_auc, collect_sorted_rows, fetch_sql_rows

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["medium_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture(scope="module")
def cases(spark):
    rng = random.Random(0)
    rows = []
    for _ in range(300):
        label = rng.choice([0.0, 0.0, 0.0, 1.0, 1.0, 2.0])
        rows.append(
            (label, rng.choice([label, 0.0, 1.0]), round(rng.random() + label / 4, 1))
        )
    return spark.createDataFrame(
        rows, "true_class DOUBLE, predicted_class DOUBLE, score DOUBLE"
    )


def test_classification_metrics_match_mllib(cases):
    def evaluate(metric):
        evaluator = MulticlassClassificationEvaluator(
            labelCol="true_class",
            predictionCol="predicted_class",
            metricName=metric,
            metricLabel=1,
        )
        return pytest.approx(evaluator.evaluate(cases))

    metrics_df = per_class_metrics(confusion_counts(cases))
    positive = metrics_df.filter("class_value = 1").first()
    overall = overall_metrics(metrics_df).first()
    assert positive.precision == evaluate("precisionByLabel")
    assert positive.recall == evaluate("recallByLabel")
    assert positive.f1 == evaluate("fMeasureByLabel")
    assert positive.fpr == evaluate("falsePositiveRateByLabel")
    assert positive.specificity == pytest.approx(1 - positive.fpr)
    assert overall.accuracy == evaluate("accuracy")
    assert overall.weighted_f1 == evaluate("weightedFMeasure")


def test_swapping_label_and_prediction_swaps_precision_and_recall(cases):
    swapped_df = cases.toDF("predicted_class", "true_class", "score")
    metrics_df, swapped_metrics_df = (
        per_class_metrics(confusion_counts(df)) for df in (cases, swapped_df)
    )
    assert collect_sorted_rows(
        metrics_df, "class_value", "precision", "recall", "f1", "fp"
    ) == collect_sorted_rows(
        swapped_metrics_df, "class_value", "recall", "precision", "f1", "fn"
    )


def test_roc_auc_matches_pairwise_definition_and_mllib(cases, large_data_paths):
    binary_df = cases.filter("true_class < 2")
    auc = roc.roc_auc(roc.score_counts(cases, []), []).first().auc
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="true_class", numBins=0
    )
    assert auc == pytest.approx(
        compute_pairwise_auc(collect_sorted_rows(binary_df, "true_class", "score"))
    )
    assert auc == pytest.approx(evaluator.evaluate(binary_df))


def test_rmse_matches_mllib(cases):
    expected = RegressionEvaluator(
        predictionCol="score", labelCol="true_class"
    ).evaluate(cases)
    error = prediction_error("score", "true_class")
    assert cases.agg(rmse(error)).first()[0] == pytest.approx(expected)


@parametrize_datasets
def test_approximate_auc_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = collect_sorted_rows(approximate_auc(spark, data_dir))
    exact_rows = fetch_sql_rows(data_dir, ROC_AUC)
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate == pytest.approx(exact, abs=0.002)


@pytest.mark.parametrize(
    "score",
    ["0.5 + 1e-12 * signal", "if(signal < 1.1, 0, signal)", "exp(400 * signal)"],
)
def test_approximate_auc_handles_skewed_scores_across_partitions(
    spark, monkeypatch, score
):
    monkeypatch.setattr(sketches, "TASKS_PER_LANE_TURN", 1)
    df = (
        spark.range(0, 60_000, numPartitions=6)
        .selectExpr(
            "double(id % 7 = 0) AS true_class",
            "abs(sin(id)) + true_class / 4 AS signal",
        )
        .selectExpr("true_class", f"{score} AS score")
    )
    exact = roc.roc_auc(roc.score_counts(df, []), []).first()
    assert tuple(roc.estimate_roc_auc(df, []).first()) == pytest.approx(
        tuple(exact), abs=0.0014
    )


@parametrize_datasets
def test_error_quantiles_are_within_rank_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sorted_errors_sql = """
        SELECT model_name, list_sort(list(abs(forecast::DOUBLE - rating))) FROM rating_forecasts
        WHERE rating IS NOT NULL AND isfinite(forecast) GROUP BY 1 ORDER BY 1
    """
    estimates = collect_sorted_rows(error_quantiles(spark, data_dir))
    for row, (model, errors) in zip(
        estimates, fetch_sql_rows(data_dir, sorted_errors_sql), strict=True
    ):
        assert row[:2] == (model, len(errors))
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            min_rank = max(1, math.floor((quantile - 0.002) * len(errors)))
            max_rank = min(len(errors), math.ceil((quantile + 0.002) * len(errors)) + 1)
            assert errors[min_rank - 1] <= estimate <= errors[max_rank - 1]


@parametrize_datasets
def test_approximate_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact_counts_sql = """
        SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
            count(DISTINCT (user_id, movie_id))
        FROM (
            SELECT *, unnest(['all', if(unix_time BETWEEN 0 AND 253402300799,
                strftime(make_timestamp(unix_time * 1000000), '%Y-%m'), 'unknown')]) AS period
            FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
        ) GROUP BY 1 ORDER BY 1
    """
    exact_rows = fetch_sql_rows(data_dir, exact_counts_sql) or [("all", 0, 0, 0, 0)]
    for row, exact in zip(
        collect_sorted_rows(estimate_distinct_counts(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)
