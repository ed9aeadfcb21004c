"""Evaluation reports for each logged classifier, identified by study and candidate."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, least, lit, row_number

from foldwise.operators import roc
from foldwise.operators.confusion import (
    per_class_metrics,
    confusion_counts,
    overall_metrics,
)
from foldwise.sources.tables import read_table

CLASSIFIER_KEYS = ("study", "candidate")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")


def _score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.score_counts(_scores(spark, data_dir), CLASSIFIER_KEYS)


def _roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    return roc.roc_curve(_score_counts(spark, data_dir), CLASSIFIER_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by true and predicted class."""
    return confusion_counts(_scores(spark, data_dir), CLASSIFIER_KEYS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1, false positive rate and specificity per class."""
    return per_class_metrics(confusion_matrix(spark, data_dir), CLASSIFIER_KEYS)


def classifier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, the majority-class baseline, and precision and F1 across all classes."""
    return overall_metrics(class_report(spark, data_dir), CLASSIFIER_KEYS)


def exact_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, regardless of the number of distinct scores."""
    return roc.roc_auc(_score_counts(spark, data_dir), CLASSIFIER_KEYS)


def approximate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the ROC AUC to within 0.002 in a single pass, without a large sort."""
    auc_df = roc.estimate_roc_auc(_scores(spark, data_dir), CLASSIFIER_KEYS)
    return auc_df.withColumnRenamed("auc", "auc_estimate")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall AUC, the preferred metric when positives are rare."""
    return roc.precision_recall_auc(_score_counts(spark, data_dir), CLASSIFIER_KEYS)


def calibration(spark: SparkSession, data_dir: str, bands: int = 10) -> DataFrame:
    """Measure calibration by comparing the mean score with the positive rate in each score bin.

    Bins have equal width and are numbered from 1. Scores outside [0, 1] go to the first or last bin.
    """
    scaled_score = least(greatest(col("score") * bands, lit(0.0)), lit(bands - 1.0))
    return (
        roc.filter_binary_rows(_scores(spark, data_dir))
        .groupBy(*CLASSIFIER_KEYS, (scaled_score.cast("int") + 1).alias("band"))
        .agg(
            count("*").alias("cases"),
            avg("score").alias("mean_score"),
            avg("true_class").alias("positive_share"),
        )
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve, with one point per distinct score."""
    return _roc_curves(spark, data_dir).drop("fn")


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the score threshold that maximizes F1."""
    return roc.best_f1_point(_roc_curves(spark, data_dir), CLASSIFIER_KEYS)


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each candidate's ROC AUC across folds and flag the best candidate per study."""
    scores = _scores(spark, data_dir)
    fold_keys = [*CLASSIFIER_KEYS, "fold"]
    counts = roc.score_counts(scores.filter(col("fold").isNotNull()), fold_keys)
    mean_auc_df = (
        roc.roc_auc(counts, fold_keys)
        .unionByName(
            scores.select(*CLASSIFIER_KEYS).distinct(), allowMissingColumns=True
        )
        .groupBy(*CLASSIFIER_KEYS)
        .agg(count("auc").cast("int").alias("folds"), avg("auc").alias("mean_auc"))
    )
    rank_window = Window.partitionBy("study").orderBy(
        F.round("mean_auc", roc.TIE_DECIMALS).desc_nulls_last(), "candidate"
    )
    is_best = (row_number().over(rank_window) == 1) & col("mean_auc").isNotNull()
    return mean_auc_df.withColumn("is_best", is_best)
