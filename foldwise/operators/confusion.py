"""Confusion matrix counts and the classification metrics derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    try_divide,
    when,
)

from foldwise.functions.numbers import is_finite, ratio_or_zero, total


def confusion_counts(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count ``cases`` per finite ``true_class`` and ``predicted_class``. Supports streaming."""
    return (
        df.filter(is_finite("true_class") & is_finite("predicted_class"))
        .groupBy(*group_by, "true_class", "predicted_class")
        .agg(count("*").alias("cases"))
    )


def per_class_metrics(
    confusion_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute one-vs-rest metrics from confusion counts, with one row per ``class_value``.

    Precision, recall and F1 are 0 where undefined; ``fpr`` and ``specificity`` are null.
    """
    cases = col("cases")
    is_actual = col("true_class") == col("class_value")
    is_predicted = col("predicted_class") == col("class_value")
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    classes = array_distinct(array("true_class", "predicted_class"))
    return (
        confusion_df.withColumn("class_value", explode(classes))
        .groupBy(*group_by, "class_value")
        .agg(
            total(when(is_actual & is_predicted, cases)).alias("tp"),
            total(when(~is_actual, cases)).alias("fp"),
            total(when(~is_predicted, cases)).alias("fn"),
        )
        .withColumn(
            "tn", F.sum(tp + fn).over(Window.partitionBy(*group_by)) - tp - fp - fn
        )
        .withColumns(
            {
                "precision": ratio_or_zero(tp, tp + fp),
                "recall": ratio_or_zero(tp, tp + fn),
                "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
                "fpr": try_divide(fp, fp + tn),
                "specificity": try_divide(tn, fp + tn),
            }
        )
    )


def overall_metrics(
    class_metrics_df: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the output of :func:`per_class_metrics` into one row per group.

    ``majority_share`` is the accuracy of always predicting the most frequent class. Weighted
    metrics weight each class by its support; ``macro_f1`` weights all classes equally.
    """
    support = col("tp") + col("fn")
    total_support = F.sum(support)
    return class_metrics_df.groupBy(*group_by).agg(
        total_support.alias("cases"),
        (F.sum("tp") / total_support).alias("accuracy"),
        (F.max(support) / total_support).alias("majority_share"),
        (F.sum(support * col("precision")) / total_support).alias("weighted_precision"),
        (F.sum(support * col("f1")) / total_support).alias("weighted_f1"),
        avg("f1").alias("macro_f1"),
    )
