"""ROC curves and related binary classification metrics.

Exact metrics build on :func:`score_counts`, which aggregates tied scores before the shuffle. They
accumulate counts by descending score with :class:`GlobalOrder`, so evaluating a single classifier
can be distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, try_divide, when

from foldwise.functions.numbers import is_finite, total
from foldwise.operators.joins import LookupTable
from foldwise.operators.ordering import GlobalOrder
from foldwise.operators.sketches import quantile_points, weight_to_row_count
from foldwise.workspace import materialize

# Round AUCs before ranking so that floating-point summation order cannot break ties.
TIE_DECIMALS = 9


def filter_binary_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a finite ``score`` and a ``true_class`` of 0 or 1."""
    return df.filter(is_finite("score") & col("true_class").isin(0.0, 1.0))


def score_counts(
    df: DataFrame, group_by: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Count ``positives`` (``true_class`` 1) and ``negatives`` (0) per finite ``score``."""
    weight = col(weight_col) if weight_col else lit(1)
    return (
        filter_binary_rows(df)
        .groupBy(*group_by, "score")
        .agg(
            total(when(col("true_class") == 1, weight)).alias("positives"),
            total(when(col("true_class") == 0, weight)).alias("negatives"),
        )
    )


def _add_cumulative_counts(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add ``tp`` and ``fp``: the number of positives and negatives at or above each score."""
    order = GlobalOrder(
        counts.withColumn("_falling", -col("score")), ["_falling"], group_by
    )
    return order.running_totals(tp=col("positives"), fp=col("negatives")).drop(
        "_falling"
    )


def _aggregate_auc(points: DataFrame, group_by: Sequence[str]) -> DataFrame:
    # Each negative forms a concordant pair with every higher-scored positive; ties count as half.
    concordant_pairs = F.sum(col("negatives") * (col("tp") - col("positives") / 2))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return points.groupBy(*group_by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias("auc"),
    )


def roc_auc(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` per group from score counts.

    Tied pairs count as half. The AUC is null if either class is missing.
    """
    return _aggregate_auc(
        _add_cumulative_counts(materialize(counts), group_by), group_by
    )


def precision_recall_auc(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute ``average_precision`` per group from score counts.

    A random classifier scores about ``positive_share``. The metric is null without positives.
    """
    precision = col("tp") / (col("tp") + col("fp"))
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    average_precision = try_divide(F.sum(col("positives") * precision), positives)
    return (
        _add_cumulative_counts(materialize(counts), group_by)
        .groupBy(*group_by)
        .agg(
            (positives / (positives + negatives)).alias("positive_share"),
            average_precision.alias("average_precision"),
        )
    )


def estimate_roc_auc(df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Approximate :func:`roc_auc` in a single pass over scored rows, shuffling only sketches.

    Each class is summarized by its quantile points. The AUC error is bounded by the sum of the two
    rank errors, 0.0014, regardless of score distribution or ties. Class counts are exact.
    """
    points = quantile_points(filter_binary_rows(df), "score", [*group_by, "true_class"])
    window = Window.partitionBy(*group_by).orderBy(desc("score"))
    counts = score_counts(points, group_by, "weight")
    auc_df = _aggregate_auc(
        counts.withColumn("tp", F.sum("positives").over(window)), group_by
    )
    return auc_df.withColumns(
        {name: weight_to_row_count(name) for name in ("positives", "negatives")}
    )


def roc_curve(counts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return tp, fp, fn, tpr and fpr using each distinct score as the ``threshold``."""
    counts = materialize(counts)
    class_sizes = counts.groupBy(*group_by).agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    points = LookupTable(class_sizes, *group_by).join(
        _add_cumulative_counts(counts, group_by)
    )
    return points.select(
        *group_by,
        col("score").alias("threshold"),
        "tp",
        "fp",
        (col("all_positives") - col("tp")).alias("fn"),
        try_divide("tp", "all_positives").alias("tpr"),
        try_divide("fp", "all_negatives").alias("fpr"),
    )


def best_f1_point(curve: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return the max-F1 point of each curve with positives, breaking ties by highest threshold."""
    tp, fp, fn = map(col, ("tp", "fp", "fn"))
    f1 = (2 * tp / (2 * tp + fp + fn)).alias("f1")
    return (
        curve.filter(tp > 0)
        .groupBy(*group_by)
        .agg(F.max(struct(f1, "threshold", tp, fp, fn)).alias("best"))
        .select(*group_by, "best.threshold", "best.tp", "best.fp", "best.fn")
        .select(
            "*",
            (tp / (tp + fp)).alias("precision"),
            (tp / (tp + fn)).alias("recall"),
            f1,
        )
    )
