"""DuckDB reference queries used by the tests to verify the exact score reports."""

_CLASSIFIED_CTE = """
classified AS (FROM class_scores WHERE isfinite(true_class) AND isfinite(predicted_class))"""

_BINARY_CASES_CTE = (
    "binary_cases AS (FROM class_scores WHERE isfinite(score) AND true_class IN (0, 1))"
)

_ROC_CURVE_CTE = f"""
{_BINARY_CASES_CTE}, curve AS (
    SELECT DISTINCT study, candidate, score AS threshold,
        count(*) FILTER (true_class = 1) OVER downwards AS tp,
        count(*) FILTER (true_class = 0) OVER downwards AS fp,
        count(*) FILTER (true_class = 1) OVER classifier AS positives,
        count(*) FILTER (true_class = 0) OVER classifier AS negatives
    FROM binary_cases
    WINDOW classifier AS (PARTITION BY study, candidate),
        downwards AS (PARTITION BY study, candidate ORDER BY score DESC)
)"""


def rank_sum_auc_sql(relation: str, group_by: str) -> str:
    """Build a ROC AUC query using the rank-sum formula, which the Spark operator does not use."""
    return f"""
    SELECT {group_by}, count(*) FILTER (true_class = 1) AS positives,
        count(*) FILTER (true_class = 0) AS negatives,
        (sum(mean_rank) FILTER (true_class = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mean_rank
        FROM {relation}
    ) GROUP BY {group_by}
    """


CONFUSION_COUNTS = f"""
WITH {_CLASSIFIED_CTE}
SELECT study, candidate, true_class, predicted_class, count(*) AS cases FROM classified GROUP BY ALL
"""

PER_CLASS_METRICS = f"""
WITH {_CLASSIFIED_CTE}, classes AS (
    SELECT DISTINCT study, candidate, unnest([true_class, predicted_class]) AS class_value
    FROM classified
)
SELECT study, candidate, class_value,
    count(*) FILTER (true_class = class_value AND predicted_class = class_value) AS tp,
    count(*) FILTER (true_class <> class_value AND predicted_class = class_value) AS fp,
    count(*) FILTER (true_class = class_value AND predicted_class <> class_value) AS fn,
    count(*) FILTER (true_class <> class_value AND predicted_class <> class_value) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    fp / nullif(fp + tn, 0) AS fpr,
    tn / nullif(fp + tn, 0) AS specificity
FROM classes JOIN classified USING (study, candidate) GROUP BY study, candidate, class_value
"""

ROC_AUC = (
    f"WITH {_BINARY_CASES_CTE} {rank_sum_auc_sql('binary_cases', 'study, candidate')}"
)

ROC_POINTS = f"""
WITH {_ROC_CURVE_CTE}
SELECT study, candidate, threshold, tp, fp,
    tp / nullif(positives, 0) AS tpr, fp / nullif(negatives, 0) AS fpr
FROM curve
"""

BEST_F1_THRESHOLDS = f"""
WITH {_ROC_CURVE_CTE}
SELECT study, candidate, threshold, tp, fp, positives - tp AS fn,
    tp / (tp + fp) AS precision, tp / positives AS recall, 2 * tp / (tp + fp + positives) AS f1
FROM curve WHERE positives > 0
QUALIFY row_number() OVER (PARTITION BY study, candidate ORDER BY f1 DESC, threshold DESC) = 1
"""

BEST_CANDIDATES = f"""
WITH {_BINARY_CASES_CTE}, areas AS (
    {rank_sum_auc_sql("binary_cases WHERE fold IS NOT NULL", "study, candidate, fold")}
), means AS (
    SELECT study, candidate, count(auc)::INT AS folds, avg(auc) AS mean_auc
    FROM (SELECT DISTINCT study, candidate FROM class_scores)
    LEFT JOIN areas USING (study, candidate) GROUP BY study, candidate
)
SELECT *, mean_auc IS NOT NULL AND row_number() OVER (
    PARTITION BY study ORDER BY round(mean_auc, 9) DESC NULLS LAST, candidate
) = 1 AS is_best
FROM means
"""

OVERALL_METRICS = f"""
WITH {_CLASSIFIED_CTE}, quality AS ({PER_CLASS_METRICS}), by_case AS (
    SELECT study, candidate, count(*) AS cases,
        avg((true_class = predicted_class)::INT) AS accuracy,
        max(tp + fn) / count(*) AS majority_share,
        avg(precision) AS weighted_precision, avg(f1) AS weighted_f1
    FROM classified JOIN (SELECT *, class_value AS true_class FROM quality)
        USING (study, candidate, true_class)
    GROUP BY study, candidate
)
FROM by_case JOIN (SELECT study, candidate, avg(f1) AS macro_f1 FROM quality GROUP BY ALL)
    USING (study, candidate)
"""

AVERAGE_PRECISIONS = f"""
WITH {_BINARY_CASES_CTE}, precisions AS (
    SELECT *, avg(true_class) OVER (PARTITION BY study, candidate ORDER BY score DESC) AS precision
    FROM binary_cases
)
SELECT study, candidate, avg(true_class) AS positive_share,
    avg(precision) FILTER (true_class = 1) AS average_precision
FROM precisions GROUP BY ALL
"""

CALIBRATION_BINS = f"""
WITH {_BINARY_CASES_CTE}
SELECT study, candidate, (least(greatest(floor(score * 10), 0), 9) + 1)::INT AS band,
    count(*) AS cases, avg(score) AS mean_score, avg(true_class) AS positive_share
FROM binary_cases GROUP BY ALL
"""
