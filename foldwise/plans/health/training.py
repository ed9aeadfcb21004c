"""Training jobs: split the offline dataset, fit or tune a classifier, and evaluate it."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwise import paths
from foldwise.errors import InvalidHeaderError
from foldwise.functions.columns import quoted
from foldwise.learning.classifiers import Classifier, TrainingSet, boosted_trees
from foldwise.learning.examples import (
    CLASSES,
    get_feature_columns,
    is_complete,
    is_valid_example,
    filter_valid_rows,
)
from foldwise.learning.model_store import load_for_scoring
from foldwise.learning.tuning import ParamGrid, TuningResult, tune
from foldwise.operators.confusion import per_class_metrics, confusion_counts
from foldwise.operators.splits import TrainTestSplit
from foldwise.schema import TARGET
from foldwise.sources.csv_files import DELIMITER, read_numeric_csv
from foldwise.sources.tables import create_literal_df, read_table
from foldwise.workspace import materialize, output_path, write_table


@dataclass(frozen=True)
class Experiment:
    """Valid examples for one target, assigned to 'train' or 'test' by the ``side`` column."""

    rows: DataFrame
    features: Sequence[str]
    target: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        target: str = TARGET,
        split: TrainTestSplit = TrainTestSplit(),
    ) -> "Experiment":
        """Drop invalid rows and use all columns except ``id`` and the target as features."""
        feature_cols = get_feature_columns(df, target)
        valid_df = df.filter(is_valid_example(feature_cols, target))
        return cls(valid_df.withColumn("side", split.side("id")), feature_cols, target)

    @classmethod
    def from_table(
        cls, spark: SparkSession, data_dir: str, target: str = TARGET
    ) -> "Experiment":
        """Create an experiment from the offline ``survey_rows`` table."""
        return cls.of(read_table(spark, data_dir, "survey_rows"), target)

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        offline_dir: str,
        target: str,
        quarantine_path: str | None,
        split: TrainTestSplit = TrainTestSplit(),
        delimiter: str = DELIMITER,
    ) -> "Experiment":
        """Load an offline CSV directory. Fail on invalid rows unless ``quarantine_path`` is set."""
        df = materialize(read_numeric_csv(spark, offline_dir, delimiter))
        is_valid = is_valid_example(get_feature_columns(df, target), target)
        return cls.of(filter_valid_rows(df, is_valid, quarantine_path), target, split)

    @property
    def training_rows(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(col("side") == "train")

    @property
    def test_rows(self) -> DataFrame:
        """The test split, held out from training and tuning."""
        return self.rows.filter(col("side") == "test")

    @cached_property
    def usable_rows(self) -> Column:
        """The total row count across both splits, as a literal column for reports."""
        return lit(self.rows.count()).cast("long").alias("usable_rows")

    def fit(self, learner: Estimator) -> Classifier:
        """Fit ``learner`` on the training split."""
        return TrainingSet(self.training_rows, self.features, self.target).fit(learner)

    def fit_all(self, learner: Estimator) -> Classifier:
        """Fit ``learner`` on both splits, for deployment without holdout evaluation."""
        return TrainingSet(self.rows, self.features, self.target).fit(learner)

    def tune(self, grid: ParamGrid) -> TuningResult:
        """Run a grid search on the training split."""
        return tune(self.training_rows, self.features, self.target, grid)

    def test_scores(self, classifier: Classifier) -> DataFrame:
        """Return ``true_class``, ``predicted_class`` and ``score`` for each test row."""
        return classifier.score(self.test_rows).select(
            col(quoted(self.target)).alias("true_class"),
            col("prediction").alias("predicted_class"),
            col("probability").alias("score"),
        )

    def report(self, classifier: Classifier, *extra_cols: Column) -> DataFrame:
        """Compute test metrics for both classes, even if one is absent from the test split."""
        zero_counts_df = create_literal_df(
            self.rows.sparkSession,
            [(label, label, 0) for label in CLASSES],
            "true_class DOUBLE, predicted_class DOUBLE, cases BIGINT",
        )
        confusion_df = confusion_counts(self.test_scores(classifier)).unionByName(
            zero_counts_df
        )
        metrics_df = per_class_metrics(confusion_df)
        class_col, *metric_cols = metrics_df.columns
        return metrics_df.select(class_col, self.usable_rows, *extra_cols, *metric_cols)


def tune_and_report(
    spark: SparkSession,
    offline_dir: str,
    grid: ParamGrid,
    output_dir: str | None = None,
    target: str = TARGET,
    stop_on_unusable: bool = False,
    model_dir: str | None = None,
    split: TrainTestSplit = TrainTestSplit(),
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Tune hyperparameters with five-fold cross-validation, refit, and report per-class metrics.

    Writes the mean ROC AUC of each parameter combination to ``grid_scores`` and invalid rows to
    ``quarantine``. The best model is saved if ``model_dir`` is given.
    """
    if model_dir:
        paths.require_absent(spark, model_dir)
    quarantine_path = (
        None if stop_on_unusable else output_path(spark, output_dir, "quarantine")
    )
    experiment = Experiment.from_csv(
        spark, offline_dir, target, quarantine_path, split, delimiter
    )
    tuning_result = experiment.tune(grid)
    write_table(tuning_result.scores, output_path(spark, output_dir, "grid_scores"))
    if model_dir:
        tuning_result.classifier.save(spark, model_dir)
    best_param_cols = [
        lit(value).alias(name) for name, value in tuning_result.setting.items()
    ]
    cv_auc = lit(tuning_result.mean_auc).cast("double").alias("cv_auc")
    report_df = experiment.report(tuning_result.classifier, *best_param_cols, cv_auc)
    return report_df.withColumnRenamed("class_value", target)


def train_save_and_report(
    spark: SparkSession,
    offline_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    target: str = TARGET,
    stop_on_unusable: bool = False,
    learner: Estimator | None = None,
    split: TrainTestSplit = TrainTestSplit(),
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Train ``learner`` (boosted trees by default), save the model, and report per-class metrics.

    ``model_dir`` must not already exist. Invalid rows are written to ``quarantine``.
    """
    paths.require_absent(spark, model_dir)
    quarantine_path = (
        None if stop_on_unusable else output_path(spark, output_dir, "quarantine")
    )
    experiment = Experiment.from_csv(
        spark, offline_dir, target, quarantine_path, split, delimiter
    )
    classifier = experiment.fit(learner or boosted_trees())
    classifier.save(spark, model_dir)
    return experiment.report(classifier).withColumnRenamed("class_value", target)


def score_dataset(
    spark: SparkSession,
    model_dir: str,
    input_dir: str,
    quarantine_path: str | None = None,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Score a CSV directory and return ``id``, ``probability`` and ``prediction``.

    The target column is optional. Incomplete rows fail the job unless ``quarantine_path`` is set.
    """
    classifier = load_for_scoring(spark, model_dir)
    df = read_numeric_csv(spark, input_dir, delimiter)
    if missing_features := sorted({*classifier.features} - {*df.columns}):
        raise InvalidHeaderError(f"{input_dir} lacks the features {missing_features}")
    complete_df = filter_valid_rows(
        df, is_complete(classifier.features), quarantine_path
    )
    return classifier.score(complete_df).select("id", "probability", "prediction")
