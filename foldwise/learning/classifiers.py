"""Tree-based binary classifiers: default hyperparameters, training, persistence and scoring."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from foldwise.errors import TooFewRowsError
from foldwise.functions.columns import quoted
from foldwise.learning.examples import CLASSES
from foldwise.parallel import round_up_to_core_multiple, task_count
from foldwise.workspace import checkpoint, publishing

# Every task sends a histogram per tree node, so the overhead of small tasks outweighs the gain.
# Boosting reads several cached copies of a partition at once, about 450 bytes/row for 21 features.
ROWS_PER_TASK = (15_000, 500_000)
# Beyond this depth, caching each row's node id is cheaper than sending the tree with every task.
DEEP_TREE = 10
MAX_TREES_PER_CHECKPOINT = 10
# Per-row cache footprint during training: one bin index per feature, plus object overhead.
BYTES_PER_BIN = 4
BYTES_PER_CACHED_ROW = 100


def decision_tree(
    max_depth: int = 10, max_bins: int = 10, impurity: str = "entropy"
) -> Estimator:
    """Create a decision tree classifier."""
    return DecisionTreeClassifier(
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        cacheNodeIds=max_depth > DEEP_TREE,
        seed=0,
    )


def random_forest(
    max_depth: int = 2, max_bins: int = 32, impurity: str = "entropy", trees: int = 2
) -> Estimator:
    """Create a random forest classifier that considers sqrt(feature count) features per split."""
    return RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity=impurity,
        featureSubsetStrategy="auto",
        cacheNodeIds=max_depth > DEEP_TREE,
        seed=0,
    )


def boosted_trees(
    max_depth: int = 10, max_bins: int = 28, rounds: int = 20, step: float = 0.1
) -> Estimator:
    """Create a gradient-boosted tree classifier with logistic loss."""
    return GBTClassifier(
        maxIter=rounds, maxDepth=max_depth, maxBins=max_bins, stepSize=step, seed=0
    )


def _choose_checkpoint_interval(rows_per_task: int, max_depth: int) -> int:
    """Choose a boosting checkpoint interval that balances write cost against serialized task size.

    A checkpoint writes one value per row. Between checkpoints, every level of every new tree sends
    all trees built since the last checkpoint to each task.
    """
    nodes_sent = max(1, max_depth * 2**max_depth)
    return min(
        MAX_TREES_PER_CHECKPOINT, max(1, math.isqrt(rows_per_task // nodes_sent))
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted three-stage pipeline: vector assembler, label indexer and tree model."""

    pipeline: PipelineModel

    @property
    def features(self) -> list[str]:
        """The model's input feature columns, in order."""
        return self.pipeline.stages[0].getInputCols()

    @property
    def trees(self) -> Model:
        """The fitted tree model."""
        return self.pipeline.stages[-1]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the class 1 ``probability`` and the ``prediction`` to a batch or streaming DataFrame.

        Both refer to the original target values, not the indexed labels. Features must be finite;
        the target column is not required.
        """
        assembler, indexer, tree_model = self.pipeline.stages
        positive_index = [float(label) for label in indexer.labels].index(1.0)
        probability = vector_to_array(col("probability"))[positive_index]
        return (
            tree_model.transform(assembler.transform(rows))
            .select(*map(quoted, rows.columns), probability.alias("probability"))
            .withColumn("prediction", (col("probability") > 0.5).cast("double"))
        )

    def save(
        self, spark: SparkSession, model_dir: str, overwrite: bool = False
    ) -> None:
        """Save the model. Fail if ``model_dir`` already exists, unless ``overwrite`` is set."""
        with publishing(spark, model_dir, overwrite) as staging_dir:
            self.pipeline.save(staging_dir)

    @classmethod
    def load(cls, model_dir: str) -> "Classifier":
        """Load a saved model."""
        return cls(PipelineModel.load(model_dir))


class TrainingSet:
    """Valid rows, encoded once for reuse across fits. Labels are indexed by descending frequency.

    The encoded ``rows`` are partitioned and sorted by ``id`` so that models don't depend on the
    input layout, and checkpointed so that a fit's many small jobs don't each carry the full lineage.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        target: str,
        rows_per_task: tuple[int, int] = ROWS_PER_TASK,
    ):
        counts = rows.agg(
            *(count_if(col(quoted(target)) == label) for label in CLASSES)
        ).first()
        self.row_count = sum(counts)
        if not self.row_count:
            raise TooFewRowsError(f"there are no usable rows to learn {target} from")
        labels = [
            str(label)
            for _, label in sorted(zip((-count for count in counts), CLASSES))
        ]
        self._assembler = VectorAssembler(
            inputCols=list(features), outputCol="features"
        )
        self._indexer = StringIndexerModel.from_labels(
            labels, inputCol=target, outputCol="label"
        )
        spark = rows.sparkSession
        num_partitions = round_up_to_core_multiple(
            spark, task_count(spark, self.row_count, rows_per_task)
        )
        self.cached_bytes = self.row_count * (
            BYTES_PER_CACHED_ROW + BYTES_PER_BIN * len(features)
        )
        self._rows_per_task = self.row_count // num_partitions
        partitioned_df = rows.repartition(num_partitions, "id").sortWithinPartitions(
            "id"
        )
        self.rows = checkpoint(self.encode(partitioned_df))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Encode valid rows as ``id``, a ``features`` vector and an indexed ``label``."""
        target = self._indexer.getInputCol()
        # The indexer compares labels as strings, so add zero to normalize -0.0 to 0.0.
        normalized_df = rows.withColumn(target, col(quoted(target)) + 0.0)
        encoded_df = self._indexer.transform(self._assembler.transform(normalized_df))
        return encoded_df.select("id", "features", "label")

    def fit_trees(self, learner: Estimator, condition: Column | None = None) -> Model:
        """Fit ``learner`` on the encoded rows, optionally filtered by ``condition``."""
        rows = self.rows if condition is None else self.rows.filter(condition)
        if not isinstance(learner, GBTClassifier):
            return learner.fit(rows)
        interval = _choose_checkpoint_interval(
            self._rows_per_task, learner.getMaxDepth()
        )
        return learner.fit(rows, {learner.checkpointInterval: interval})

    def fit(self, learner: Estimator) -> Classifier:
        """Fit ``learner`` on all rows and return a classifier that scores unencoded input."""
        return Classifier(
            PipelineModel([self._assembler, self._indexer, self.fit_trees(learner)])
        )
