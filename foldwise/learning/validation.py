"""Score validation data with a fitted model or its intermediate boosting stages."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col


def probabilities(model: Model, validation: DataFrame) -> DataFrame:
    """Return ``label`` and ``scores``, a one-element array with the probability of label 1."""
    scores = array(vector_to_array(col("probability"))[1]).alias("scores")
    return model.transform(validation).select("label", scores)


def margins_after(
    model: Model, validation: DataFrame, rounds: Sequence[int]
) -> DataFrame:
    """Return ``label`` and ``scores``, the boosted model's margins after each of ``rounds``.

    Earlier boosting rounds don't depend on later ones, and margins rank rows in the same order as
    probabilities.
    """
    for i, tree in enumerate(model.trees):
        validation = tree.setPredictionCol(f"tree_{i}").transform(validation)
    contributions = (
        col(f"tree_{i}") * weight for i, weight in enumerate(model.treeWeights)
    )
    margins = list(accumulate(contributions))
    return validation.select(
        "label", array([margins[n - 1] for n in rounds]).alias("scores")
    )
