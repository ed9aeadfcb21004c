"""Classifier inputs: feature vectors, label indexes and univariate feature ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from foldwise.functions.numbers import is_finite
from foldwise.learning.examples import (
    get_feature_columns,
    is_complete,
    filter_valid_rows,
)
from foldwise.operators.dictionaries import frequency_index
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import report_rank
from foldwise.operators.roc import TIE_DECIMALS, roc_auc, score_counts
from foldwise.schema import FEATURES, OTHER_TARGETS, TARGET
from foldwise.sources.tables import create_literal_df, read_table
from foldwise.workspace import materialize, output_path, write_table


def feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_on_incomplete: bool = False,
) -> DataFrame:
    """Build a ``features`` array per complete row and index its label by descending frequency.

    Writes ``feature_list``, mapping array positions to names, and quarantines incomplete rows.
    """
    survey_df = read_table(spark, data_dir, "survey_rows")
    feature_cols = get_feature_columns(survey_df, TARGET)
    quarantine_path = (
        None if stop_on_incomplete else output_path(spark, output_dir, "quarantine")
    )
    complete_df = filter_valid_rows(
        survey_df, is_complete([*feature_cols, TARGET]), quarantine_path
    )
    write_table(
        create_literal_df(
            spark, enumerate(feature_cols), "position INT, feature STRING"
        ),
        output_path(spark, output_dir, "feature_list"),
    )
    label_lookup = LookupTable(
        materialize(frequency_index(complete_df, TARGET)), TARGET
    )
    return label_lookup.join(complete_df).select(
        "id", array(*feature_cols).alias("features"), col("label_index").cast("int")
    )


def label_indexes(
    spark: SparkSession,
    data_dir: str,
    targets: Sequence[str] = (TARGET, *OTHER_TARGETS),
) -> DataFrame:
    """Assign 0-based indexes to each target's classes by descending frequency."""
    values = (
        read_table(spark, data_dir, "survey_rows")
        .unpivot([], list(targets), "target", "class_value")
        .filter(is_finite("class_value"))
    )
    classes = frequency_index(values, "class_value", ["target"])
    return classes.withColumn("label_index", col("label_index").cast("int"))


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by the absolute distance of their univariate ROC AUC from 0.5."""
    scores = read_table(spark, data_dir, "survey_rows").unpivot(
        col(TARGET).alias("true_class"), list(FEATURES), "feature", "score"
    )
    auc_df = roc_auc(score_counts(scores, ["feature"]), ["feature"])
    strength = F.round(F.abs(col("auc") - 0.5), TIE_DECIMALS)
    return (
        create_literal_df(spark, zip(FEATURES), "feature STRING")
        .join(auc_df, "feature", "left")
        .fillna({"positives": 0, "negatives": 0})
        .withColumn("place", report_rank(strength.desc_nulls_last(), "feature"))
    )
