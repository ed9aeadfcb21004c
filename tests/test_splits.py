"""Test the proportions, determinism and complements of random splits, folds and holdouts."""

import hashlib
import math

import pytest
from pyspark.sql.functions import desc, expr

from foldwise.errors import DataLeakageError
from foldwise.operators import splits
from foldwise.operators.splits import Holdout
from foldwise.plans.health.messages import check_leakage
from foldwise.plans.health.preparation import validation_folds
from foldwise.plans.ratings.splits import (
    capped_holdout_training_set,
    capped_holdouts,
    random_split,
)
from foldwise.sources.tables import read_table
from tests.support import collect_sorted_rows


def assert_sample_fraction(mask, fraction):
    assert abs(mask.sum() - fraction * len(mask)) <= 2.5 * math.sqrt(len(mask)) + 2


def test_random_split_is_proportional_within_each_group(spark, medium_dir):
    pdf = (
        random_split(spark, medium_dir)
        .toPandas()
        .sort_values("seq_no", ignore_index=True)
    )
    pdf["fifth"] = 5 * pdf.index // len(pdf)
    assert len(pdf) == read_table(spark, medium_dir, "ratings").count()
    assert_sample_fraction(pdf.side == "test", 0.2)
    for column in ("fifth", "user_id", "movie_id", "rating"):
        for _, split_labels in pdf.groupby(column, dropna=False).side:
            assert_sample_fraction(split_labels == "test", 0.2)


def test_split_assignment_depends_only_on_key_and_seed(spark):
    def collect_assignments(input_df, seed):
        return collect_sorted_rows(
            input_df.withColumn("side", splits.assign_random_split("id", seed=seed))
        )

    df = spark.range(500)
    assert collect_assignments(
        df.repartition(7).sortWithinPartitions(desc("id")), 1
    ) == collect_assignments(df, 1)
    assert collect_assignments(df, 2) != collect_assignments(df, 1)


def test_weights_are_relative(spark):
    split_col = splits.assign_random_split(
        "id", {"a": 3, "never": 0, "b": 1, "nor this": 0}
    )
    split_labels = spark.range(8_000).select(split_col.alias("side")).toPandas().side
    assert set(split_labels) == {"a", "b"}
    assert_sample_fraction(split_labels == "b", 0.25)


@pytest.mark.parametrize("weights", [{}, {"a": 0}, {"a": 2, "b": -1}])
def test_invalid_weights_are_rejected(weights):
    with pytest.raises(ValueError, match="weights"):
        splits.assign_random_split("id", weights)


def test_validation_folds_are_balanced_and_exclude_test_rows(spark, medium_dir):
    pdf = validation_folds(spark, medium_dir).toPandas()
    assert (pdf.fold.isna() == (pdf.side == "test")).all()
    is_low_id = pdf.id < pdf.id.median()
    for subset in (
        pdf,
        pdf[is_low_id],
        pdf[~is_low_id],
        *dict([*pdf.groupby("smoker")]).values(),
    ):
        assert_sample_fraction(subset.side == "test", 0.2)
        for fold in range(1, 6):
            assert_sample_fraction(subset.fold == fold, 0.16)


def test_stratified_sample_can_be_recomputed_without_spark(spark):
    def hash_to_uniform(key):
        return int(hashlib.md5(f"9:{key}".encode()).hexdigest()[:8], 16) / 2**32

    fractions = {"a": 0.3, "b": 1.0}
    rows = [(key, ["a", "b", "unlisted", None][key % 4]) for key in range(-50, 350)]
    expected = [
        (key, stratum)
        for key, stratum in rows
        if hash_to_uniform(key) < fractions.get(stratum, 0)
    ]
    is_sampled = splits.in_stratified_sample("key", "stratum", fractions, seed=9)
    df = spark.createDataFrame(rows, "key BIGINT, stratum STRING")
    assert collect_sorted_rows(df.where(is_sampled)) == expected


@pytest.mark.parametrize("size", [0, 1, 3, 5, 124])
def test_contiguous_folds_are_ordered_and_balanced(spark, large_data_paths, size):
    folds_df = splits.assign_contiguous_folds(spark.range(0, 10 * size, 10), "id")
    assert collect_sorted_rows(folds_df) == [
        (10 * i, 5 * i // size + 1) for i in range(size)
    ]


def test_holdout_and_training_set_are_complementary(spark, awkward_dir):
    holdout = Holdout("few", 2, 4, max_test=17)
    test_rows = collect_sorted_rows(
        capped_holdouts(spark, awkward_dir, [holdout]), "seq_no"
    )
    train_rows = collect_sorted_rows(
        capped_holdout_training_set(spark, awkward_dir, holdout), "seq_no"
    )
    assert len(test_rows) == 17
    assert sorted(test_rows + train_rows) == collect_sorted_rows(
        read_table(spark, awkward_dir, "ratings"), "seq_no"
    )


def test_first_user_rows_supports_large_limit(spark):
    df = spark.range(3_000).withColumn("user", expr("nullif(id % 2, 0)"))
    first_rows_df = splits.first_user_rows(df, "user", "id", 1_200)
    assert collect_sorted_rows(first_rows_df, "id", "user_row") == [
        (2 * i - 1, i) for i in range(1, 1_201)
    ]


def test_overlapping_keys_raise_data_leakage_error(spark, awkward_dir, empty_dir):
    splits.require_disjoint(spark.range(5), spark.range(5, 9), "id")
    with pytest.raises(DataLeakageError, match="2 values of id .* example 3"):
        splits.require_disjoint(spark.range(5), spark.range(3, 9), "id")
    with pytest.raises(DataLeakageError):
        check_leakage(spark, awkward_dir, fail_on_leak=True)
    assert check_leakage(spark, empty_dir, fail_on_leak=True).isEmpty()
