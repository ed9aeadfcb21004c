"""Split the rating log into test sets and their corresponding training (``base``) sets."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foldwise.functions.columns import quoted
from foldwise.learning.factors import filter_complete_ratings
from foldwise.operators.ordering import GlobalOrder
from foldwise.operators.splits import (
    FOLDS,
    Holdout,
    HoldoutRanges,
    assign_contiguous_folds,
    exclude_by_key,
    first_user_rows,
    holdout_test_rows,
    latest_user_rows,
    number_user_rows,
    assign_random_split,
)
from foldwise.parallel import map_concurrently
from foldwise.sources.ratings import FILE_ORDER, replace_rating_sets
from foldwise.sources.tables import read_table
from foldwise.workspace import materialize, create_scratch_dir

FOLD_NUMBERS = range(1, FOLDS + 1)
HELD_OUT_PER_USER = 10
DISJOINT_HOLDOUTS = (Holdout("a", 1, 10), Holdout("b", 11, 20))
CAPPED_HOLDOUTS = (
    Holdout("a", 1, 10, max_test=100_000),
    Holdout("b", 11, 20, max_test=100_000),
    Holdout("small", 1, 10, max_test=500),
    Holdout("one_out", 1, 1),
)


def _replace_splits(
    ratings: DataFrame,
    row_count: int,
    test_filters: Mapping[str, Column],
    output_dir: str,
) -> None:
    split_filters = {f"{name}.test": is_test for name, is_test in test_filters.items()}
    split_filters |= {
        f"{name}.base": ~is_test for name, is_test in test_filters.items()
    }
    replace_rating_sets(
        ratings, split_filters, output_dir, row_count * len(test_filters)
    )


def usable_ratings_with_fold(ratings: DataFrame) -> DataFrame:
    """Return the complete ratings with the same ``fold`` assignment as in the fold files."""
    return filter_complete_ratings(assign_contiguous_folds(ratings, "seq_no"))


def write_folds(ratings: DataFrame, output_dir: str, folds: int = FOLDS) -> DataFrame:
    """Split the ratings into contiguous folds and write ``fold1.test``, ``fold1.base`` and so on.

    All splits share a single sort by user and movie and are overwritten on rerun. Returns each
    rating's ``fold`` and ``test_pos``, its line number in that fold's test set.
    """
    test_filters = {f"fold{fold}": col("fold") == fold for fold in range(1, folds + 1)}
    row_count = ratings.count()
    ratings_with_fold = assign_contiguous_folds(ratings, "seq_no", folds, row_count)
    _replace_splits(ratings_with_fold, row_count, test_filters, output_dir)
    keys = ratings_with_fold.select("seq_no", "user_id", "movie_id", "fold")
    return GlobalOrder(keys, FILE_ORDER, ["fold"], row_count).numbered("test_pos")


def five_fold_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five folds of the stored ratings; see :func:`write_folds`."""
    return write_folds(
        read_table(spark, data_dir, "ratings"), output_dir or create_scratch_dir(spark)
    )


def write_holdouts(
    ratings: DataFrame, output_dir: str, holdouts: Sequence[Holdout]
) -> DataFrame:
    """Write ``<name>.test`` and ``<name>.base`` for each holdout, sorted by user and movie.

    Reruns overwrite the splits. Returns each rating's ``user_row`` and ``side_<name>`` per holdout.
    """
    holdout_ranges = HoldoutRanges(ratings, "user_id", "seq_no", holdouts)
    test_filters = {
        holdout.name: col(quoted(f"side_{holdout.name}")) == "test"
        for holdout in holdouts
    }
    _replace_splits(
        holdout_ranges.with_sides(ratings), ratings.count(), test_filters, output_dir
    )
    keys = ratings.select("seq_no", "user_id")
    return holdout_ranges.with_sides(number_user_rows(keys, "user_id", "seq_no"))


def write_disjoint_holdouts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write two disjoint holdouts of ten ratings per user; see :func:`write_holdouts`."""
    ratings = read_table(spark, data_dir, "ratings")
    return write_holdouts(
        ratings, output_dir or create_scratch_dir(spark), DISJOINT_HOLDOUTS
    )


def capped_holdouts(
    spark: SparkSession, data_dir: str, holdouts: Sequence[Holdout] = CAPPED_HOLDOUTS
) -> DataFrame:
    """Return the test rows of each holdout, applying its optional cap on test set size."""
    ratings = read_table(spark, data_dir, "ratings").select("seq_no", "user_id")
    max_user_row = max(holdout.stop for holdout in holdouts)
    candidates = materialize(
        first_user_rows(ratings, "user_id", "seq_no", max_user_row)
    )

    def select_test_rows(holdout: Holdout) -> DataFrame:
        setting_col = lit(holdout.name).alias("setting")
        return holdout_test_rows(candidates, "seq_no", holdout).select(setting_col, "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, select_test_rows, holdouts)
    )


def capped_holdout_training_set(
    spark: SparkSession, data_dir: str, holdout: Holdout
) -> DataFrame:
    """Return the training set for ``holdout``: all ratings not in its test set."""
    ratings = read_table(spark, data_dir, "ratings")
    return exclude_by_key(
        ratings, capped_holdouts(spark, data_dir, [holdout]), "seq_no"
    )


def latest_holdout(
    spark: SparkSession, data_dir: str, count: int = HELD_OUT_PER_USER
) -> DataFrame:
    """Return each user's latest ``count`` ratings as the test set of a temporal split."""
    ratings = read_table(spark, data_dir, "ratings").drop("rating")
    return latest_user_rows(ratings, "user_id", "unix_time", "seq_no", count)


def latest_holdout_training_set(
    spark: SparkSession, data_dir: str, count: int = HELD_OUT_PER_USER
) -> DataFrame:
    """Return the training set left after holding out each user's latest ``count`` ratings."""
    ratings = read_table(spark, data_dir, "ratings")
    return exclude_by_key(ratings, latest_holdout(spark, data_dir, count), "seq_no")


def random_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign each rating to 'train' or 'test' using a deterministic 80/20 split."""
    ratings = read_table(spark, data_dir, "ratings").drop("unix_time")
    return ratings.withColumn("side", assign_random_split("seq_no", seed=seed))
