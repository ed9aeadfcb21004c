"""Train/test splitting strategies.

Each split is a deterministic function of the row keys, so the resulting sets stay disjoint even
when they are read separately, in any order, or recomputed after a failure.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, get, lit, when

from foldwise.errors import DataLeakageError
from foldwise.functions.columns import quoted
from foldwise.functions.draws import PORTABLE_HASH_RANGE, portable_hash, uniform_hash
from foldwise.operators.joins import LookupTable, force_shuffle_join
from foldwise.operators.ordering import GlobalOrder
from foldwise.operators.ranking import top_n_per_group, get_window_group_limit
from foldwise.workspace import materialize

FOLDS = 5
TRAIN_TEST_WEIGHTS = {"train": 0.8, "test": 0.2}


def assign_random_split(
    key: str, weights: Mapping[str, float] = TRAIN_TEST_WEIGHTS, seed: int = 0
) -> Column:
    """Assign each key a split name from ``weights`` with probability proportional to its weight."""
    weight_sum = sum(weights.values())
    if weight_sum <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, nor all zero")
    draw = uniform_hash(key, seed, "side") * weight_sum
    *upper_bounds, (last_split, _) = zip(weights, accumulate(weights.values()))
    return coalesce(
        *(when(draw < bound, name) for name, bound in upper_bounds), lit(last_split)
    )


@dataclass(frozen=True)
class TrainTestSplit:
    """A random split that assigns a ``train_share`` fraction of the rows to 'train'."""

    train_share: float = TRAIN_TEST_WEIGHTS["train"]
    seed: int = 0

    def side(self, key: str) -> Column:
        """Randomly assign each key to 'train' or 'test'."""
        weights = {"train": self.train_share, "test": 1 - self.train_share}
        return assign_random_split(key, weights, self.seed)


def assign_random_fold(key: str, num_folds: int = FOLDS, seed: int = 0) -> Column:
    """Assign a uniformly random 1-based fold, independent of :func:`assign_random_split`."""
    return (uniform_hash(key, seed, "fold") * num_folds).cast("int") + 1


def stratum_fraction(stratum_col: str, fractions: Mapping[object, float]) -> Column:
    """Return the sampling fraction for a row's stratum, or 0 if it is not listed."""
    cases = (
        when(col(quoted(stratum_col)) == value, fraction)
        for value, fraction in fractions.items()
    )
    return coalesce(*cases, lit(0.0))


def in_stratified_sample(
    key: str, stratum_col: str, fractions: Mapping[object, float], seed: int = 0
) -> Column:
    """Return whether a row is sampled, given per-stratum fractions. Excludes unlisted strata."""
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("fractions must lie between 0 and 1")
    return (
        portable_hash(key, seed)
        < stratum_fraction(stratum_col, fractions) * PORTABLE_HASH_RANGE
    )


def assign_contiguous_folds(
    rows: DataFrame, key: str, num_folds: int = FOLDS, row_count: int | None = None
) -> DataFrame:
    """Add ``fold`` as contiguous ranges of the unique ``key``. Fold sizes differ by at most one.

    Only the boundary keys are looked up; the full rows are not shuffled.
    """
    if num_folds < 1:
        raise ValueError("at least one fold is needed")
    order = GlobalOrder(rows.select(key), [key], row_count=row_count)
    starts = [
        (fold * order.row_count + num_folds - 1) // num_folds + 1
        for fold in range(1, num_folds)
    ]
    boundaries_df = order.at_positions("position", [(start, start) for start in starts])
    start_keys = dict(boundaries_df.select("position", key).collect())
    indicators = (
        (col(key) >= start_keys[start]).cast("int")
        for start in starts
        if start in start_keys
    )
    return rows.withColumn("fold", sum(indicators, lit(1)))


@dataclass(frozen=True)
class Holdout:
    """A test set made of each user's rows ``start`` to ``stop`` (1-based, inclusive).

    A positive ``max_test`` limits the test set to that many rows, the earliest across all users.
    """

    name: str
    start: int
    stop: int
    max_test: int = 0

    def covers(self, row_number: Column) -> Column:
        """Return whether a per-user row number is within the holdout range."""
        return row_number.between(self.start, self.stop)


def number_user_rows(rows: DataFrame, user_col: str, key: str) -> DataFrame:
    """Add ``user_row``, a 1-based row number per user by unique ``key``; null for null users."""
    numbered = GlobalOrder(rows, [key], [user_col]).numbered("user_row")
    return numbered.withColumn(
        "user_row", when(col(user_col).isNotNull(), col("user_row"))
    )


def first_user_rows(rows: DataFrame, user_col: str, key: str, n: int) -> DataFrame:
    """Return each user's first ``n`` rows by the unique ``key``, numbered in ``user_row``."""
    valid_df = rows.filter(col(user_col).isNotNull())
    if n > get_window_group_limit(rows.sparkSession):
        return number_user_rows(valid_df, user_col, key).filter(col("user_row") <= n)
    first_rows = top_n_per_group(valid_df, [user_col], [key], n, "user_row")
    return first_rows.withColumn("user_row", col("user_row").cast("long"))


def latest_user_rows(
    rows: DataFrame, user_col: str, time_col: str, key: str, n: int
) -> DataFrame:
    """Return each user's latest ``n`` rows, ranked in ``recency``.

    Rows with a null user or timestamp are excluded. Ties are broken by descending key.
    """
    valid_df = rows.filter(col(user_col).isNotNull() & col(time_col).isNotNull())
    return top_n_per_group(
        valid_df, [user_col], [desc(time_col), desc(key)], n, "recency"
    )


def holdout_test_rows(numbered: DataFrame, key: str, holdout: Holdout) -> DataFrame:
    """Return the test rows, numbered in ``test_no``. The input must have a ``user_row`` column.

    If ``max_test`` is positive, only the key ranges that overlap the test set are sorted.
    """
    order = GlobalOrder(numbered.filter(holdout.covers(col("user_row"))), [key])
    if holdout.max_test > 0:
        return order.at_positions("test_no", [(1, holdout.max_test)])
    return order.numbered("test_no")


class HoldoutRanges:
    """The minimum and maximum test key for each user and holdout.

    These bounds allow assigning splits with a lookup join, without numbering or sorting all rows.
    """

    def __init__(
        self, rows: DataFrame, user_col: str, key: str, holdouts: Sequence[Holdout]
    ):
        max_stop = max(holdout.stop for holdout in holdouts)
        first_rows = first_user_rows(
            rows.select(user_col, key), user_col, key, max_stop
        )
        if any(holdout.max_test > 0 for holdout in holdouts):
            first_rows = materialize(first_rows)
        test_keys = [
            when(_is_held_out(first_rows, key, holdout), col(key))
            for holdout in holdouts
        ]
        bounds_df = first_rows.groupBy(user_col).agg(
            array(*map(F.min, test_keys)).alias("_firsts"),
            array(*map(F.max, test_keys)).alias("_lasts"),
        )
        self._spans = LookupTable(materialize(bounds_df), user_col)
        self._key = key
        self._names = [holdout.name for holdout in holdouts]

    def with_sides(self, rows: DataFrame) -> DataFrame:
        """Add a ``side_<name>`` column per holdout, labeling each row 'test' or 'base'."""
        split_cols = {}
        for index, name in enumerate(self._names):
            is_test = col(self._key).between(
                get("_firsts", index), get("_lasts", index)
            )
            split_cols[f"side_{name}"] = when(is_test, "test").otherwise("base")
        labeled_df = self._spans.join(rows, "left").withColumns(split_cols)
        return labeled_df.select(*rows.columns, *map(quoted, split_cols))


def _is_held_out(numbered: DataFrame, key: str, holdout: Holdout) -> Column:
    is_test = holdout.covers(col("user_row"))
    if holdout.max_test > 0:
        last_key = holdout_test_rows(numbered, key, holdout).agg(F.max(key)).first()[0]
        is_test &= col(key) <= last_key
    return is_test


def exclude_by_key(rows: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``excluded_df`` on the unique ``key``, e.g. to get the base set for a test set."""
    return rows.join(excluded_df.select(key), key, "left_anti")


def require_disjoint(left: DataFrame, right: DataFrame, key: str) -> None:
    """Raise :class:`DataLeakageError` if any value of ``key`` appears in both DataFrames."""
    overlap = (
        left.select(key)
        .distinct()
        .join(force_shuffle_join(right.select(key).distinct()), key)
    )
    count, example = overlap.agg(F.count("*"), F.min(key)).first()
    if count:
        raise DataLeakageError(
            f"{count} values of {key} are on both sides, for example {example}"
        )
