"""Baseline rating model: the global mean plus regularized user and movie biases."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from foldwise.operators.joins import LookupTable, can_broadcast
from foldwise.parallel import task_count
from foldwise.workspace import cached, checkpoint, materialize

PAIRS_PER_TASK = (50_000, 2_000_000)
ITERATIONS_PER_CHECKPOINT = 4

Update = Callable[[str, DataFrame], DataFrame]


def _alternate_with_broadcast(
    pairs: DataFrame,
    tasks: int,
    movies: DataFrame,
    update_biases: Update,
    iterations: int,
) -> tuple[DataFrame, DataFrame]:
    """Alternate bias updates for a catalog known to be small enough to broadcast.

    The catalog size also bounds the number of pairs per user. Pairs stay partitioned by user, so
    each iteration shuffles only partial sums per movie.
    """
    with cached(pairs.repartition(tasks, "user_id")) as by_user:
        for remaining in reversed(range(iterations - 1)):
            users = update_biases(
                "user_id", by_user.join(broadcast(movies), "movie_id")
            )
            with_user_biases = by_user.join(users.hint("shuffle_hash"), "user_id")
            movies = update_biases("movie_id", with_user_biases)
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                movies = checkpoint(movies)
        users = update_biases("user_id", by_user.join(broadcast(movies), "movie_id"))
        return checkpoint(users), movies


def _alternate_with_lookups(
    pairs: DataFrame, movies: DataFrame, update_biases: Update, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Alternate bias updates using lookup joins, which support a catalog of any size."""
    users = checkpoint(
        update_biases("user_id", LookupTable(movies, "movie_id").join(pairs))
    )
    for _ in range(iterations - 1):
        movies = checkpoint(
            update_biases("movie_id", LookupTable(users, "user_id").join(pairs))
        )
        users = checkpoint(
            update_biases("user_id", LookupTable(movies, "movie_id").join(pairs))
        )
    return users, movies


def fit_biases(
    ratings: DataFrame, iterations: int = 21, regularization: float = 0.1
) -> DataFrame:
    """Fit biases to complete ratings with alternating updates, movies first, starting from 0.

    Each update sets a bias to the mean residual of its ratings, divided by one plus the
    regularization. Returns ``kind``, ``entity_id``, ``rating_count`` and ``expected_rating`` (the
    global mean plus the bias).
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    pairs = materialize(
        ratings.groupBy("user_id", "movie_id").agg(
            count("*").alias("ratings"), F.sum("rating").alias("stars")
        )
    )
    pair_count, mean = pairs.agg(count("*"), F.sum("stars") / F.sum("ratings")).first()
    global_mean = lit(mean).cast("double")
    adjusted_mean = F.sum(col("stars") - col("ratings") * col("offset")) / F.sum(
        "ratings"
    )
    new_bias = ((adjusted_mean - global_mean) / (1 + regularization)).alias("offset")
    rating_count = F.sum("ratings").alias("rating_count")

    def update_biases(key: str, pairs_with_other_bias: DataFrame) -> DataFrame:
        return pairs_with_other_bias.groupBy(key).agg(new_bias, rating_count)

    def to_expected_ratings(kind: str, biases: DataFrame) -> DataFrame:
        return biases.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("entity_id"),
            "rating_count",
            (global_mean + col("offset")).alias("expected_rating"),
        )

    movies = checkpoint(update_biases("movie_id", pairs.withColumn("offset", lit(0.0))))
    if can_broadcast(movies):
        tasks = task_count(ratings.sparkSession, pair_count, PAIRS_PER_TASK)
        users, movies = _alternate_with_broadcast(
            pairs, tasks, movies, update_biases, iterations
        )
    else:
        users, movies = _alternate_with_lookups(
            pairs, movies, update_biases, iterations
        )
    return to_expected_ratings("user", users).unionByName(
        to_expected_ratings("movie", movies)
    )
