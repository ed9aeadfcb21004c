"""Cold-start analysis and mean-rating baselines for evaluating matrix factorization models."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    inline,
    try_divide,
    var_pop,
)

from foldwise.functions.columns import constant_array
from foldwise.learning.factors import (
    ENTITY_TYPES,
    explode_by_entity,
    filter_complete_ratings,
)
from foldwise.learning.offsets import fit_biases
from foldwise.learning.recommendations import DEFAULT_TOP_K
from foldwise.operators.errors import rmse_from_sums
from foldwise.operators.joins import LookupTable
from foldwise.parallel import map_concurrently
from foldwise.plans.ratings.splits import FOLD_NUMBERS, usable_ratings_with_fold
from foldwise.sources.tables import create_literal_df, read_table
from foldwise.workspace import materialize

BASELINES = ("overall", "user", "movie")
PRIOR_RATINGS = 20


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fold's ratings by whether their user and movie appear in the other folds.

    An id is cold-start exactly when it occurs in only one fold, so no training sets are built.
    """
    ratings = usable_ratings_with_fold(read_table(spark, data_dir, "ratings"))
    single_fold_ids = materialize(
        explode_by_entity(ratings)
        .groupBy("kind", "entity_id")
        .agg((F.min("fold") == F.max("fold")).alias("is_new"))
        .filter("is_new")
    )

    def build_cold_start_lookup(entity_type: str) -> LookupTable:
        ids = single_fold_ids.filter(col("kind") == entity_type).drop("kind")
        return LookupTable(
            ids.toDF(f"{entity_type}_id", f"is_new_{entity_type}"), f"{entity_type}_id"
        )

    user_lookup, movie_lookup = map_concurrently(
        spark, build_cold_start_lookup, ENTITY_TYPES
    )
    flagged_df = movie_lookup.join(user_lookup.join(ratings, "left"), "left").fillna(
        False
    )
    all_folds = create_literal_df(spark, zip(FOLD_NUMBERS), "fold INT")
    is_new_user = col("is_new_user")
    is_new_movie = col("is_new_movie")
    return (
        flagged_df.unionByName(all_folds, allowMissingColumns=True)
        .groupBy("fold")
        .agg(
            count("seq_no").alias("test_rows"),
            count_if(~is_new_user & ~is_new_movie).alias("known"),
            count_if(is_new_user & ~is_new_movie).alias("new_user"),
            count_if(~is_new_user & is_new_movie).alias("new_movie"),
            count_if(is_new_user & is_new_movie).alias("new_both"),
        )
    )


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cross-validated RMSE for the global, per-user and per-movie mean baselines.

    Per-fold count, sum and variance are sufficient to derive the out-of-fold mean and its squared
    error, which avoids a join back to the ratings.
    """
    stack_expr = "stack(3, 'overall', 0L, 'user', user_id, 'movie', movie_id) AS (baseline, entity_id)"
    fold_stats = (
        usable_ratings_with_fold(read_table(spark, data_dir, "ratings"))
        .selectExpr("fold", "rating", stack_expr)
        .groupBy("baseline", "entity_id", "fold")
        .agg(
            count("*").alias("scored_rows"),
            F.sum("rating").alias("stars"),
            var_pop("rating").alias("variance"),
        )
    )
    row_count = col("scored_rows")
    rating_sum = col("stars")
    window = Window.partitionBy("baseline", "entity_id")
    train_mean = try_divide(
        F.sum(rating_sum).over(window) - rating_sum,
        F.sum(row_count).over(window) - row_count,
    )
    squared_error = row_count * (
        col("variance") + (rating_sum / row_count - train_mean) ** 2
    )
    errors_df = fold_stats.withColumn("squared_error", squared_error).filter(
        "squared_error IS NOT NULL"
    )
    return (
        create_literal_df(
            spark, product(FOLD_NUMBERS, BASELINES), "fold INT, baseline STRING"
        )
        .join(
            rmse_from_sums(errors_df, ["fold", "baseline"]),
            ["fold", "baseline"],
            "left",
        )
        .fillna({"scored_rows": 0})
        .withColumn("mean_rmse", avg("rmse").over(Window.partitionBy("baseline")))
    )


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline rating for each user and movie; see :func:`fit_biases`."""
    return fit_biases(filter_complete_ratings(read_table(spark, data_dir, "ratings")))


def recommend_popular_for_new_users(
    spark: SparkSession, data_dir: str, prior_ratings: int = PRIOR_RATINGS
) -> DataFrame:
    """Recommend the five top-rated movies to cold-start users in ``viewer_requests``.

    ``score`` is a Bayesian average with ``prior_ratings`` pseudo-ratings at the global mean, so
    movies with only a few high ratings do not dominate. Ties are broken by lowest movie id.
    """
    entity_stats = materialize(
        explode_by_entity(
            filter_complete_ratings(read_table(spark, data_dir, "ratings"))
        )
        .groupBy("kind", "entity_id")
        .agg(count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )
    user_stats, movie_stats = (
        entity_stats.filter(col("kind") == entity_type).withColumnRenamed(
            "entity_id", f"{entity_type}_id"
        )
        for entity_type in ENTITY_TYPES
    )
    global_mean = movie_stats.agg(F.sum("stars") / F.sum("ratings")).scalar()
    score = (col("stars") + prior_ratings * global_mean) / (
        col("ratings") + prior_ratings
    )
    ranked_df = movie_stats.select("movie_id", score.alias("score")).orderBy(
        desc("score"), "movie_id"
    )
    top_movies = [
        {"place": rank, **movie.asDict()}
        for rank, movie in enumerate(ranked_df.head(DEFAULT_TOP_K), 1)
    ]
    recommendations = constant_array(
        top_movies, "STRUCT<place INT, movie_id BIGINT, score DOUBLE>"
    )
    requesting_users = (
        read_table(spark, data_dir, "viewer_requests")
        .select("user_id")
        .dropna()
        .distinct()
    )
    return requesting_users.join(user_stats, "user_id", "left_anti").select(
        "user_id", inline(recommendations)
    )
