"""Evaluate logged rating predictions and serve recommendations from them."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    floor,
    lit,
    nullif,
    posexplode,
    struct,
    translate,
    trim,
)

from foldwise.functions.numbers import is_finite, ratio_or_zero
from foldwise.learning.recommendations import DEFAULT_TOP_K
from foldwise.operators.errors import error_sums, prediction_error, rmse, rmse_from_sums
from foldwise.operators.joins import LookupTable
from foldwise.operators.ranking import top_n_per_group, collect_ranked_lists
from foldwise.operators.sketches import estimate_quantiles
from foldwise.sources.tables import read_table

MIN_RELEVANT_RATING = 4
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_RECOMMENDATION_KEYS = ("model_name", "user_id")


def _read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_forecasts")


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE and count the rated pairs it could not score."""
    error = prediction_error("forecast")
    return (
        _read_forecasts(spark, data_dir)
        .groupBy("model_name")
        .agg(
            count(error).alias("scored_rows"),
            (count("rating") - count(error)).alias("dropped_rows"),
            rmse(error).alias("rmse"),
        )
    )


def rmse_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE per model and genre. A movie has full weight in each of its genres.

    Errors are pre-aggregated per movie to avoid join skew from popular movies.
    """
    movie_genres = (
        read_table(spark, data_dir, "movies")
        .select("movie_id", posexplode("genre_flags").alias("flag_index", "flag"))
        .filter(col("flag") == 1)
        .join(read_table(spark, data_dir, "genres"), "flag_index")
    )
    error = prediction_error("forecast")
    movie_errors = error_sums(
        _read_forecasts(spark, data_dir), error, ["model_name", "movie_id"]
    )
    return rmse_from_sums(
        movie_errors.join(movie_genres, "movie_id"), ["model_name", "genre_name"]
    )


def _normalize_text(text: str) -> Column:
    return nullif(translate(trim(text), ascii_uppercase, ascii_lowercase), lit(""))


def rmse_by_viewer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's RMSE by gender, occupation and age decade ('unknown' if missing).

    Errors are pre-aggregated per user to avoid join skew from very active users.
    """
    demographics = read_table(spark, data_dir, "viewers").select(
        "user_id",
        _normalize_text("gender").alias("gender"),
        _normalize_text("occupation").alias("occupation"),
        (floor(col("age") / 10) * 10).cast("string").alias("age"),
    )
    errors_df = (
        error_sums(
            _read_forecasts(spark, data_dir),
            prediction_error("forecast"),
            _RECOMMENDATION_KEYS,
        )
        .join(demographics, "user_id", "left")
        .drop("user_id")
        .unpivot(
            ["model_name", "scored_rows", "squared_error"], None, "trait", "group_name"
        )
        .fillna({"group_name": "unknown"})
    )
    return rmse_from_sums(errors_df, ["model_name", "trait", "group_name"])


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error for each model."""
    errors_df = (
        _read_forecasts(spark, data_dir)
        .select("model_name", F.abs(prediction_error("forecast")).alias("error"))
        .filter(col("error").isNotNull())
    )
    quantiles_df = estimate_quantiles(
        errors_df, "error", ["model_name"], ERROR_QUANTILES
    )
    return quantiles_df.withColumnRenamed("row_count", "scored_rows")


def _deduplicate_candidates(forecasts: DataFrame) -> DataFrame:
    """Return one row per model, user and movie, keeping the highest finite prediction."""
    return (
        forecasts.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")
        .filter(is_finite("forecast"))
        .groupBy(*_RECOMMENDATION_KEYS, "movie_id")
        .agg(F.max("forecast").alias("forecast"), F.max("rating").alias("rating"))
    )


def _top_candidates(candidates: DataFrame) -> DataFrame:
    return top_n_per_group(
        candidates, _RECOMMENDATION_KEYS, [desc("forecast"), "movie_id"], DEFAULT_TOP_K
    )


def top_five_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five movies per model and user, breaking ties by lowest movie id."""
    top_k_df = _top_candidates(
        _deduplicate_candidates(_read_forecasts(spark, data_dir))
    )
    return top_k_df.select(*_RECOMMENDATION_KEYS, "place", "movie_id", "forecast")


def requested_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top five movies as an array for each user in ``viewer_requests``."""
    requesting_users = (
        read_table(spark, data_dir, "viewer_requests").select("user_id").distinct()
    )
    forecasts = LookupTable(requesting_users, "user_id").join(
        _read_forecasts(spark, data_dir), "left_semi"
    )
    recommendation = struct("movie_id", col("forecast").alias("rating"))
    return collect_ranked_lists(
        _top_candidates(_deduplicate_candidates(forecasts)),
        _RECOMMENDATION_KEYS,
        recommendation,
        "recommendations",
    )


def hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@5 and recall@5 over rated movies; ratings of 4 or higher are relevant."""
    candidates = _deduplicate_candidates(
        _read_forecasts(spark, data_dir).filter(col("rating").isNotNull())
    )
    is_relevant = col("rating") >= MIN_RELEVANT_RATING
    relevant_counts = candidates.groupBy("model_name").agg(
        count_if(is_relevant).alias("liked")
    )
    top_k_counts = (
        _top_candidates(candidates)
        .groupBy("model_name")
        .agg(
            count_if(col("place") == 1).alias("user_count"),
            count("*").alias("listed"),
            count_if(is_relevant).alias("hits"),
        )
    )
    return top_k_counts.join(relevant_counts, "model_name").select(
        "model_name",
        "user_count",
        "listed",
        "liked",
        "hits",
        (col("hits") / col("listed")).alias("precision"),
        ratio_or_zero(col("hits"), col("liked")).alias("recall"),
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalog coverage and concentration of each model's top-five recommendations.

    ``top_movie_share`` is the fraction of lists that contain the most frequently recommended movie.
    """
    candidates = _deduplicate_candidates(_read_forecasts(spark, data_dir))
    movie_keys = ["model_name", "movie_id"]
    recommendation_counts = (
        _top_candidates(candidates)
        .groupBy(movie_keys)
        .agg(count("*").alias("lists"), count_if(col("place") == 1).alias("lists_led"))
    )
    return (
        candidates.select(movie_keys)
        .distinct()
        .join(recommendation_counts, movie_keys, "left")
        .groupBy("model_name")
        .agg(
            F.sum("lists_led").alias("user_count"),
            count("*").alias("scored_movies"),
            count("lists").alias("listed_movies"),
            (count("lists") / count("*")).alias("coverage"),
            (F.max("lists") / F.sum("lists_led")).alias("top_movie_share"),
        )
    )
