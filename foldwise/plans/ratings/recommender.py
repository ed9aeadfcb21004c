"""Jobs to train, evaluate and serve the matrix factorization model."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    zeroifnull,
)

from foldwise import paths
from foldwise.learning.factors import (
    FactorModel,
    FactorSettings,
    RatingMatrix,
    fit_users,
    count_ratings_by_entity,
    filter_complete_ratings,
)
from foldwise.learning.recommendations import recommend, find_similar_movies
from foldwise.operators.errors import error_sums, prediction_error, rmse, rmse_from_sums
from foldwise.operators.joins import LookupTable, can_broadcast, force_shuffle_join
from foldwise.operators.ranking import report_rank
from foldwise.operators.splits import (
    exclude_by_key,
    first_user_rows,
    latest_user_rows,
    assign_random_split,
)
from foldwise.parallel import map_concurrently, run_concurrently
from foldwise.plans.ratings.splits import (
    FOLD_NUMBERS,
    HELD_OUT_PER_USER,
    usable_ratings_with_fold,
)
from foldwise.sources.ratings import read_ratings
from foldwise.sources.run_log import DEFAULT_EXPERIMENT, Run, RunLog
from foldwise.sources.tables import create_literal_df, read_table, table_path
from foldwise.workspace import (
    ScratchTable,
    release_unused_shuffles,
    materialize,
    output_path,
    create_scratch_dir,
    write_table,
)

TUNING_ITERATIONS = (5, 21)
TUNING_REGULARIZATIONS = (0.01, 0.1, 1.0)
# The baseline model with two different seeds, plus a low-rank variant.
COMPARED_RUNS = (
    ("baseline", FactorSettings()),
    ("compact", FactorSettings(rank=2)),
    ("baseline", FactorSettings(seed=1)),
)

_ENTITY_KEYS = ["kind", "entity_id"]
_RATING_COLUMNS = ("seq_no", "user_id", "movie_id", "rating")
_RUN_SCHEMA = "iterations INT, regularization DOUBLE, scored_rows BIGINT, rmse DOUBLE"


def _read_stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_complete_ratings(read_table(spark, data_dir, "ratings")).drop(
        "unix_time"
    )


def create_users_df(spark: SparkSession, users: Sequence[int]) -> DataFrame:
    """Create a DataFrame with a ``user_id`` column from a short list of user IDs."""
    return create_literal_df(spark, zip(users), "user_id BIGINT")


def evaluate_rmse(model: FactorModel, ratings: DataFrame) -> tuple[int, float | None]:
    """Return the number of ``ratings`` the model can score and its RMSE on those rows."""
    rmse_expr = rmse(prediction_error("prediction"))
    return tuple(model.predict(ratings).agg(count("*"), rmse_expr).first())


def fit_and_test(
    ratings: DataFrame, settings: FactorSettings, run: Run
) -> tuple[FactorModel, int, float | None]:
    """Train and evaluate on a random 80/20 split of complete ratings, then finish the ``run``.

    Returns the model, the total rating count and the test RMSE.
    """
    is_training = assign_random_split("seq_no", seed=settings.seed) == "train"
    matrix = RatingMatrix(ratings.filter(is_training), settings.rank)
    held_out = ratings.filter(~is_training)
    model = matrix.fit(settings)
    test_rows = held_out.count()
    scored_rows, test_rmse = evaluate_rmse(model, held_out)
    run.finish(matrix.size + test_rows, test_rows, scored_rows, test_rmse)
    return model, matrix.size + test_rows, test_rmse


def train_and_recommend(
    spark: SparkSession,
    input_path: str,
    users: Sequence[int],
    output_dir: str,
    settings: FactorSettings = FactorSettings(),
    stop_on_bad_line: bool = False,
    run_log: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    run_name: str = "train_and_recommend",
) -> DataFrame:
    """Train on 80% of the ratings in ``input_path``, test on the rest, and recommend five movies.

    Saves the ``model`` and a ``quarantine`` of bad lines in ``output_dir``, and logs the run.
    Each output row includes ``ratings_read`` and the test ``rmse``. Cold-start ``users`` (those
    with no training ratings) get no recommendations.
    """
    model_dir = paths.join(output_dir, "model")
    paths.require_absent(spark, model_dir)
    quarantine_path = None if stop_on_bad_line else paths.join(output_dir, "quarantine")
    ratings = filter_complete_ratings(read_ratings(spark, input_path, quarantine_path))
    run = RunLog(spark, run_log).start(experiment, run_name, settings)
    model, rating_count, test_rmse = fit_and_test(ratings, settings, run)
    return recommend(
        model.save(model_dir), users=create_users_df(spark, users)
    ).withColumns(
        {
            "ratings_read": lit(rating_count).cast("long"),
            "rmse": lit(test_rmse).cast("double"),
        }
    )


def experiment_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log three training runs across two experiments to ``runs`` and return the run log."""
    log = RunLog(spark, output_path(spark, output_dir, "runs"))
    ratings = _read_stored_ratings(spark, data_dir)
    jobs = []
    for experiment, settings in COMPARED_RUNS:
        run = log.start(
            experiment, f"rank {settings.rank}, seed {settings.seed}", settings
        )
        jobs.append(partial(fit_and_test, ratings, settings, run))
    run_concurrently(spark, *jobs)
    return log.read().select(
        "experiment_name",
        "experiment_id",
        "run_no",
        "factor_rank",
        "seed",
        "iterations",
        "regularization",
        "usable_rows",
        "test_rows",
        "rmse",
    )


def _union_factors(model: FactorModel) -> DataFrame:
    users = model.users.select(lit("user"), "*")
    movies = model.movies.select(lit("movie"), "*")
    return users.union(movies).toDF("kind", "entity_id", "factors")


def fit_and_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all stored ratings, save the ``model``, and return its user and movie factors."""
    ratings = _read_stored_ratings(spark, data_dir)
    fitted = RatingMatrix(ratings).fit(store_users=False)
    model = fitted.save(output_path(spark, output_dir, "model"))
    return count_ratings_by_entity(ratings).join(_union_factors(model), _ENTITY_KEYS)


def _fit_active_users(
    prior_ratings: DataFrame,
    new_ratings: DataFrame,
    active_users: DataFrame,
    model: FactorModel,
    regularization: float,
) -> DataFrame:
    """Fit factors for ``active_users`` from their ``prior_ratings`` and ``new_ratings``.

    If ``active_users`` is too large to broadcast, filtering first would shuffle the full history on
    each pass of the fit. In that case, solve for all users in one shuffle and filter afterwards.
    """
    filter_active = partial(LookupTable(active_users, "user_id").join, how="left_semi")
    if can_broadcast(active_users):
        return fit_users(
            filter_active(prior_ratings).unionByName(new_ratings), model, regularization
        )
    return filter_active(
        fit_users(prior_ratings.unionByName(new_ratings), model, regularization)
    )


def refresh_users(
    history: DataFrame,
    model_dir: str,
    delivery_path: str,
    output_dir: str,
    regularization: float = FactorSettings.regularization,
) -> DataFrame:
    """Refit the factors of new and existing users with a delivered rating for a movie in the model.

    These users are fitted on all their ratings in ``history`` and the delivery. All other factors
    and the saved model are unchanged: the refreshed ``model`` and a ``quarantine`` of bad lines are
    written to ``output_dir``. Returns every user and movie with a ``refreshed`` flag.
    """
    spark = history.sparkSession
    refreshed_dir = paths.join(output_dir, "model")
    base_model = FactorModel.load(spark, model_dir)
    if paths.is_same_path(spark, model_dir, refreshed_dir):
        raise FileExistsError(
            f"{refreshed_dir} is the saved model, which stays as it is"
        )
    delivered = read_ratings(spark, delivery_path, paths.join(output_dir, "quarantine"))
    known_movies = LookupTable(base_model.movies.select("movie_id"), "movie_id")
    prior_ratings, new_ratings = (
        known_movies.join(filter_complete_ratings(df), "left_semi").select(
            *_RATING_COLUMNS
        )
        for df in (history, delivered)
    )
    new_ratings = materialize(new_ratings)
    active_users = materialize(new_ratings.select("user_id").distinct())
    unchanged = base_model.users.join(
        force_shuffle_join(active_users), "user_id", "left_anti"
    )
    users = unchanged.union(
        _fit_active_users(
            prior_ratings, new_ratings, active_users, base_model, regularization
        )
    )
    model = FactorModel(users, base_model.movies).save(refreshed_dir, replace=True)

    new_counts = new_ratings.groupBy(
        lit("user").alias("kind"), col("user_id").alias("entity_id")
    ).count()
    counts = count_ratings_by_entity(prior_ratings).join(
        new_counts, _ENTITY_KEYS, "full"
    )
    factors_with_counts = _union_factors(model).join(counts, _ENTITY_KEYS, "left")
    rating_count = (zeroifnull("rating_count") + zeroifnull("count")).alias(
        "rating_count"
    )
    is_refreshed = col("count").isNotNull().alias("refreshed")
    return factors_with_counts.select(
        *_ENTITY_KEYS, is_refreshed, rating_count, "factors"
    )


def refresh_from_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh ``base_model`` from the delivery, first training it on stored ratings if missing."""
    output_dir = output_dir or create_scratch_dir(spark)
    history = _read_stored_ratings(spark, data_dir)
    model_dir = paths.join(output_dir, "base_model")
    if not paths.exists(spark, model_dir):
        RatingMatrix(history).fit(store_users=False).save(model_dir)
    return refresh_users(
        history, model_dir, table_path(data_dir, "rating_lines"), output_dir
    )


def movie_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's five nearest neighbors by cosine similarity of their factors."""
    ratings = _read_stored_ratings(spark, data_dir)
    model = RatingMatrix(ratings).fit(store_users=False)
    counts = ratings.groupBy("movie_id").agg(count("*").alias("rating_count"))
    with_neighbors = counts.join(model.movies, "movie_id").join(
        find_similar_movies(model), "movie_id", "left"
    )
    return with_neighbors.withColumn("neighbors", coalesce("neighbors", array()))


@contextmanager
def _materialize_training_set(
    ratings: DataFrame, held_out: DataFrame
) -> Iterator[DataFrame]:
    """Yield the ratings not in ``held_out``, materialized for the duration of the ``with`` block.

    Selecting the holdout, excluding it and packing the rating matrix each shuffle all ratings.
    Shuffle files are released between steps to limit peak disk usage.
    """
    spark = ratings.sparkSession
    release_unused_shuffles(spark)
    with ScratchTable(exclude_by_key(ratings, held_out, "seq_no")) as training_set:
        release_unused_shuffles(spark)
        yield training_set
    release_unused_shuffles(spark)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out and predict each user's first ten ratings, dropping cold-start rows."""
    ratings = _read_stored_ratings(spark, data_dir)
    first_ratings = first_user_rows(ratings, "user_id", "seq_no", HELD_OUT_PER_USER)
    held_out = materialize(first_ratings.drop("user_row"))
    with _materialize_training_set(ratings, held_out) as training_set:
        matrix = RatingMatrix(training_set)
    return matrix.fit().predict(held_out)


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE on each user's ten latest ratings, grouped by the user's training rating count.

    Users are bucketed by powers of two, from ``least_ratings`` up to twice that. The report shows
    how many ratings a user needs before predictions become reliable.
    """
    ratings = filter_complete_ratings(read_table(spark, data_dir, "ratings"))
    latest_ratings = latest_user_rows(
        ratings, "user_id", "unix_time", "seq_no", HELD_OUT_PER_USER
    )
    held_out = materialize(latest_ratings.drop("unix_time", "recency"))
    bucket_expr = expr("shiftleft(1L, length(bin(count(*))) - 1) AS least_ratings")
    with _materialize_training_set(ratings.drop("unix_time"), held_out) as training_set:
        user_buckets = materialize(training_set.groupBy("user_id").agg(bucket_expr))
        matrix = RatingMatrix(training_set)
    predictions = matrix.fit().predict(held_out)
    user_error_sums = error_sums(
        predictions, prediction_error("prediction"), ["user_id"]
    )
    return rmse_from_sums(
        user_error_sums.join(user_buckets, "user_id"), ["least_ratings"]
    )


def five_fold_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the per-fold and mean RMSE."""
    ratings = usable_ratings_with_fold(read_table(spark, data_dir, "ratings"))
    fold_sizes = dict(ratings.groupBy("fold").count().collect())
    train_matrices = dict(
        zip(FOLD_NUMBERS, RatingMatrix.without_each_fold(ratings, FOLD_NUMBERS))
    )

    def evaluate_fold(fold: int) -> tuple:
        held_out = ratings.filter(col("fold") == fold)
        model = train_matrices[fold].fit()
        scored_rows, test_rmse = evaluate_rmse(model, held_out)
        return fold, scored_rows, fold_sizes.get(fold, 0) - scored_rows, test_rmse

    return create_literal_df(
        spark,
        map_concurrently(spark, evaluate_fold, FOLD_NUMBERS),
        "fold INT, scored_rows BIGINT, dropped_rows BIGINT, rmse DOUBLE",
    ).withColumn("mean_rmse", avg("rmse").over(Window.partitionBy()))


def tune_runs(
    spark: SparkSession, data_dir: str, run_log: str | None = None
) -> DataFrame:
    """Grid search iterations and regularization against fold 1; log each run and flag the best."""
    ratings = usable_ratings_with_fold(read_table(spark, data_dir, "ratings"))
    held_out = ratings.filter(col("fold") == 1)
    matrix = RatingMatrix(ratings.filter(col("fold") != 1))
    log = RunLog(spark, run_log)
    test_rows = held_out.count()

    def run_trial(params: tuple[int, float]) -> tuple:
        run = log.start("tuning", "tune_runs", FactorSettings(*params))
        metrics = evaluate_rmse(matrix.fit(FactorSettings(*params)), held_out)
        run.finish(matrix.size + test_rows, test_rows, *metrics)
        return *params, *metrics

    param_grid = product(TUNING_ITERATIONS, TUNING_REGULARIZATIONS)
    runs = create_literal_df(
        spark, map_concurrently(spark, run_trial, param_grid), _RUN_SCHEMA
    )
    rmse_rank = report_rank(asc_nulls_last("rmse"), "iterations", "regularization")
    return runs.withColumn("is_best", (rmse_rank == 1) & col("rmse").isNotNull())


def recommend_requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings and recommend five movies to each distinct known user with a request."""
    model = RatingMatrix(_read_stored_ratings(spark, data_dir)).fit(store_users=False)
    return recommend(model, users=read_table(spark, data_dir, "viewer_requests"))


def recommend_unrated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return ``recommendations``: each user's top five unrated movies."""
    ratings = _read_stored_ratings(spark, data_dir)
    recommendations = recommend(RatingMatrix(ratings).fit(), exclude=ratings)
    return write_table(
        recommendations, output_path(spark, output_dir, "recommendations")
    )
