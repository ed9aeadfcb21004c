"""Commands for rating files and the recommender."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, struct

from foldwise.cli.commands import argument, command
from foldwise.learning import recommendations
from foldwise.learning.factors import (
    FactorModel,
    FactorSettings,
    filter_complete_ratings,
)
from foldwise.operators.ranking import collect_ranked_lists
from foldwise.operators.splits import FOLDS, Holdout
from foldwise.plans.ratings.ingest import load_valid_files, merge_ratings
from foldwise.plans.ratings.recommender import (
    refresh_users,
    train_and_recommend,
    create_users_df,
)
from foldwise.plans.ratings.release import write_release
from foldwise.plans.ratings.splits import write_folds, write_holdouts
from foldwise.sources.lines import read_lines
from foldwise.sources.ratings import FILE_ORDER, read_ratings, write_rating_files
from foldwise.sources.run_log import DEFAULT_EXPERIMENT, RunLog
from foldwise.streaming.consumer import Consumer
from foldwise.streaming.endpoints import Folder, TextFolder
from foldwise.streaming.monitoring import predict_delivered_ratings

_RATINGS_ARG = argument(
    "ratings", "a tab-separated rating file, a folder of them, or a Parquet table"
)
_DELIVERY_ARG = argument(
    "delivery", "a rating file, a folder of them, or an archive of their lines"
)
_OUTPUT_ARG = argument("output", "the folder to write to")
_MODEL_ARG = argument("model", "the folder of a saved factor model")
_QUARANTINE_ARG = argument(
    "--quarantine", "a table to replace with the bad lines, instead of stopping"
)
_RUN_LOG_ARG = argument(
    "--run-log", "the folder in which runs are recorded", default="runs"
)


@command(
    _DELIVERY_ARG, argument("table", "the new table for the ratings of accepted files")
)
def load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Load only fully valid rating files, and report each rejected file's first malformed line."""
    return load_valid_files(read_lines(spark, given.delivery), given.table)


@command(_RATINGS_ARG, _DELIVERY_ARG, _OUTPUT_ARG)
def merge(spark: SparkSession, given: Namespace) -> DataFrame:
    """Upsert incoming ratings into the stored ratings, keeping the latest per user and movie."""
    history_df = read_ratings(spark, given.ratings)
    merged_df = merge_ratings(
        history_df, read_lines(spark, given.delivery), given.output
    )
    return merged_df.groupBy("origin").count()


@command(_RATINGS_ARG, _OUTPUT_ARG, _QUARANTINE_ARG)
def export(spark: SparkSession, given: Namespace) -> None:
    """Write ratings as text files sorted by user and movie."""
    ratings_df = read_ratings(spark, given.ratings, given.quarantine)
    write_rating_files(ratings_df.orderBy(*FILE_ORDER), given.output)


@command(
    _RATINGS_ARG,
    _OUTPUT_ARG,
    _QUARANTINE_ARG,
    argument("--folds", "how many", type=int, default=FOLDS),
)
def folds(spark: SparkSession, given: Namespace) -> DataFrame:
    """Split the ratings into contiguous folds and write a test and a base (training) set for each."""
    ratings_df = read_ratings(spark, given.ratings, given.quarantine)
    return (
        write_folds(ratings_df, given.output, given.folds)
        .groupBy("fold")
        .count()
        .orderBy("fold")
    )


@command(
    _RATINGS_ARG,
    _OUTPUT_ARG,
    argument("name", "the sets are called NAME.test and NAME.base"),
    argument("start", "the first of a user's ratings to hold out, from 1", type=int),
    argument("stop", "the last of a user's ratings to hold out", type=int),
    argument("--max-test", "a limit on the size of the test set", type=int, default=0),
    _QUARANTINE_ARG,
)
def holdout(spark: SparkSession, given: Namespace) -> DataFrame:
    """Hold out a range of each user's ratings and write the test and base (training) sets."""
    ratings_df = read_ratings(spark, given.ratings, given.quarantine)
    holdout_spec = Holdout(given.name, given.start, given.stop, given.max_test)
    split_df = write_holdouts(ratings_df, given.output, [holdout_spec])
    return split_df.toDF(*split_df.columns[:-1], "side").groupBy("side").count()


@command(
    _RATINGS_ARG,
    _OUTPUT_ARG,
    argument(
        "--users", "the users to recommend to", type=int, nargs="+", required=True
    ),
    argument(
        "--iterations", "of the solver", type=int, default=FactorSettings.iterations
    ),
    argument(
        "--regularization",
        "per rating",
        type=float,
        default=FactorSettings.regularization,
    ),
    argument("--rank", "the length of a factor", type=int, default=FactorSettings.rank),
    argument(
        "--strict",
        "stop at a bad line instead of setting it aside",
        action="store_true",
    ),
    argument(
        "--seed",
        "of the split and the first factors",
        type=int,
        default=FactorSettings.seed,
    ),
    argument(
        "--experiment", "under which the run is recorded", default=DEFAULT_EXPERIMENT
    ),
    argument("--run-name", "to know the run by", default="train_and_recommend"),
    _RUN_LOG_ARG,
)
def train_recommender(spark: SparkSession, given: Namespace) -> DataFrame:
    """Train, save and evaluate a factor model, and recommend five movies per requested user."""
    settings = FactorSettings(
        given.iterations, given.regularization, given.rank, given.seed
    )
    return train_and_recommend(
        spark,
        given.ratings,
        given.users,
        given.output,
        settings,
        given.strict,
        given.run_log,
        given.experiment,
        given.run_name,
    )


@command(
    _MODEL_ARG,
    _RATINGS_ARG,
    _DELIVERY_ARG,
    _OUTPUT_ARG,
    argument(
        "--regularization",
        "per rating",
        type=float,
        default=FactorSettings.regularization,
    ),
)
def refresh(spark: SparkSession, given: Namespace) -> DataFrame:
    """Update a saved model with incoming ratings and new users, keeping its movie factors fixed."""
    history_df = read_ratings(spark, given.ratings)
    report_df = refresh_users(
        history_df, given.model, given.delivery, given.output, given.regularization
    )
    return report_df.groupBy("kind", "refreshed").count()


@command(
    _MODEL_ARG,
    argument("--count", "per movie", type=int, default=recommendations.DEFAULT_TOP_K),
)
def similar(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the most similar movies for each movie in a saved factor model."""
    return recommendations.find_similar_movies(
        FactorModel.load(spark, given.model), given.count
    )


@command(
    _RATINGS_ARG,
    *(
        argument(name, f"the Parquet table of {name}")
        for name in ("viewers", "movies", "genres")
    ),
    argument("release", "the new folder for the data set"),
    argument("--seed", "of the order of the ratings", type=int, default=0),
    _QUARANTINE_ARG,
)
def release(spark: SparkSession, given: Namespace) -> None:
    """Write a self-contained dataset of text files with consecutive ids."""
    dimension_dfs = map(spark.read.parquet, (given.viewers, given.movies, given.genres))
    ratings_df = read_ratings(spark, given.ratings, given.quarantine)
    write_release(ratings_df, *dimension_dfs, given.release, given.seed)


@command(_RUN_LOG_ARG)
def runs(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the logged training runs with their parameters, lowest RMSE first."""
    return (
        RunLog(spark, given.run_log)
        .read()
        .orderBy(asc_nulls_last("rmse"), "started_at")
    )


@command(
    _MODEL_ARG,
    argument(
        "--users", "the users to recommend to; by default all", type=int, nargs="+"
    ),
    argument(
        "--count", "movies per user", type=int, default=recommendations.DEFAULT_TOP_K
    ),
    argument(
        "--exclude", "ratings whose pairs must not be recommended", metavar="RATINGS"
    ),
    argument(
        "--nested", "give one list per user, not one row per movie", action="store_true"
    ),
    _QUARANTINE_ARG,
)
def recommend(spark: SparkSession, given: Namespace) -> DataFrame:
    """Recommend movies with a saved factor model."""
    users_df = create_users_df(spark, given.users) if given.users else None
    excluded_df = None
    if given.exclude:
        excluded_df = filter_complete_ratings(
            read_ratings(spark, given.exclude, given.quarantine)
        )
    model = FactorModel.load(spark, given.model)
    top_k_df = recommendations.recommend(model, given.count, users_df, excluded_df)
    if given.nested:
        return collect_ranked_lists(
            top_k_df, ["user_id"], struct("movie_id", "score"), "recommendations"
        )
    return top_k_df


@command(
    _MODEL_ARG,
    argument("delivery", "the folder in which rating files arrive"),
    argument("sink", "the folder for the predictions"),
    argument("quarantine", "the folder for bad lines"),
    argument("checkpoint", "the folder that keeps the stream's position"),
    argument("--follow", "keep running after catching up", action="store_true"),
)
def predict_ratings(spark: SparkSession, given: Namespace) -> None:
    """Score a stream of incoming ratings to monitor the model's error on new data."""
    source = TextFolder(given.delivery, dict(given.option))
    consumer = Consumer(spark, source, given.checkpoint, "earliest", given.follow)
    predict_delivered_ratings(
        consumer, given.model, Folder(given.sink), Folder(given.quarantine)
    )


COMMANDS = (
    load,
    merge,
    export,
    release,
    folds,
    holdout,
    train_recommender,
    refresh,
    runs,
    recommend,
    similar,
    predict_ratings,
)
