"""Commands for survey files, classifiers and message streams."""

from argparse import ArgumentTypeError, Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from foldwise import paths
from foldwise.cli.commands import argument, command
from foldwise.learning.tuning import BOOSTING_GRID, FOREST_GRID, TREE_GRID, ParamGrid
from foldwise.operators.splits import TrainTestSplit
from foldwise.plans.health.chain import run_pipeline
from foldwise.plans.health.preparation import (
    OFFLINE_FRACTIONS,
    SplitOutputDirs,
    write_balanced_split,
    prepare_datasets,
)
from foldwise.plans.health.retraining import CANDIDATE, retrain_and_promote
from foldwise.plans.health.training import (
    score_dataset,
    train_save_and_report,
    tune_and_report,
)
from foldwise.schema import TABLES, TARGET
from foldwise.sources.csv_files import DELIMITER, read_numeric_csv
from foldwise.streaming import replay as replaying
from foldwise.streaming.accuracy import AccuracyMonitor
from foldwise.streaming.consumer import START_POSITIONS, Batch, Consumer
from foldwise.streaming.endpoints import Endpoint, Folder, endpoint
from foldwise.streaming.review import Review
from foldwise.streaming.scoring import score_stream

_GRIDS = {"tree": TREE_GRID, "forest": FOREST_GRID, "boosted": BOOSTING_GRID}

_ADDRESS = "a folder or kafka://host:port/topic"
_RAW_ARG = argument(
    "raw", "a CSV file with a header, a folder of them, or an archive of their lines"
)
_OFFLINE_ARG = argument("offline", "the CSV folder of the offline set")
_ONLINE_ARG = argument("online", "the CSV folder of the online set")
_OUTPUT_ARG = argument("output", "the folder to write to")
_MODEL_ARG = argument(
    "model", "the folder of a saved classifier, or a store of versions"
)
_TARGET_ARG = argument("--target", "the yes-or-no column to predict", default=TARGET)
_STRICT_ARG = argument(
    "--strict", "stop at bad input instead of setting it aside", action="store_true"
)
_SOURCE_ARG = argument("source", f"where the messages are: {_ADDRESS}")
_DELIMITER_ARG = argument(
    "--delimiter", "between the fields of CSV files", default=DELIMITER
)
_SEED_ARG = argument("--seed", "of the split", type=int, default=TrainTestSplit.seed)
_SPLIT_ARGS = (
    argument(
        "--train-share", "of the rows", type=float, default=TrainTestSplit.train_share
    ),
    _SEED_ARG,
)
_TREE_ARGS = (
    argument("--max-depth", "of a tree, in place of the standard one", type=int),
    argument("--max-bins", "per feature, in place of the standard number", type=int),
)
_CHECKPOINT_ARG = argument("checkpoint", "the folder that keeps the stream's position")
_CONSUMER_ARGS = (
    _CHECKPOINT_ARG,
    argument(
        "--start",
        "where the first run begins",
        choices=START_POSITIONS,
        default="latest",
    ),
    argument("--follow", "keep running after catching up", action="store_true"),
)


def _parse_class_fraction(text: str) -> tuple[float, float]:
    label, fraction = map(float, text.split("="))
    if not 0 <= fraction <= 1:
        raise ArgumentTypeError("a fraction must lie between 0 and 1")
    return label, fraction


_FRACTIONS_ARG = argument(
    "--fractions",
    "of each class that go offline",
    type=_parse_class_fraction,
    nargs="+",
    metavar="CLASS=SHARE",
)


def _build_split(given: Namespace) -> TrainTestSplit:
    return TrainTestSplit(given.train_share, given.seed)


def _get_tree_params(given: Namespace) -> dict[str, int]:
    overrides = {"max_depth": given.max_depth, "max_bins": given.max_bins}
    return {name: value for name, value in overrides.items() if value is not None}


def _build_review(spark: SparkSession, given: Namespace) -> Review:
    return Review(spark, paths.join(given.checkpoint, "review"))


def _build_endpoint(address: str, given: Namespace) -> Endpoint:
    return endpoint(address, dict(given.option))


def _build_consumer(spark: SparkSession, given: Namespace) -> Consumer:
    source = _build_endpoint(given.source, given)
    return Consumer(spark, source, given.checkpoint, given.start, given.follow)


@command(
    _RAW_ARG,
    _OFFLINE_ARG,
    _ONLINE_ARG,
    _TARGET_ARG,
    _SEED_ARG,
    _FRACTIONS_ARG,
    _DELIMITER_ARG,
)
def prepare(spark: SparkSession, given: Namespace) -> DataFrame:
    """Convert raw responses to numbers, assign record ids, and split into offline and online sets."""
    records_df = prepare_datasets(
        spark,
        given.raw,
        given.offline,
        given.online,
        given.target,
        seed=given.seed,
        fractions=dict(given.fractions or OFFLINE_FRACTIONS),
        delimiter=given.delimiter,
    )
    return records_df.groupBy("side").count()


@command(
    argument("table", "a Parquet table of answers with an id"),
    _OFFLINE_ARG,
    _ONLINE_ARG,
    _TARGET_ARG,
    _SEED_ARG,
    _FRACTIONS_ARG,
    _DELIMITER_ARG,
)
def balance(spark: SparkSession, given: Namespace) -> DataFrame:
    """Split a table into a class-balanced offline set and an online set."""
    df = spark.read.parquet(given.table)
    fractions = given.fractions and dict(given.fractions)
    output_dirs = SplitOutputDirs(given.offline, given.online, given.delimiter)
    split_df = write_balanced_split(
        df, output_dirs, given.target, given.seed, fractions
    )
    return split_df.groupBy("side", "fraction").count()


@command(
    _OFFLINE_ARG,
    argument("model", "the new folder for the model"),
    _OUTPUT_ARG,
    argument("--learner", "the kind of classifier", choices=_GRIDS, default="boosted"),
    *_TREE_ARGS,
    *_SPLIT_ARGS,
    _TARGET_ARG,
    _STRICT_ARG,
    _DELIMITER_ARG,
)
def train(spark: SparkSession, given: Namespace) -> DataFrame:
    """Train a classifier, save it, and report per-class metrics."""
    return train_save_and_report(
        spark,
        given.offline,
        given.model,
        given.output,
        given.target,
        given.strict,
        learner=_GRIDS[given.learner].learner(**_get_tree_params(given)),
        split=_build_split(given),
        delimiter=given.delimiter,
    )


@command(
    _OFFLINE_ARG,
    _RAW_ARG,
    argument("models", "the store of model versions, from which the scorer can load"),
    _OUTPUT_ARG,
    *_TREE_ARGS,
    *_SPLIT_ARGS,
    _TARGET_ARG,
    _STRICT_ARG,
)
def retrain(spark: SparkSession, given: Namespace) -> DataFrame:
    """Train a candidate with a new survey wave, and promote it if it beats the current model."""
    offline_df = read_numeric_csv(spark, given.offline)
    settings = replace(CANDIDATE, **_get_tree_params(given))
    return retrain_and_promote(
        offline_df,
        given.raw,
        given.models,
        settings,
        _build_split(given),
        given.output,
        given.target,
        given.strict,
    )


@command(
    _OFFLINE_ARG,
    _OUTPUT_ARG,
    argument("--learner", "the kind of classifier", choices=_GRIDS, default="tree"),
    argument("--model", "a new folder in which to save the winner"),
    argument(
        "--concurrent-fits",
        "fits at a time",
        type=int,
        default=ParamGrid.concurrent_fits,
    ),
    *_SPLIT_ARGS,
    _TARGET_ARG,
    _STRICT_ARG,
    _DELIMITER_ARG,
)
def tune(spark: SparkSession, given: Namespace) -> DataFrame:
    """Tune a classifier's hyperparameters by cross-validation, refit, and report its metrics."""
    grid = replace(_GRIDS[given.learner], concurrent_fits=given.concurrent_fits)
    return tune_and_report(
        spark,
        given.offline,
        grid,
        given.output,
        given.target,
        given.strict,
        given.model,
        split=_build_split(given),
        delimiter=given.delimiter,
    )


@command(
    _MODEL_ARG,
    _ONLINE_ARG,
    argument("--quarantine", "where incomplete rows go, instead of stopping"),
    _DELIMITER_ARG,
)
def predict(spark: SparkSession, given: Namespace) -> DataFrame:
    """Score a prepared dataset in batch with a saved classifier."""
    return score_dataset(
        spark, given.model, given.online, given.quarantine, given.delimiter
    )


@command(
    _ONLINE_ARG,
    argument("sink", f"where the messages go: {_ADDRESS}"),
    _TARGET_ARG,
    _DELIMITER_ARG,
)
def replay(spark: SparkSession, given: Namespace) -> None:
    """Publish each row of a dataset as a JSON message, excluding the target column."""
    sink = _build_endpoint(given.sink, given)
    replaying.replay(spark, given.online, sink, given.target, given.delimiter)


@command(
    _MODEL_ARG,
    _SOURCE_ARG,
    argument("sink", f"where the predictions go: {_ADDRESS}"),
    argument("quarantine", f"where invalid messages go: {_ADDRESS}"),
    *_CONSUMER_ARGS,
    _STRICT_ARG,
)
def score(spark: SparkSession, given: Namespace) -> None:
    """Score a stream of messages with a saved classifier and publish the predictions."""
    sink = _build_endpoint(given.sink, given)
    quarantine = _build_endpoint(given.quarantine, given)
    review_queue = _build_review(spark, given) if given.strict else None
    score_stream(
        _build_consumer(spark, given), given.model, sink, quarantine, review_queue
    )


@command(
    _CHECKPOINT_ARG,
    argument(
        "--clear", "messages that may pass from now on", nargs="+", metavar="SHARD:ID"
    ),
    argument(
        "--clear-all", "let all messages pass that are held now", action="store_true"
    ),
)
def review(spark: SparkSession, given: Namespace) -> DataFrame:
    """Clear invalid messages that block a strict-mode stream, and list those still pending."""
    review_queue = _build_review(spark, given)
    if given.clear:
        review_queue.clear(given.clear)
    if given.clear_all:
        review_queue.clear_pending()
    payload_expr = "string(payload) AS payload"
    return review_queue.pending().selectExpr(
        "address", "reason", "bad_fields", payload_expr
    )


@command(
    argument("predictions", f"where the scorer publishes: {_ADDRESS}"),
    argument("answers", "the folder in which the true answers arrive"),
    _OUTPUT_ARG,
    _CHECKPOINT_ARG,
    argument("--follow", "keep running after catching up", action="store_true"),
)
def accuracy(spark: SparkSession, given: Namespace) -> DataFrame:
    """Track model accuracy by joining published predictions to delayed ground-truth labels."""
    monitor = AccuracyMonitor(spark, given.output)
    label_source = Folder(given.answers, TABLES["survey_followups"])
    monitor.run(
        _build_endpoint(given.predictions, given),
        label_source,
        given.checkpoint,
        given.follow,
    )
    return monitor.current()


@command(_SOURCE_ARG, *_CONSUMER_ARGS)
def watch(spark: SparkSession, given: Namespace) -> None:
    """Show the first messages of each micro-batch, e.g. to inspect published predictions."""

    def decode_payload(messages_df: DataFrame) -> DataFrame:
        return messages_df.selectExpr(
            "topic_shard", "message_id", "string(payload) AS payload"
        )

    def show_batch(batch: Batch) -> None:
        batch.rows.show(given.rows, truncate=False)

    _build_consumer(spark, given).run(decode_payload, show_batch)


@command(_RAW_ARG, _OUTPUT_ARG, _TARGET_ARG)
def chain(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run prepare, train, replay and score in sequence."""
    return run_pipeline(spark, given.raw, given.output, given.target)


COMMANDS = (
    prepare,
    balance,
    train,
    tune,
    retrain,
    predict,
    replay,
    score,
    review,
    accuracy,
    watch,
    chain,
)
