"""End-to-end classification pipeline, from raw files to predictions for online respondents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise import paths
from foldwise.functions.columns import quoted
from foldwise.learning.classifiers import boosted_trees
from foldwise.plans.health.preparation import prepare_datasets
from foldwise.plans.health.training import Experiment
from foldwise.schema import ANSWERS, TARGET
from foldwise.sources.tables import table_path
from foldwise.streaming.consumer import Consumer
from foldwise.streaming.endpoints import Folder
from foldwise.streaming.replay import replay
from foldwise.streaming.scoring import PREDICTIONS, score_stream
from foldwise.workspace import create_scratch_dir


def run_pipeline(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    target: str = TARGET,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Prepare the data, train on the offline set, then replay and score the online set as a stream.

    Each stage reads the previous stage's output from ``output_dir``, as it does when run separately.
    Returns every record with its split (``side``) and, if online and complete, its ``prediction``.
    """

    def stage_path(name: str) -> str:
        return paths.join(output_dir, name)

    records = prepare_datasets(
        spark, input_path, stage_path("offline"), stage_path("online"), target, columns
    )

    experiment = Experiment.from_csv(
        spark, stage_path("offline"), target, stage_path("unusable_rows")
    )
    experiment.fit_all(boosted_trees()).save(spark, stage_path("model"))

    topic = Folder(stage_path("messages"))
    prediction_sink = Folder(stage_path("predictions"), PREDICTIONS)
    replay(spark, stage_path("online"), topic, target)
    consumer = Consumer(spark, topic, stage_path("checkpoint"), start="earliest")
    score_stream(
        consumer,
        stage_path("model"),
        prediction_sink,
        Folder(stage_path("invalid_messages")),
    )

    predictions = prediction_sink.read(spark).select("id", "prediction")
    return records.select("id", quoted(target), "side").join(predictions, "id", "left")


def run_delivery_pipeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on the delivered ``survey_lines`` data; see :func:`run_pipeline`."""
    input_path = table_path(data_dir, "survey_lines")
    return run_pipeline(
        spark, input_path, output_dir or create_scratch_dir(spark), columns=ANSWERS
    )
