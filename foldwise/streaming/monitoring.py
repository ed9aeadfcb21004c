"""Streaming jobs that monitor models on incoming labeled data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from foldwise import paths
from foldwise.learning.factors import FactorModel
from foldwise.operators.confusion import confusion_counts
from foldwise.parallel import run_concurrently
from foldwise.sources.lines import numbered_lines
from foldwise.sources.ratings import (
    select_bad_lines,
    select_valid_ratings,
    parse_and_shrink,
)
from foldwise.streaming.consumer import Batch, Consumer
from foldwise.streaming.endpoints import Folder
from foldwise.workspace import cached, replace_table

RATING_PREDICTIONS_SCHEMA = (
    "line_id BIGINT, user_id BIGINT, movie_id BIGINT, rating INT, prediction FLOAT"
)


def predict_delivered_ratings(
    consumer: Consumer, model_dir: str, sink: Folder, quarantine: Folder
) -> None:
    """Add a saved factor model's prediction to each incoming rating that it can score.

    Lines from raw text files get a ``line_id`` that is unique within their micro-batch.
    """
    model = FactorModel.load(consumer.spark, model_dir)

    def process_batch(batch: Batch) -> None:
        if "line_id" in batch.rows.columns:
            lines = parse_and_shrink(batch.rows)
        else:
            files = [
                name for (name,) in batch.rows.select("file_name").distinct().collect()
            ]
            lines = numbered_lines(batch.rows, files, parse_and_shrink)
        with cached(lines) as parsed:
            run_concurrently(
                parsed.sparkSession,
                lambda: sink.append(
                    model.predict(select_valid_ratings(parsed)), batch.name
                ),
                lambda: quarantine.append(select_bad_lines(parsed), batch.name),
            )

    consumer.run(lambda lines: lines, process_batch)


def track_confusion(
    consumer: Consumer, counts_dir: str, group_by: Sequence[str]
) -> None:
    """Maintain running confusion counts for a stream of labeled predictions.

    The counts are checkpointed streaming state, so restarts do not double-count and late rows are
    never dropped. The table in ``counts_dir`` is overwritten after each micro-batch.
    """
    true_class_window = Window.partitionBy(*group_by, "true_class")
    class_share = col("cases") / F.sum("cases").over(true_class_window)

    def publish_counts(batch: Batch) -> None:
        replace_table(batch.rows.withColumn("class_share", class_share), counts_dir)

    consumer.run(
        lambda scores: confusion_counts(scores, group_by), publish_counts, "complete"
    )


def read_latest_confusion(spark: SparkSession, counts_dir: str) -> DataFrame:
    """Read the latest counts published by :func:`track_confusion`."""
    if not paths.exists(spark, counts_dir):
        raise FileNotFoundError(f"{counts_dir} holds no confusion counts yet")
    return spark.read.parquet(counts_dir)
