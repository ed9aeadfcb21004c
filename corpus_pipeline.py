"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the same columns as ``docs``. See each stage's operator for how it handles
nulls, duplicate rows and extra columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from foldwise import paths
from foldwise.llm import bpe
from foldwise.llm.line_dedup import drop_repeated_lines
from foldwise.llm.mixing import plan_mix, cyclic_weights
from foldwise.llm.near_dedup import drop_near_duplicates
from foldwise.llm.quality import drop_low_quality
from foldwise.llm.queries import SOURCE_WEIGHTS
from foldwise.llm.tables import read_repartitioned_documents
from foldwise.llm.tokenizer_files import WORD_BPE, tokenizer_path
from foldwise.session import build_session
from foldwise.workspace import output_path, publishing


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line spans, drop documents left empty, and update ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the target source weights."""
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).rows()


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and ``n_tokens``, and the ``decoded`` text a model sees."""
    return bpe.round_trip(
        docs, tokenizer_path(WORD_BPE), keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    Outputs are written to ``output_dir`` by stage name, or to temporary directories if it is unset.
    Each is published only when complete, so ``resume`` can continue after the last completed stage.
    """
    docs = read_repartitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        table_path = output_path(spark, output_dir, name)
        resume = resume and paths.exists(spark, table_path)
        if not resume:
            with publishing(spark, table_path) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(table_path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the new folder for the table of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    given = parser.parse_args()
    run(build_session(), given.data_dir, given.output, given.resume)
