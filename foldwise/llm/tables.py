"""Schemas and readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.parallel import repartition_small_scan
from foldwise.sources.tables import table_path

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, which has at least the columns listed in :data:`TABLES`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning small inputs so expensive per-row work uses all cores."""
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
