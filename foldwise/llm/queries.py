"""Queries that apply the operators to the corpus tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    lit,
    octet_length,
    sha2,
)

from foldwise.llm import bpe
from foldwise.llm.extraction import extract_main_text
from foldwise.llm.line_dedup import dedup_lines
from foldwise.llm.mixing import plan_mix, cyclic_weights
from foldwise.llm.near_dedup import find_near_duplicate_groups
from foldwise.llm.quality import judge_quality
from foldwise.llm.tables import read_corpus_table, read_repartitioned_documents
from foldwise.llm.text import null_to_empty
from foldwise.llm.token_counts import count_tokens
from foldwise.llm.tokenizer_files import PIECE_BPE, WORD_BPE, tokenizer_path
from foldwise.parallel import repartition_small_scan

CLOSE_COPY_THRESHOLD = 0.85
SOURCE_WEIGHTS = (1, 2, 3)
CONTEXT_TOKENS = 4096
# Length and repetition rules, which apply regardless of text type or language.
BASE_RULES = ("n_words", "repeat_word_ratio")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_small_scan(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents (Jaccard similarity >= 0.85 on five-word shingles)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, CLOSE_COPY_THRESHOLD)


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of its ids and decoded text."""
    docs = read_repartitioned_documents(spark, data_dir)
    return bpe.round_trip(docs, tokenizer_path(WORD_BPE), packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)).report()


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs = read_repartitioned_documents(spark, data_dir)
    byte_counts_df = docs.withColumn(
        "n_bytes", octet_length(null_to_empty("text")).cast("long")
    )
    token_counts_df = count_tokens(
        byte_counts_df, tokenizer_path(PIECE_BPE), keep=["doc_id", "n_bytes"]
    )
    return token_counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return dedup_lines(docs.select("doc_id", "text")).select("doc_id", "deduped.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality counts, ``kept`` flag and failed rules."""
    quality_df = judge_quality(read_repartitioned_documents(spark, data_dir))
    return quality_df.select("doc_id", "quality.*").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )
