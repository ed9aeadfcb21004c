"""Command-line interface for the corpus operators. Each command reads a Parquet table."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foldwise import cli, llm
from foldwise.cli.commands import argument, command
from foldwise.llm import bpe, line_dedup, near_dedup
from foldwise.llm.chat import build_prefix_examples
from foldwise.llm.extraction import extract_main_text
from foldwise.llm.mixing import MixSettings, weights_by_source, plan_mix
from foldwise.llm.quality import drop_low_quality, judge_quality
from foldwise.llm.token_counts import count_tokens
from foldwise.llm.url_filter import classify_urls
from foldwise.llm.winnowing import Winnower, add_fingerprints

_DOCUMENTS_ARG = argument("documents", "a table with doc_id and text")
_PAGES_ARG = argument("pages", "a table with page_id, url and html")
_TOKENIZER_ARG = argument(
    "tokenizer", "a BPE vocabulary as a JSON file of the tokenizers library"
)
_REPORT_ARG = argument(
    "--report", "drop nothing, and tell what was found", action="store_true"
)


def source_weight(text: str) -> tuple[str, float]:
    """Parse a ``SOURCE=WEIGHT`` argument."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


@command(_PAGES_ARG)
def extract(spark: SparkSession, given: Namespace) -> DataFrame:
    """Extract the main text of each web page, using the page id as the document id."""
    articles_df = extract_main_text(spark.read.parquet(given.pages))
    return articles_df.withColumnRenamed("page_id", "doc_id")


@command(
    _PAGES_ARG,
    argument("rules", "CSV files with the header action,host,path"),
    argument("--redirects", "a table with url and target"),
)
def filter_urls(spark: SparkSession, given: Namespace) -> DataFrame:
    """Allow or block each page based on the rules matching its URL and aliases."""
    rules_df = spark.read.csv(given.rules, header=True)
    redirects_df = spark.read.parquet(given.redirects) if given.redirects else None
    return classify_urls(spark.read.parquet(given.pages), rules_df, redirects_df)


@command(_DOCUMENTS_ARG, _REPORT_ARG)
def filter_quality(spark: SparkSession, given: Namespace) -> DataFrame:
    """Drop documents that fail a quality rule."""
    operator = judge_quality if given.report else drop_low_quality
    return operator(spark.read.parquet(given.documents))


@command(
    _DOCUMENTS_ARG,
    argument("--width", "lines in a window", type=int, default=line_dedup.WINDOW_LINES),
    _REPORT_ARG,
)
def dedup_lines(spark: SparkSession, given: Namespace) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    operator = (
        line_dedup.dedup_lines if given.report else line_dedup.drop_repeated_lines
    )
    return operator(spark.read.parquet(given.documents), given.width)


@command(
    _DOCUMENTS_ARG,
    argument(
        "--threshold",
        "least Jaccard similarity",
        type=float,
        default=near_dedup.SIMILARITY_THRESHOLD,
    ),
    argument(
        "--shingle-words",
        "words in a shingle",
        type=int,
        default=near_dedup.SHINGLE_WORDS,
    ),
    _REPORT_ARG,
)
def dedup_documents(spark: SparkSession, given: Namespace) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    docs_df = spark.read.parquet(given.documents)
    if given.report:
        return near_dedup.find_near_duplicate_groups(
            docs_df, given.threshold, given.shingle_words
        )
    return near_dedup.drop_near_duplicates(
        docs_df, given.threshold, given.shingle_words
    )


@command(
    _DOCUMENTS_ARG,
    argument("--gram", "words in a hashed run", type=int, default=Winnower.gram),
    argument(
        "--window", "runs of which one is kept", type=int, default=Winnower.window
    ),
)
def fingerprint(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compute each document's fingerprint hashes and positions for detecting shared passages."""
    winnower = Winnower(given.gram, given.window)
    return add_fingerprints(spark.read.parquet(given.documents), winnower).drop("text")


@command(
    argument("documents", "a table with doc_id, source and text"),
    argument(
        "weights",
        "the sources to take",
        type=source_weight,
        nargs="+",
        metavar="NAME=N",
    ),
    argument("--budget", "words to take, as a share of all", type=float, default=1.0),
    argument(
        "--max-epochs",
        "most reads of a source",
        type=int,
        default=MixSettings.max_epochs,
    ),
    argument("--seed", "the seed of all draws", type=int, default=MixSettings.seed),
)
def mix(spark: SparkSession, given: Namespace) -> DataFrame:
    """Mix sources into shuffled shards according to target weights."""
    settings = MixSettings(
        budget=given.budget, max_epochs=given.max_epochs, seed=given.seed
    )
    weights = weights_by_source(dict(given.weights))
    return plan_mix(spark.read.parquet(given.documents), weights, settings).rows()


@command(
    argument("turns", "a table with conv_id, turn, role and text"),
    argument("--role", "the role whose turns are trained on", default="assistant"),
)
def format_chats(spark: SparkSession, given: Namespace) -> DataFrame:
    """Build one training example from each reply and all preceding turns."""
    return build_prefix_examples(
        spark.read.parquet(given.turns), trained_role=given.role
    )


@command(
    _DOCUMENTS_ARG,
    _TOKENIZER_ARG,
    argument(
        "--packed",
        "store the ids as little-endian 32-bit integers",
        action="store_true",
    ),
)
def encode(spark: SparkSession, given: Namespace) -> DataFrame:
    """Encode text as token ids."""
    return bpe.encode(
        spark.read.parquet(given.documents), given.tokenizer, packed=given.packed
    )


@command(argument("encoded", "a table with doc_id and token_ids"), _TOKENIZER_ARG)
def decode(spark: SparkSession, given: Namespace) -> DataFrame:
    """Decode token ids back into text."""
    return bpe.decode(spark.read.parquet(given.encoded), given.tokenizer)


@command(_DOCUMENTS_ARG, argument("model", "a SentencePiece BPE model"))
def count(spark: SparkSession, given: Namespace) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(spark.read.parquet(given.documents), given.model)


COMMANDS = (
    extract,
    filter_urls,
    filter_quality,
    dedup_lines,
    dedup_documents,
    fingerprint,
    mix,
    format_chats,
    encode,
    decode,
    count,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, accepting the global options of :mod:`foldwise.cli`."""
    return cli.main(argv, cli.build_parser(llm, COMMANDS))
