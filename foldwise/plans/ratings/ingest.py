"""Ingestion jobs for delivered rating files: parsing, all-or-nothing loading and merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from foldwise import paths
from foldwise.learning.factors import filter_complete_ratings
from foldwise.operators.joins import LookupTable
from foldwise.operators.ordering import GlobalOrder
from foldwise.parallel import run_concurrently
from foldwise.sources.ratings import (
    FIELDS,
    select_bad_lines,
    select_valid_ratings,
    parse_rating_lines,
)
from foldwise.sources.tables import read_table
from foldwise.workspace import (
    materialize,
    output_path,
    replace_table,
    create_scratch_dir,
    write_table,
)

_MAX_LONG = 2**63 - 1


def parse_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into ``ratings`` and ``quarantine`` tables; return each line's status."""
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    valid, quarantined = run_concurrently(
        spark,
        lambda: write_table(
            select_valid_ratings(parsed), output_path(spark, output_dir, "ratings")
        ),
        lambda: write_table(
            select_bad_lines(parsed), output_path(spark, output_dir, "quarantine")
        ),
    )
    return valid.select("line_id", lit("ok").alias("status"), *FIELDS).unionByName(
        quarantined.select("line_id", col("reason").alias("status")),
        allowMissingColumns=True,
    )


def load_valid_files(lines: DataFrame, table_path: str) -> DataFrame:
    """Write the ratings from files with no malformed lines and return a per-file load report.

    ``first_bad_line`` is the 1-based line number within the file.
    """
    errors_by_file = (
        select_bad_lines(parse_rating_lines(lines))
        .groupBy("file_name")
        .agg(count("*").alias("bad_lines"), F.min("line_id").alias("first_bad_id"))
    )
    rejected_files = LookupTable(materialize(errors_by_file), "file_name")
    accepted_lines = rejected_files.join(lines, "left_anti")
    loaded = write_table(
        select_valid_ratings(parse_rating_lines(accepted_lines)), table_path
    )
    first_bad_line_no = count_if(col("line_id") <= col("first_bad_id"))
    return (
        rejected_files.join(lines, "left")
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            F.max("bad_lines").alias("bad_lines"),
            when(first_bad_line_no > 0, first_bad_line_no).alias("first_bad_line"),
            F.max("bad_lines").isNull().alias("accepted"),
        )
        .join(loaded.groupBy("file_name").count(), "file_name", "left")
        .withColumnRenamed("count", "loaded_rows")
        .fillna({"bad_lines": 0, "loaded_rows": 0})
    )


def load_files_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each delivered file in full or reject it; see :func:`load_valid_files`."""
    lines = read_table(spark, data_dir, "rating_lines")
    return load_valid_files(lines, output_path(spark, output_dir, "ratings"))


def _union_history_and_delivery(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Union both sources with an ``is_delivered`` flag; delivered rows sort last by ``seq_no``."""
    (max_seq_no,), (min_line_id, max_line_id) = run_concurrently(
        history.sparkSession,
        history.agg(F.max("seq_no")).fillna(0).first,
        lines.agg(F.min("line_id"), F.max("line_id")).fillna(0).first,
    )
    stored = filter_complete_ratings(history).select(
        "seq_no", *FIELDS, lit(False).alias("is_delivered")
    )
    delivered = select_valid_ratings(parse_rating_lines(lines)).select(
        col("line_id").alias("seq_no"), *FIELDS, lit(True).alias("is_delivered")
    )
    if max(max_seq_no, 0) + max_line_id - min_line_id < _MAX_LONG:
        appended = delivered.withColumn(
            "seq_no", col("seq_no") - min_line_id + (max_seq_no + 1)
        )
        return stored.unionByName(appended)
    # Continuing from the highest stored seq_no could overflow BIGINT, so renumber all rows.
    order = GlobalOrder(
        materialize(stored.unionByName(delivered)), ["is_delivered", "seq_no"]
    )
    return (
        order.numbered("position")
        .drop("seq_no")
        .withColumnRenamed("position", "seq_no")
    )


def merge_ratings(history: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest rating per user and movie to ``merged`` and bad lines to ``quarantine``.

    Null timestamps sort as oldest. Ties prefer the delivery over the history, then the later row.
    The merged table is itself a valid ratings table, so it can feed the split jobs or the next
    merge. The job is idempotent: both outputs depend only on the inputs and are overwritten on rerun.
    """
    latest_rating = F.max(
        struct("unix_time", "seq_no", "rating", "is_delivered")
    ).alias("newest")
    merged = (
        _union_history_and_delivery(history, lines)
        .groupBy("user_id", "movie_id")
        .agg(latest_rating)
        .select("user_id", "movie_id", "newest.*")
        .select(
            *FIELDS,
            when(col("is_delivered"), "delivery").otherwise("history").alias("origin"),
            "seq_no",
        )
    )
    rejected = select_bad_lines(parse_rating_lines(lines))
    written, _ = run_concurrently(
        history.sparkSession,
        lambda: replace_table(merged, paths.join(output_dir, "merged")),
        lambda: replace_table(rejected, paths.join(output_dir, "quarantine")),
    )
    return written


def merge_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered lines into the stored history; see :func:`merge_ratings`."""
    history = read_table(spark, data_dir, "ratings")
    lines = read_table(spark, data_dir, "rating_lines")
    return merge_ratings(history, lines, output_dir or create_scratch_dir(spark))
