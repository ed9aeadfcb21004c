"""Read and write rating files: headerless TSV with user, movie, rating and Unix time."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    size,
    split,
    struct,
    when,
)

from foldwise import paths
from foldwise.errors import MalformedLineError
from foldwise.functions.columns import evaluate_once
from foldwise.parallel import task_count
from foldwise.sources.lines import read_lines
from foldwise.workspace import publishing, replace_table

FIELD_TYPES = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "int",
    "unix_time": "bigint",
}
FIELDS = tuple(FIELD_TYPES)
FILE_ORDER = ("user_id", "movie_id", "seq_no")
# Each line uses about 100 bytes during the sort.
LINES_PER_TASK = (100_000, 1_500_000)

_FOUR_INTEGERS_PATTERN = r"\A(?:[+-]?+[0-9]++\t){3}[+-]?+[0-9]++(?:\t|\z)"
# Unsigned integers too short to overflow. Nearly all lines match and can skip further validation.
_FAST_PATH_PATTERN = r"\A[0-9]{1,18}\t[0-9]{1,18}\t[0-9]{1,9}\t[0-9]{1,18}\z"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the four typed fields, which are null unless the status is 'ok'.

    The status is 'short' if a line has fewer than four fields, and 'bad_number' unless all four are
    plain, optionally signed integers that fit their type. Extra fields are ignored.
    """
    fields = col("_fields")
    split_df = lines.withColumn("_fields", split("line_text", "\t", len(FIELDS) + 1))
    typed_cols = [
        get(fields, index).try_cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(FIELD_TYPES.items())
    ]
    parse_expr = struct(
        (size(fields) < len(FIELDS)).alias("is_short"),
        col("line_text").rlike(_FOUR_INTEGERS_PATTERN).alias("is_plain"),
        *typed_cols,
    )
    parsed = col("_parsed")
    is_valid = parsed["is_plain"]
    for name in FIELDS:
        is_valid &= parsed[name].isNotNull()
    status = (
        when(is_valid, "ok").when(parsed["is_short"], "short").otherwise("bad_number")
    )
    return split_df.withColumn("_parsed", evaluate_once(parse_expr)).select(
        *lines.columns,
        status.alias("status"),
        *(when(is_valid, parsed[name]).alias(name) for name in FIELDS),
    )


def parse_and_shrink(lines: DataFrame) -> DataFrame:
    """Apply :func:`parse_rating_lines` and null out the text of valid lines to save storage."""
    text = when(col("status") != "ok", col("line_text"))
    return parse_rating_lines(lines).withColumn("line_text", text)


def select_valid_ratings(parsed: DataFrame) -> DataFrame:
    """Return the typed ratings from valid lines, with ``line_id`` and ``file_name``."""
    return parsed.filter(col("status") == "ok").select("line_id", "file_name", *FIELDS)


def select_bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection ``reason``."""
    is_malformed = ~col("line_text").rlike(_FAST_PATH_PATTERN) & (col("status") != "ok")
    reason = col("status").alias("reason")
    return parsed.filter(is_malformed).select(
        "line_id", "file_name", "line_text", reason
    )


def handle_bad_lines(parsed: DataFrame, quarantine_path: str | None) -> None:
    """Quarantine malformed lines; with no path, raise :class:`MalformedLineError` for the first."""
    if quarantine_path:
        replace_table(select_bad_lines(parsed), quarantine_path)
    elif line := select_bad_lines(parsed).orderBy("line_id").first():
        raise MalformedLineError(
            f"line {line.line_id} of the input, in {line.file_name}: {line.reason}"
        )


def read_ratings(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read ratings from a typed Parquet table or rating files, with input order as ``seq_no``.

    Malformed lines overwrite the table at ``quarantine_path``, or fail the job if it is not set.
    """
    if paths.contains_parquet(spark, path):
        table = spark.read.option("recursiveFileLookup", True).parquet(path)
        if "line_text" not in table.columns:
            order_col = "seq_no" if "seq_no" in table.columns else "line_id"
            return table.select(col(order_col).alias("seq_no"), *FIELDS)
    parsed = read_lines(spark, path, parse_and_shrink)
    handle_bad_lines(parsed, quarantine_path)
    return select_valid_ratings(parsed).select(col("line_id").alias("seq_no"), *FIELDS)


def format_rating_line() -> Column:
    """Format a rating as a tab-separated line, with nulls as empty fields."""
    fields = (coalesce(col(name).cast("string"), lit("")) for name in FIELDS)
    return concat_ws("\t", *fields)


def write_rating_files(ratings: DataFrame, path: str, replace: bool = False) -> None:
    """Write one file per partition. Reading the files in name order preserves the row order."""
    with publishing(ratings.sparkSession, path, replace) as staging_path:
        ratings.select(format_rating_line()).write.text(staging_path)


def replace_rating_sets(
    ratings: DataFrame,
    set_filters: Mapping[str, Column],
    output_dir: str,
    line_count: int | None = None,
) -> None:
    """Overwrite each named subdirectory with the sorted ratings that match its filter.

    The ratings are shuffled once, and each task writes its range partition to all sets. A task
    sorts one copy of a rating per matching set, so tasks are sized by ``line_count``, the total
    across all sets. Sizing them by shuffle bytes would spill these copies to disk.
    """
    spark = ratings.sparkSession
    if line_count is None:
        line_count = ratings.count() * len(set_filters)
    set_indices = array(
        *(
            when(condition, index)
            for index, condition in enumerate(set_filters.values())
        )
    )
    temp_dir, _ = paths.make_temp_dir(
        spark, output_dir, f"{paths.HIDDEN_PREFIX}draft-sets"
    )
    (
        ratings.repartitionByRange(
            task_count(spark, line_count, LINES_PER_TASK), *FILE_ORDER
        )
        .withColumn("set", explode(set_indices))
        .dropna(subset="set")
        .sortWithinPartitions("set", *FILE_ORDER)
        .select("set", format_rating_line())
        .write.partitionBy("set")
        .mode("append")
        .text(temp_dir)
    )
    for index, name in enumerate(set_filters):
        partition_dir = paths.join(temp_dir, f"set={index}")
        paths.make_dir(spark, partition_dir)
        with publishing(
            spark, paths.join(output_dir, name), replace=True
        ) as staging_path:
            paths.move(spark, partition_dir, staging_path)
