"""Read and write CSV files with a header and numeric columns."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
    trim,
    when,
)

from foldwise.errors import InvalidHeaderError
from foldwise.functions.columns import (
    evaluate_once,
    let,
    quoted,
    uniform_schema,
    array_to_columns,
)
from foldwise.functions.numbers import parse_finite_doubles, to_exact_long
from foldwise.operators.joins import LookupTable
from foldwise.sources.lines import read_lines
from foldwise.workspace import materialize, publishing

DELIMITER = ","
# A header field longer than this indicates that the file is not CSV.
MAX_COLUMN_NAME_LENGTH = 2**17

_LOG = logging.getLogger(__name__)
# In quoted fields, quotes are escaped by doubling and backslashes are literal.
_DIALECT = {"escape": '"'}


def _escape_delimiter(delimiter: str) -> str:
    if len(delimiter) != 1 or delimiter.isalnum() or delimiter in ' ".+-\\\r\n':
        raise ValueError(f"{delimiter!r} cannot separate numbers")
    return f"\\{delimiter}"


def _names(header: Column, delimiter: str) -> Column:
    """Parse a header line into column names, stripping quotes and surrounding whitespace."""
    sep_regex = _escape_delimiter(delimiter)
    line = concat(lit(delimiter), ltrim(header, lit("\N{BYTE ORDER MARK}")))
    fields = regexp_extract_all(
        line, lit(f'{sep_regex} *+("(?:[^"]++|"")*+"|[^{sep_regex}]*+)')
    )

    def clean_name(field: Column) -> Column:
        unquoted = replace(regexp_replace(field, '^"|"$', ""), lit('""'), lit('"'))
        return btrim(
            when(field.startswith('"'), unquoted).otherwise(field), lit(" \t\r")
        )

    return transform(fields, clean_name)


def _validate_headers(
    headers: DataFrame, declared: Sequence[str] | None, delimiter: str
) -> tuple[str, ...]:
    """Check that all headers have the same valid, unique column names, and return those names.

    Only the minimum and maximum name arrays need comparing: if they match, all headers match.
    """
    header = struct(_names(col("line_text"), delimiter), "file_name")
    min_max = headers.agg(F.min(header), F.max(header)).first()
    if min_max[0] is None:
        raise InvalidHeaderError("the files have no header")
    columns = tuple(declared or min_max[0][0])
    for names, file_name in min_max:
        if tuple(names) != columns:
            raise InvalidHeaderError(
                f"the header of {file_name} does not name the columns {columns}"
            )
    unique_names = {
        name.lower() for name in columns if 0 < len(name) <= MAX_COLUMN_NAME_LENGTH
    }
    if len(unique_names - {"line_id", "file_name", "line_text"}) < len(columns):
        raise InvalidHeaderError(
            "the header must give each column a short name of its own"
        )
    return columns


@dataclass(frozen=True)
class CsvRecords:
    """Raw CSV data lines, excluding headers and blank lines, and their column names."""

    lines: DataFrame
    columns: tuple[str, ...]
    delimiter: str = DELIMITER

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        declared: Sequence[str] | None = None,
        delimiter: str = DELIMITER,
    ) -> "CsvRecords":
        """Read a CSV file, a directory of CSV files, or an archive of their lines.

        Column names come from the first line of each file and must match across files. As in
        Spark's CSV reader, ``declared`` names are applied by position and override the headers.
        """
        lines = read_lines(spark, path)
        first_line = F.min(struct("line_id", "line_text")).alias("first")
        per_file = lines.groupBy("file_name").agg(first_line)
        headers = materialize(per_file.select("file_name", "first.*"))
        try:
            columns = _validate_headers(headers, declared, delimiter)
        except InvalidHeaderError as error:
            if not declared:
                raise
            _LOG.warning("Using the declared columns: %s", error)
            columns = tuple(declared)
        header_lookup = LookupTable(headers.select("line_id"), "line_id")
        records = header_lookup.join(lines.filter(trim("line_text") != ""), "left_anti")
        return cls(records, columns, delimiter)

    def fields(self) -> Column:
        """Split a line into one unquoted field per column, padding short lines with nulls."""
        num_columns = len(self.columns)
        line = col("line_text")
        names = [f"field_{index}" for index in range(num_columns)]
        unquoted = let(
            from_csv(
                line,
                uniform_schema(names, "STRING"),
                {"sep": self.delimiter, **_DIALECT},
            ),
            lambda record: array(*map(record.getField, names)),
        )
        # Fast path: for lines without quotes, a plain split gives the same fields.
        split = F.split(line, _escape_delimiter(self.delimiter), num_columns + 1)
        fields = when(line.contains('"'), unquoted).otherwise(split)
        padded = concat(fields, array_repeat(lit(None).cast("string"), num_columns))
        return F.slice(padded, 1, num_columns)

    def as_numbers(self) -> DataFrame:
        """Replace ``line_text`` with one double per CSV column; non-numeric values become null."""
        passthrough_cols = [name for name in self.lines.columns if name != "line_text"]
        direct_cast = F.split("line_text", _escape_delimiter(self.delimiter)).try_cast(
            "array<double>"
        )
        validated = parse_finite_doubles(
            transform(self.fields(), lambda field: trim(field))
        )
        # Matching lines are too short to overflow and have nothing Spark's cast would wrongly accept.
        is_safe_to_cast = col("line_text").rlike(
            rf"\A[0-9.{_escape_delimiter(self.delimiter)}]{{1,300}}+\z"
        )
        numbers = when(is_safe_to_cast, direct_cast).otherwise(validated)
        parsed = self.lines.withColumn("_numbers", evaluate_once(numbers))
        return parsed.select(
            *passthrough_cols, *array_to_columns("_numbers", self.columns)
        )


def write_csv(df: DataFrame, path: str, delimiter: str = DELIMITER) -> None:
    """Write a new directory of CSV files, each with a header."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.options(header=True, sep=delimiter, **_DIALECT).csv(staging_path)


def read_numeric_csv(
    spark: SparkSession, path: str, delimiter: str = DELIMITER
) -> DataFrame:
    """Read :func:`write_csv` output, casting ``id`` to long and all other columns to double.

    NaN and infinities are preserved; non-numeric values become null. Mismatched headers
    fail the job.
    """

    def cast_column(name: str) -> Column:
        double_expr = f"try_cast({quoted(name)} AS DOUBLE)"
        if name != "id":
            return expr(f"{double_expr} AS {quoted(name)}")
        return coalesce(
            col(name).try_cast("long"), to_exact_long(expr(double_expr))
        ).alias(name)

    raw_df = spark.read.options(
        header=True, enforceSchema=False, sep=delimiter, **_DIALECT
    ).csv(path)
    if "id" not in raw_df.columns:
        raise InvalidHeaderError(
            f"{path} has no id column; raw files must be prepared first"
        )
    return raw_df.select(*map(cast_column, raw_df.columns))
