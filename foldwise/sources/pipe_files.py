"""Read and write headerless, pipe-delimited text files that round-trip values losslessly.

CSV quoting cannot guarantee this because Spark reads empty strings back as null. Instead, reserved
characters are percent-encoded, as in a URL, and null is encoded as a single ``%``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    replace,
    size,
    split,
    transform,
    when,
)

NULL_FIELD = "%"
_ESCAPES = {
    "%": "%25",
    "|": "%7C",
    "\n": "%0A",
    "\r": "%0D",
    "\N{BYTE ORDER MARK}": "%EF%BB%BF",
}


def _escape_field(value: Column) -> Column:
    text = value.cast("string")
    for char, encoded in _ESCAPES.items():
        text = replace(text, lit(char), lit(encoded))
    return coalesce(text, lit(NULL_FIELD))


def _unescape_field(field: Column) -> Column:
    text = when(field != NULL_FIELD, field)
    for char, encoded in reversed(_ESCAPES.items()):
        text = replace(text, lit(encoded), lit(char))
    return text


def write_pipe_files(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new directory, one pipe-delimited line per row."""
    positional_df = rows.toDF(*map(str, range(len(rows.columns))))
    line = concat_ws("|", *(_escape_field(col(name)) for name in positional_df.columns))
    positional_df.select(line).write.text(path)


def read_pipe_files(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read the leading fields as the columns in ``column_types``, and the others as array ``rest``."""
    lines = spark.read.text(path)
    split_df = lines.select(
        transform(split("value", r"\|"), _unescape_field).alias("fields")
    )
    typed_cols = (
        get("fields", index).cast(data_type).alias(name)
        for index, (name, data_type) in enumerate(column_types.items())
    )
    return split_df.select(
        *typed_cols,
        F.slice("fields", len(column_types) + 1, size("fields")).alias("rest")
    )
