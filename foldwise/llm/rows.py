"""Row helpers that handle arbitrary input schemas, nulls and duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from foldwise.functions.columns import quoted
from foldwise.llm.text import null_to_empty


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_to_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid clashes with temporary columns; ``.*`` unpacks it."""
    return struct(*map(quoted, df.columns))


def hash128(*values: Column) -> Column:
    """Return a 128-bit hash. With 64 bits, 10^11 lines would produce hundreds of collisions."""
    return struct(
        xxhash64(*values).alias("high"), xxhash64(lit(1), *values).alias("low")
    )


def build_doc_key(docs: DataFrame, hash_value: Column) -> Column:
    """Build a join key from ``doc_id`` and a hash. Using a struct makes the join null-safe.

    The fields are nullable to match the schema read back from Parquet. Otherwise, joining to a
    stored key would require a cast and an extra shuffle.
    """
    key_schema = (
        StructType().add("doc_id", docs.schema["doc_id"].dataType).add("hash", "long")
    )
    return struct("doc_id", hash_value).cast(key_schema)


def document_key(docs: DataFrame) -> Column:
    """Build the ``document`` key from the id and text hash, tolerating null or duplicate ids."""
    return build_doc_key(docs, xxhash64(null_to_empty("text"))).alias("document")


def row_content_hash(docs: DataFrame) -> Column:
    """Hash all columns. All but ``text`` are serialized to JSON, since Spark does not hash maps."""
    return xxhash64("text", to_json(row_to_struct(docs.drop("text"))))
