"""Skew-tolerant many-to-one joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from foldwise.functions.columns import quoted
from foldwise.functions.numbers import total

BROADCAST_BYTES = 64 * 2**20
# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 1_000_000
SAMPLED_ROWS_PER_SALT = 1_000
# Less frequent keys account for too small a fraction of the rows to cause stragglers.
MAX_HOT_KEYS = 10_000

_SALT = "_salt"
_NUM_SALTS = "_salts"
_WORD_BYTES = 8


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(_WORD_BYTES * (len(df.columns) + 2))
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(quoted(field.name)), lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += coalesce(array_size(quoted(field.name)) * _WORD_BYTES, lit(0))
    return size


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a table of numbers, strings and numeric arrays is small enough to broadcast."""
    return df.agg(total(_estimate_row_bytes(df))).first()[0] <= BROADCAST_BYTES


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting a join side that grows with the data.

    Spark estimates a key column's size from its share of the compressed files, which can be a small
    fraction of the memory the keys need in a broadcast hash table.
    """
    return df.hint("merge")


def _find_hot_keys(rows: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hot keys and their salt counts, collected so both join sides see the same values.

    Key frequencies are estimated from a sample. They affect load balancing, not correctness.
    """
    hot_keys = (
        rows.select(*join_keys)
        .sample(SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT, seed=0)
        .groupBy(struct(*join_keys).alias("_hot_key"))
        .agg(ceil(count("*") / SAMPLED_ROWS_PER_SALT).cast("int").alias(_NUM_SALTS))
        .filter(col(_NUM_SALTS) > 1)
        .orderBy(desc(_NUM_SALTS))
        .limit(MAX_HOT_KEYS)
    )
    return rows.sparkSession.createDataFrame(hot_keys.toArrow(), hot_keys.schema)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    hot_keys = broadcast(_find_hot_keys(rows, join_keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        # Struct comparison is null-safe, so rows with a null key are salted too.
        joined_df = df.join(hot_keys, struct(*join_keys) == col("_hot_key"), "left")
        return joined_df.withColumn(_SALT, salt).drop("_hot_key", _NUM_SALTS)

    num_salts = coalesce(_NUM_SALTS, lit(1))
    # Salt by partition ID because a row hash would send all exact duplicates to the same task.
    salted_df = with_salt(rows, pmod(spark_partition_id(), num_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, _SALT], how).drop(
        _SALT
    )


class LookupTable:
    """A reusable lookup table with one row per join key. Its size is estimated once.

    Small tables are broadcast. Larger tables use a shuffle join with hot keys salted.
    """

    def __init__(self, lookup_df: DataFrame, *join_keys: str):
        self._table = lookup_df
        self._keys = list(join_keys)
        self._is_small = can_broadcast(lookup_df)

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the lookup table; ``how`` is inner, left, left_semi or left_anti."""
        if self._is_small:
            return rows.join(broadcast(self._table), self._keys, how)
        return _salted_join(rows, self._table, self._keys, how)
